"""Span tagging with a conditional random field (CRF) over word-shape features. Each line is a separate sequence."""

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from jobstrata.llm.arrays import differs_from_previous
from jobstrata.llm.crf import PADDING_FEATURE, ChainModel, TokenSequences
from jobstrata.llm.texts import to_code_points, to_binary_array

# Punctuation that does not split a word when it appears between two letters or digits.
JOINER_CHARS = "._-@+/:'"
LONG_WORD_LENGTH = 16
MIN_FEATURE_COUNT = 3
_UNKNOWN_SHAPE, _UNKNOWN_CUE, _FIRST_FEATURE = range(
    PADDING_FEATURE + 1, PADDING_FEATURE + 4
)
_SIGN, _SPACE, _WORD, _JOINER = range(4)
_WORD_PART_PATTERN = re.compile(r"[^\W_]+")
_HEX_GROUPS = re.compile(r"[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){3,}")


class Span(NamedTuple):
    """A labelled range of text. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


class Tokens:
    """A batch of texts tokenized into words and runs of the same symbol. Offsets are relative to the whole batch."""

    def __init__(self, texts: Sequence[str]):
        code_points, self.text_bounds = to_code_points([f"{text}\n" for text in texts])
        classes = _character_classes().take(code_points)
        in_word = classes == _WORD
        in_word[1:-1] |= (classes[1:-1] == _JOINER) & in_word[:-2] & in_word[2:]
        continues_token = np.zeros(len(code_points) + 1, bool)
        continues_token[1:-1] = in_word[1:] & in_word[:-1] | (
            code_points[1:] == code_points[:-1]
        )
        token_bounds = np.flatnonzero(~continues_token)
        non_space = np.flatnonzero(classes[token_bounds[:-1]] != _SPACE)
        self.starts = token_bounds[non_space]
        self.ends = token_bounds[non_space + 1]

        encoded = (
            to_binary_array(code_points, token_bounds)
            .take(non_space)
            .dictionary_encode()
        )
        self.spelling_numbers = encoded.indices.to_numpy()
        joined = "\n".encode("utf-32-le").join(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        self.spellings = (
            joined.decode("utf-32-le").split("\n") if len(non_space) else []
        )
        line_bounds = np.append(
            0, self.starts.searchsorted(np.flatnonzero(code_points == ord("\n")))
        )
        self.line_bounds = line_bounds[differs_from_previous(line_bounds)]


@dataclass(frozen=True)
class SpanTagger:
    """A trained BIO tagger. Tag 0 is outside any span; tags 2n + 1 and 2n + 2 begin and continue a span of kind n."""

    kinds: list[str]
    shapes: dict[str, int]
    cues: dict[str, int]
    model: ChainModel

    @classmethod
    def fit(cls, texts: Sequence[str], spans: Sequence[Sequence[Span]]) -> "SpanTagger":
        """Train a tagger on fully annotated texts. A token belongs to a span if it starts inside it."""
        tokens = Tokens(texts)
        kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        tags = np.zeros(len(tokens.starts), np.intp)
        for text, offset, text_spans in zip(texts, tokens.text_bounds, spans):
            for kind, start, end in text_spans:
                first, stop = tokens.starts.searchsorted(
                    offset + np.clip([start, end], 0, len(text))
                )
                tags[first:stop] = (
                    2 * kinds.index(kind) + 1 + (np.arange(first, stop) > first)
                )
        words = [tokens.spellings[word_id] for word_id in tokens.spelling_numbers]
        shapes = _build_feature_index(Counter(map(word_shape, words)), _FIRST_FEATURE)
        cues = _build_feature_index(
            Counter(map(word_cue, words)), _FIRST_FEATURE + len(shapes)
        )
        num_features = _FIRST_FEATURE + len(shapes) + len(cues)
        model = ChainModel.fit(
            _build_feature_sequences(tokens, shapes, cues),
            tags,
            num_features,
            2 * len(kinds) + 1,
        )
        return cls(kinds, shapes, cues, model)

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text, ordered by start offset."""
        tokens = Tokens(texts)
        tags = self.model.viterbi(
            _build_feature_sequences(tokens, self.shapes, self.cues)
        )
        tagged = np.flatnonzero(tags)
        kinds = (tags[tagged] - 1) // 2
        lines = tokens.line_bounds.searchsorted(tagged, side="right")
        is_start = differs_from_previous(
            kinds, lines, tagged - np.arange(len(tagged))
        ) | (tags[tagged] % 2 == 1)
        starts = tokens.starts[tagged[is_start]]
        ends = tokens.ends[tagged[np.roll(is_start, -1)]]
        rows = tokens.text_bounds.searchsorted(starts, side="right") - 1
        spans: list[list[Span]] = [[] for _ in texts]
        for row, offset, kind, start, end in zip(
            rows, tokens.text_bounds[rows], kinds[is_start], starts, ends
        ):
            spans[row].append(
                Span(self.kinds[kind], int(start - offset), int(end - offset))
            )
        return spans


def word_shape(word: str) -> str:
    """Return a token's shape feature, such as `Xx` for a capitalised word or `999-99-9999` for grouped digits."""
    if word.isalpha():
        return _part_shape(word)
    if _HEX_GROUPS.fullmatch(word):
        return ":" * word.count(":") + "hex"
    if (
        len(word) > 2 * LONG_WORD_LENGTH
        and any(map(str.isdigit, word))
        and "." not in word
    ):
        return "a9++"
    return (
        _WORD_PART_PATTERN.sub(lambda part: _part_shape(part[0]), word)
        if _WORD_PART_PATTERN.search(word)
        else word[:2]
    )


def word_cue(word: str) -> str:
    """Return a token's lexical feature: its last segment, or its prefix if long (API keys have vendor prefixes)."""
    if word.isdigit():
        return _part_shape(word).upper()
    if not word.isalnum():
        last_segment = word.rpartition("_")[2].rpartition("-")[2].rpartition(".")[2]
        word = (
            last_segment
            if last_segment.isalpha() and len(last_segment) < LONG_WORD_LENGTH
            else word
        )
    return word.lower() if len(word) < LONG_WORD_LENGTH else f"{word[:3]} "


def is_card_number(text: str) -> bool:
    """Return whether the text contains 13 to 19 digits that pass the Luhn check."""
    digits = [int(char) for char in text if "0" <= char <= "9"]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _part_shape(part: str) -> str:
    if part.isalpha():
        case = (
            "x"
            if part.islower()
            else "X" if part.isupper() else "Xx" if part.istitle() else "xX"
        )
        return case if len(part) < LONG_WORD_LENGTH else f"{case}++"
    if part.isdigit():
        return (
            "9" * len(part)
            if len(part) <= 5
            else "card" if is_card_number(part) else "9+"
        )
    return "a9" if len(part) < 6 else "a9+" if len(part) < LONG_WORD_LENGTH else "a9++"


def _build_feature_sequences(
    tokens: Tokens, shapes: dict[str, int], cues: dict[str, int]
) -> TokenSequences:
    packed_pairs = [
        shapes.get(word_shape(word), _UNKNOWN_SHAPE) << 32
        | cues.get(word_cue(word), _UNKNOWN_CUE)
        for word in tokens.spellings
    ]
    type_ids, unique_pairs = pd.factorize(np.array(packed_pairs, np.int64))
    features = np.column_stack([unique_pairs >> 32, unique_pairs & 0xFFFFFFFF])
    return TokenSequences(
        features, type_ids[tokens.spelling_numbers], tokens.line_bounds
    )


def _build_feature_index(counts: Counter, first_id: int) -> dict[str, int]:
    """Assign IDs to frequent features. Rare ones use the unknown ID, which trains the model to handle unseen words."""
    frequent = sorted(
        feature for feature, count in counts.items() if count >= MIN_FEATURE_COUNT
    )
    return {
        feature: feature_id for feature_id, feature in enumerate(frequent, first_id)
    }


@cache
def _character_classes() -> np.ndarray:
    class_by_category = {"L": _WORD, "M": _WORD, "N": _WORD, "Z": _SPACE}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.array(
        [class_by_category.get(category[0], _SIGN) for category in categories], np.uint8
    )
    classes[: ord(" ")] = _SPACE
    classes[list(map(ord, JOINER_CHARS))] = _JOINER
    return classes
