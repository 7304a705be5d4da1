"""A word-level BPE tokenizer compiled into a deterministic transducer that emits token counts.

A token sequence is the BPE encoding of its word if and only if every adjacent pair is compatible (Berglund et al.,
CIAA 2024), so the transducer does not need to buffer the word. Its state is the set of partially matched candidate
tokens, each with the number of tokens before it. Tokens that precede all candidates are final and are emitted.

Lowercasing and pre-tokenization are part of the same transducer. The state space is too large to enumerate, so, as
in a lazy DFA regex engine, each transition is compiled on first use.
"""

import json
import re
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer, normalizers

from jobstrata.llm.arrays import GOLDEN_GAMMA

# The text pipeline that the transducer implements, in tokenizer file format.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

START_STATE = 0
TABLE_BITS = 21
MAX_STATES = 200_000
_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_WORD_END = "\0"
_NO_MERGE_RANK = 2**30
_LEFT, _RIGHT = 0, 1
_CODE_POINT_BITS = 21


class MergeRules:
    """Token adjacency rules derived from BPE merges. Token IDs are in lexicographic order; token sets are bitmasks."""

    def __init__(self, model: dict):
        suffix = model["end_of_word_suffix"]

        def normalize_suffix(token: str) -> str:
            return (
                token.removesuffix(suffix) + _WORD_END
                if token.endswith(suffix)
                else token
            )

        pairs = [(left, normalize_suffix(right)) for left, right in model["merges"]]
        alphabet = {
            token
            for token in map(normalize_suffix, model["vocab"])
            if len(token.rstrip(_WORD_END)) == 1
        }
        self.spellings = sorted(alphabet | {left + right for left, right in pairs})
        if len(alphabet) != 2 * 256 or len(self.spellings) != len(alphabet) + len(
            pairs
        ):
            raise ValueError(
                "every byte must be a token, and every merge must make a token of its own"
            )
        token_ids = {
            token_text: token for token, token_text in enumerate(self.spellings)
        }
        self._made_from = {
            token_ids[a + b]: (token_ids[a], token_ids[b], rank)
            for rank, (a, b) in enumerate(pairs)
        }
        self._merges: dict[int, dict[int, int]] = defaultdict(dict)
        for left, right, rank in self._made_from.values():
            self._merges[left][right] = rank
        self._attainable = self._find_attainable()
        edges = (
            (token, *step)
            for token in token_ids.values()
            for step in self._edge(token, _LEFT)
        )
        self._owners, self._left_parts, self._left_until = np.fromiter(
            edges, (np.int64, 3)
        ).T.copy()
        self.followers = cache(self._followers)
        self.starting_with = cache(self._starting_with)

    def _edge(
        self, token: int, side: int, parent_rank: int = _NO_MERGE_RANK
    ) -> Iterator[tuple[int, int]]:
        """Yield each token along one side of `token`'s merge tree, with the rank of the merge that consumes it."""
        yield token, parent_rank
        while merge := self._made_from.get(token):
            token = merge[side]
            yield token, merge[2]

    def _find_attainable(self) -> np.ndarray:
        """Return a mask of the tokens that encode to themselves, meaning no earlier merge spans their two halves."""
        reachable = np.ones(len(self.spellings), bool)
        for token, (left, right, rank) in self._made_from.items():
            if any(
                self._made_from[child][2] > rank
                for child in (left, right)
                if child in self._made_from
            ):
                raise ValueError("a merge must come after those that make its halves")
            has_conflict = any(
                self._merges[a].get(b, _NO_MERGE_RANK)
                < min(a_parent_rank, b_parent_rank + 1)
                for a, a_parent_rank in self._edge(left, _RIGHT, rank)
                for b, b_parent_rank in self._edge(right, _LEFT, rank)
            )
            reachable[token] = reachable[left] and reachable[right] and not has_conflict
        return reachable

    def _followers(self, prev_token: int | None) -> int:
        """Return a bitmask of tokens that can follow `prev_token` with no merge across them. Ties merge left first."""
        min_ranks = np.full(len(self.spellings), _NO_MERGE_RANK + 1)
        for subtoken, parent_rank in self._edge(prev_token, _RIGHT):
            merges = self._merges[subtoken]
            right_ids = np.fromiter(merges, np.int64)
            ranks = np.fromiter(merges.values(), np.int64)
            np.minimum.at(
                min_ranks, right_ids[ranks < parent_rank], ranks[ranks < parent_rank]
            )
        allowed = self._attainable.copy()
        allowed[self._owners[min_ranks[self._left_parts] <= self._left_until]] = False
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )

    def _starting_with(self, prefix: str) -> tuple[int, int, bool]:
        """Return the first token ID with `prefix`, a mask with one bit per match, and whether the first is exact."""
        first = bisect_left(self.spellings, prefix)
        end = bisect_left(self.spellings, prefix + "\uffff")
        return (
            first,
            (1 << end - first) - 1,
            first < end and self.spellings[first] == prefix,
        )


class _State(NamedTuple):
    """The transducer state within a word. Token counts exclude tokens already emitted."""

    kind: int = _SPACE
    held: str = ""  # buffered prefix of a possible contraction
    under_way: tuple[
        tuple[str, int, int], ...
    ] = ()  # (matched prefix, candidate bitmask, preceding token count)
    last: int | None = None  # the previous token, if a new token starts here
    up_to_last: int = 0
    on_word_end: int = 0


class CountingTransducer:
    """A compiled tokenizer definition. States are integer IDs, and `step` advances many inputs at once."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        settings = _validate_settings(json.loads(tokenizer.to_str()))
        self._rules = MergeRules(settings["model"])
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._lower, self._describe = cache(self._normalizer.normalize_str), cache(
            self._probe
        )
        self._keys = np.empty(1 << TABLE_BITS, np.int64)
        self._transitions = np.zeros(1 << TABLE_BITS, np.int64)
        self._forget_states()

    def prepare(self, text: str) -> tuple[str, int]:
        """Replace special tokens with spaces and normalize to NFC. Return the text and the special token count."""
        text, num_special = self._special.subn(" ", text)
        return (
            text
            if unicodedata.is_normalized("NFC", text)
            else normalizers.NFC().normalize_str(text)
        ), num_special

    def trim(self) -> None:
        """Clear the state cache if it exceeds `MAX_STATES`. This invalidates all state IDs except `START_STATE`."""
        if len(self._states) > MAX_STATES:
            self._forget_states()

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one code point per state. Return the next states and the emitted token counts."""
        if 2 * (self._stored + len(states)) > len(self._keys):
            self._forget_transitions()
        keys = states << _CODE_POINT_BITS | code_points
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - TABLE_BITS).view(np.int64)
        misses = np.flatnonzero(self._keys[slots] != keys)
        while len(misses):
            uncached = misses[self._keys[slots[misses]] < 0]
            if len(uncached):
                free_slots, first_indices = np.unique(
                    slots[uncached], return_index=True
                )
                self._transitions[free_slots] = [
                    self._compile(key) for key in keys[uncached[first_indices]].tolist()
                ]
                self._keys[free_slots] = keys[uncached[first_indices]]
                self._stored += len(free_slots)
            misses = misses[self._keys[slots[misses]] != keys[misses]]
            slots[misses] = (slots[misses] + 1) % len(self._keys)
        transitions = self._transitions[slots]
        return transitions >> 16, transitions & 0xFFFF

    def _forget_states(self) -> None:
        self._states, self._numbers = [_State()], {_State(): START_STATE}
        self._rules.starting_with.cache_clear()
        self._forget_transitions()

    def _forget_transitions(self) -> None:
        self._keys.fill(-1)
        self._stored = 0

    def _compile(self, key: int) -> int:
        state_id, code_point = divmod(key, 1 << _CODE_POINT_BITS)
        state, emitted = self._read_all(
            self._states[state_id], self._lower(chr(code_point))
        )
        target_id = self._numbers.setdefault(state, len(self._states))
        if target_id == len(self._states):
            self._states.append(state)
        return target_id << 16 | emitted

    def _probe(self, char: str) -> tuple[int, str]:
        """Return a character's class and byte-level encoding, using the `tokenizers` library's own Unicode tables."""
        split = self._pre_tokenizer.pre_tokenize_str
        if not split(char):
            return _SPACE, ""
        kind = (
            _DIGIT
            if len(split(char * 2)) == 2
            else _LETTER if len(split(f"a{char}")) == 1 else _OTHER
        )
        return kind, split(char)[0][0]

    def _read_all(
        self, state: _State, chars: str, emitted: int = 0
    ) -> tuple[_State, int]:
        for char in chars:
            state, count = (
                self._resolve(state.held + char)
                if state.held
                else self._read(state, char)
            )
            emitted += count
        return state, emitted

    def _read(self, state: _State, char: str) -> tuple[_State, int]:
        kind, encoded = self._describe(char)
        if kind == state.kind and kind != _DIGIT:
            return self._extend(state, encoded)
        if char == "'":
            return _State(held=char), state.on_word_end
        return self._extend(_State(kind), encoded, state.on_word_end)

    def _resolve(self, held: str) -> tuple[_State, int]:
        if held in CONTRACTIONS:
            word_state, emitted = self._extend(_State(), held)
            return _State(), emitted + word_state.on_word_end
        if any(contraction.startswith(held) for contraction in CONTRACTIONS):
            return _State(held=held), 0
        apostrophe_state, emitted = self._extend(_State(_OTHER), "'")
        return self._read_all(apostrophe_state, held[1:], emitted)

    def _extend(
        self, state: _State, encoded: str, emitted: int = 0
    ) -> tuple[_State, int]:
        """Add bytes to the current word. Exactly one token can end at each byte, and exactly one can end the word."""
        starting_with = self._rules.starting_with
        kind, _, candidates, last_token, last_count, end_count = state
        for byte in encoded:
            active, candidates = (
                *candidates,
                ("", self._rules.followers(last_token), last_count),
            ), []
            for prefix, mask, num_before in active:
                first_id, range_mask, is_token = starting_with(prefix + byte)
                if range_mask and (
                    mask := mask >> first_id - starting_with(prefix)[0] & range_mask
                ):
                    word_end_id, _, can_end_word = starting_with(
                        prefix + byte + _WORD_END
                    )
                    if is_token and mask & 1:
                        last_token, last_count, mask = (
                            first_id,
                            num_before + 1,
                            mask - 1,
                        )
                    if can_end_word and mask >> word_end_id - first_id & 1:
                        end_count, mask = num_before + 1, mask - (
                            1 << word_end_id - first_id
                        )
                    if mask:
                        candidates.append((prefix + byte, mask, num_before))
        num_final = min(
            last_count, end_count, *(num_before for _, _, num_before in candidates)
        )
        candidates = tuple(
            (prefix, mask, num_before - num_final)
            for prefix, mask, num_before in candidates
        )
        return (
            _State(
                kind,
                "",
                candidates,
                last_token,
                last_count - num_final,
                end_count - num_final,
            ),
            emitted + num_final,
        )


def _validate_settings(settings: dict) -> dict:
    model = settings["model"]
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token[name]
        for token in settings["added_tokens"]
        for name in ("single_word", "normalized")
    ]
    if (
        any(unsupported)
        or not model.get("end_of_word_suffix")
        or (settings["normalizer"] or {}).get("normalizers") != NORMALIZERS
        or (settings["pre_tokenizer"] or {}).get("pretokenizers") != PRE_TOKENIZERS
    ):
        raise ValueError(
            "only lower-casing byte-level BPE tokenizers with word ends can be compiled"
        )
    return settings
