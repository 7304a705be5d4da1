"""Word shingle sets as sorted arrays of 64-bit tokens, with candidate filtering and incremental overlap counting."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobstrata.llm.arrays import (
    differs_from_previous,
    expand_ranges,
    find_sorted,
    concat_ranges,
)
from jobstrata.llm.texts import hash_ngrams, hash_words, split_words

SetSizes = int | np.ndarray


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles after ASCII lowercasing, and the offsets of each text."""
    words, word_ids, offsets = split_words(pc.ascii_lower(texts))
    return hash_ngrams(hash_words(words)[word_ids], offsets, width)


def iter_token_sets(tokens: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the distinct tokens of each text in ascending order."""
    for start, stop in pairwise(offsets.tolist()):
        sorted_tokens = np.sort(tokens[start:stop])
        yield sorted_tokens[differs_from_previous(sorted_tokens)]


@dataclass(frozen=True)
class Jaccard:
    """Size and overlap bounds for a Jaccard threshold of `part` / `whole`, in exact integer arithmetic."""

    part: int
    whole: int

    @classmethod
    def at_least(cls, threshold: float) -> "Jaccard":
        """Create the bounds for a threshold in (0, 1], approximated by a fraction with denominator at most 10**6."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must lie above 0 and be at most 1")
        return cls(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())

    @property
    def witnesses(self) -> int:
        """The number of prefix tokens that two distinct, similar sets are guaranteed to share."""
        return next(
            count for count in (1, 2, 3) if count == 3 or self.allows_others(count)
        )

    def allows_others(self, size: int) -> bool:
        """Return whether a set of this size can meet the threshold with a non-identical set."""
        return size * self.whole >= (size + 1) * self.part

    def smallest_partner(self, size: SetSizes) -> SetSizes:
        """Return the size of the smallest set that can meet the threshold with a set of this size."""
        return -(-size * self.part // self.whole)

    def least_overlap(self, size: SetSizes, other_size: SetSizes) -> SetSizes:
        """Return the minimum overlap that sets of these sizes need to meet the threshold."""
        return -(-(size + other_size) * self.part // (self.part + self.whole))

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees `witnesses` shared tokens with every other similar set."""
        return size - self.smallest_partner(size) + self.witnesses


def iter_candidate_blocks(
    list_ids: np.ndarray, sizes: np.ndarray, positions: np.ndarray, jaccard: Jaccard
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of entries in the same posting list that pass the length and positional filters.

    Entries must be sorted by list, set size and the token's position in its set. A list's entries of equal size
    form a block. A probe scans only blocks of compatible sizes, and skips the rest of a block from the first
    position that leaves too few tokens to reach the required overlap.
    """
    size_keys = np.cumsum(differs_from_previous(list_ids)) << 32 | sizes
    is_block_start = differs_from_previous(size_keys)
    starts = np.flatnonzero(is_block_start)
    block_ids = np.cumsum(is_block_start) - 1
    position_keys = block_ids << 32 | positions
    first_block = size_keys[starts].searchsorted(
        size_keys - sizes + jaccard.smallest_partner(sizes)
    )

    for probes, blocks in expand_ranges(first_block, block_ids + 1):
        block_sizes = sizes[starts[blocks]]
        min_remaining = jaccard.least_overlap(sizes[probes], block_sizes) - (
            jaccard.witnesses - 1
        )
        skip_from = position_keys.searchsorted(
            (blocks << 32) + block_sizes - min_remaining, side="right"
        )
        stops = np.where(
            sizes[probes] - positions[probes] >= min_remaining,
            np.minimum(skip_from, probes),
            0,
        )
        for range_ids, candidates in expand_ranges(starts[blocks], stops):
            yield probes[range_ids], candidates


class OverlapIndex:
    """An inverted index that computes exact overlaps between successive query sets and a fixed list of sets.

    If a query is similar to the previous one, the cached overlaps are updated using only the added and removed
    tokens. In a run of near duplicates, only the first query has to probe all its tokens.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        self.tokens_probed = 0
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self._tokens, self._holders = (
            tokens[order],
            np.repeat(np.arange(len(sets)), self.sizes)[order],
        )
        self._last_set, self._last_overlaps = tokens[:0], np.zeros_like(self.sizes)

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Return the size of each indexed set's intersection with `tokens`, which must be sorted and distinct."""
        added = _set_difference(tokens, self._last_set)
        removed = _set_difference(self._last_set, tokens)
        if len(added) + len(removed) < len(tokens):
            overlaps = (
                self._last_overlaps + self._holding(added) - self._holding(removed)
            )
        else:
            overlaps = self._holding(tokens)
        self._last_set, self._last_overlaps = tokens, overlaps
        return overlaps

    def _holding(self, tokens: np.ndarray) -> np.ndarray:
        self.tokens_probed += len(tokens)
        postings = concat_ranges(
            self._tokens.searchsorted(tokens),
            self._tokens.searchsorted(tokens, side="right"),
        )
        return np.bincount(self._holders[postings], minlength=len(self.sizes))


def _set_difference(tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
    return tokens[~find_sorted(other_tokens, tokens)[0]]
