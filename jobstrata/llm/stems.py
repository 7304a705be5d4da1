"""A blocklist of hashed word stems that get zero probability in the `quality` target model.

A few toxic words are outweighed by the rest of a long, well-formed text, so a smoothed ratio cannot filter it out.
Stems that occur almost exclusively in negative examples are therefore blocked instead of smoothed. A stem is a
word prefix, so the blocklist generalizes to inflected forms in any language.
"""

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.llm.arrays import GOLDEN_GAMMA, differs_from_previous, mix64
from jobstrata.llm.batches import Columns, with_kernel_columns
from jobstrata.llm.texts import split_words, to_utf8_bytes
from jobstrata.llm.totals import sum_counters
from jobstrata.sources.scratch import materialize

STEM_BYTES = (4, 5, 6, 8, 12)
STEM_BUCKETS = 2**20
MIN_RATE_RATIO = 100
MAX_STEMS_PER_TEXT = 3
MIN_VOTES = 2
FALSE_POSITIVE_PROBABILITY = 0.05


def learn_blocked_stems(positive_df: DataFrame, negative_df: DataFrame) -> np.ndarray:
    """Return the hashed stems that distinguish the `text` of `negative_df` from that of `positive_df`.

    A stem qualifies if it is `MIN_RATE_RATIO` times as frequent in negative texts and the difference is significant.
    Each distinct negative text votes for its top `MAX_STEMS_PER_TEXT` stems, which bounds the result size by the
    number of negative rows. Lower-ranked votes count only once per top-ranked stem, so the other words of a heavily
    duplicated text are not blocked. The result is empty if either input has no words.
    """
    labelled_df = positive_df.select("text", F.lit(0).alias("bag")).union(
        negative_df.select("text", F.lit(1))
    )
    scores = _log_likelihood_ratios(
        *sum_counters(labelled_df, _count_stems, 2 * STEM_BUCKETS).reshape(2, -1)
    )
    ranked_df = with_kernel_columns(
        negative_df,
        lambda texts: _select_top_stems(texts, scores),
        "ballot array<bigint>",
        "text",
    )
    # Materialize before exploding, or Spark's inferred filter would recompute `ballot` in a second worker per task.
    top_stems_df = materialize(
        ranked_df.select(F.xxhash64("text").alias("text"), "ballot")
    )
    exploded_df = top_stems_df.select(
        "text", "ballot", F.posexplode("ballot").alias("rank", "stem")
    )
    dedup_key = F.when(F.col("rank") == 0, F.col("text")).otherwise(F.get("ballot", 0))
    votes_df = exploded_df.groupBy("stem").agg(
        F.count_distinct(dedup_key).alias("votes")
    )
    blocked_stems = (
        votes_df.filter(F.col("votes") >= MIN_VOTES).toArrow()["stem"].drop_null()
    )
    return np.sort(blocked_stems.to_numpy().view(np.uint64))


def hash_stems(words: pa.Array) -> np.ndarray:
    """Return one column of stem hashes per word, longest stem first, ignoring case and surrounding punctuation."""
    data, bounds = to_utf8_bytes(
        pc.utf8_lower(pc.ascii_trim(words, string.punctuation))
    )
    padded = np.append(data, np.uint8(ord(" ")))
    prefix_hashes = np.zeros(len(words), np.uint64)
    stems = []
    for length in range(1, max(STEM_BYTES) + 1):
        positions = bounds[:-1] + length - 1
        prefix_hashes = (
            prefix_hashes * GOLDEN_GAMMA
            + padded[np.where(positions < bounds[1:], positions, -1)]
        )
        if length in STEM_BYTES:
            stems.append(mix64(prefix_hashes))
    return np.stack(stems[::-1])


def _stem_buckets(stems: np.ndarray) -> np.ndarray:
    """Return two buckets per stem. Both must qualify, so a single hash collision cannot block a harmless stem."""
    return np.stack([stems % STEM_BUCKETS, stems // STEM_BUCKETS % STEM_BUCKETS]).view(
        np.int64
    )


def _count_stems(batch: pa.RecordBatch, counters: np.ndarray) -> None:
    """Add stem document frequencies to `counters`. Counting once per text stops repeated words from skewing them."""
    words, word_ids, bounds = split_words(batch["text"])
    labels = batch["bag"].to_numpy()
    rows = np.repeat(np.arange(len(batch)), np.diff(bounds))
    for stems in (hash_stems(words) % STEM_BUCKETS**2).view(np.int64):
        pairs = np.sort(rows * STEM_BUCKETS**2 + stems[word_ids])
        row, stem = np.divmod(pairs[differs_from_previous(pairs)], STEM_BUCKETS**2)
        np.add.at(
            counters, (labels[row] * STEM_BUCKETS + _stem_buckets(stem)).ravel(), 1
        )


def _log_likelihood_ratios(
    pos_counts: np.ndarray, neg_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log-likelihood ratio of per-class rates to a pooled rate, or 0 if it does not qualify."""
    scores = np.zeros(len(pos_counts), np.float32)
    if pos_counts.any() and neg_counts.any():
        neg_fraction = neg_counts.sum() / (neg_counts.sum() + pos_counts.sum())
        candidates = np.flatnonzero(
            neg_counts
            > pos_counts * (MIN_RATE_RATIO * neg_fraction / (1 - neg_fraction))
        )
        observed = np.stack([pos_counts[candidates], neg_counts[candidates]])
        expected = np.outer([1 - neg_fraction, neg_fraction], observed.sum(axis=0))
        scores[candidates] = (
            observed * np.log(np.maximum(observed, 1) / expected)
        ).sum(axis=0)
        scores[scores < math.log(STEM_BUCKETS / FALSE_POSITIVE_PROBABILITY)] = 0
    return scores


def _select_top_stems(texts: pa.Array, bucket_scores: np.ndarray) -> Columns:
    """Return each text's top stems by descending score. Each word contributes its best stem, the longest on a tie."""
    words, word_ids, bounds = split_words(texts)
    stems = hash_stems(words)
    scores = bucket_scores[_stem_buckets(stems)].min(axis=0)
    best_stems = stems[scores.argmax(axis=0), np.arange(len(words))].view(np.int64)
    best_scores = scores.max(axis=0)

    def rank_stems(text_word_ids: np.ndarray) -> list[int]:
        candidates = text_word_ids[best_scores[text_word_ids] > 0]
        ranked = best_stems[candidates][
            np.lexsort((best_stems[candidates], -best_scores[candidates]))
        ]
        return list(dict.fromkeys(ranked.tolist()))[:MAX_STEMS_PER_TEXT]

    return [
        [
            rank_stems(text_word_ids)
            for text_word_ids in np.split(word_ids, bounds[1:-1])
        ]
    ]
