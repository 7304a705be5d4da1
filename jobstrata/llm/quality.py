"""Quality selection by importance resampling (DSIR: Xie et al., NeurIPS 2023).

Two bag-of-hashed-n-grams models are fitted: a target model on documents labelled as good, and a raw model on the
whole corpus. A document's importance weight is its target-to-raw likelihood ratio. Adding Gumbel noise to the log
weights and keeping the top k samples k documents without replacement, in proportion to their weights.

The features are unigrams and bigrams of both words and word shapes. Shapes generalize to unseen words by capturing
capitalization, punctuation and repetition. Given negative examples, such as toxic documents, the model also learns
a blocklist of their characteristic word `stems`. Texts with too many blocked words are never sampled.
"""

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.llm.arrays import GOLDEN_GAMMA, mix64, segment_sums
from jobstrata.llm.batches import Columns, with_kernel_columns
from jobstrata.llm.draws import uniform
from jobstrata.llm.stems import hash_stems, learn_blocked_stems
from jobstrata.llm.texts import hash_words, split_words, to_utf8_bytes
from jobstrata.llm.totals import kth_largest, sum_counters
from jobstrata.sources.scratch import materialize

# Additive smoothing: these pseudo-counts shrink each bucket's ratio towards 1, so rare n-grams have little effect.
PRIOR_COUNT = 30.0
HELD_OUT_SHARE = 0.25
ODDS_THRESHOLD = 1_000
_PUNCTUATION = np.array(
    [code if code < 128 and not chr(code).isalnum() else 0 for code in range(256)],
    np.uint64,
)


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target to raw probability, and the minimum log weight of a good text (`pass_mark`).

    `ruled_out` is the stem blocklist, and `tolerated` is the maximum number of blocked words allowed in a text.
    """

    log_ratios: np.ndarray
    pass_mark: float = 0.0
    ruled_out: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    tolerated: int = 0

    def weigh(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace `log_weight` and the `ruled_out_words` count for each full text; both are 0 without words."""
        return with_kernel_columns(
            docs, self._weigh_batch, "log_weight double, ruled_out_words bigint", text
        )

    def _weigh_batch(self, texts: pa.Array) -> Columns:
        words, word_ids, offsets = split_words(texts)
        features = _hashed_features(words, word_ids, offsets, len(self.log_ratios) // 2)
        log_ratios = sum(self.log_ratios[feature] for feature in features)
        is_blocked = np.isin(hash_stems(words), self.ruled_out).any(axis=0)
        return [
            segment_sums(log_ratios, offsets),
            segment_sums(is_blocked[word_ids], offsets, np.int64),
        ]


def fit_importance(
    docs: DataFrame,
    positives: DataFrame,
    negatives: DataFrame | None = None,
    max_labels: int = 200_000,
    target_recall: float = 0.998,
    n_buckets: int = 2**14,
    key: str = "doc_id",
    text: str = "text",
) -> ImportanceModel:
    """Fit the raw model on all `docs`, and the target model on those whose `key` appears in `positives`.

    At most `max_labels` labelled keys are sampled by hash. A quarter of the positives are held out to calibrate
    `pass_mark`: the weight that a `target_recall` fraction of them reach, capped at 1 and divided by `ODDS_THRESHOLD`.
    This avoids discarding half of a clean corpus, and lets texts that are too short to score reliably pass. Word
    features and shape features each use `n_buckets` hash buckets.

    The stem blocklist is learned from the documents in `negatives`. The limit on blocked words is set to retain a
    `target_recall` fraction of the held-out set, and is usually 0.

    Null, duplicate and unmatched keys are ignored, and a key with both labels counts as negative. If there are no
    target words, all weights are 1 and the blocklist is empty.
    """
    roles = F.broadcast(
        materialize(_assign_label_roles(positives, negatives, max_labels, key))
    )
    texts = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(roles, "key", "left")
        .drop("key")
    )

    def count_features(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        words, word_ids, offsets = split_words(batch["text"])
        is_target = (
            pc.equal(batch["role"], "target")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        counter_offsets = np.repeat(is_target * 2 * n_buckets, np.diff(offsets))
        for feature in _hashed_features(words, word_ids, offsets, n_buckets):
            counters += np.bincount(counter_offsets + feature, minlength=len(counters))

    other_counts, target_counts = sum_counters(
        texts, count_features, 4 * n_buckets
    ).reshape(2, -1)
    raw_counts = other_counts + target_counts
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    model = ImportanceModel(
        np.log((target_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT))
    )
    labelled = materialize(texts.filter("role IS NOT NULL"))
    if negatives is not None:
        blocked_stems = learn_blocked_stems(
            labelled.filter("role = 'target'"), labelled.filter("role = 'unwanted'")
        )
        model = replace(model, ruled_out=blocked_stems)
    held_out = model.weigh(labelled.filter("role = 'held out'"))
    weight_quantiles, count_quantiles = held_out.approxQuantile(
        ["log_weight", "ruled_out_words"], [1 - target_recall, target_recall], 1e-5
    )
    min_log_weight = min([0.0, *weight_quantiles[:1]]) - math.log(ODDS_THRESHOLD)
    return replace(
        model,
        pass_mark=min_log_weight,
        tolerated=int(max(count_quantiles[1:], default=0)),
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample `k` documents with Gumbel top-k. `k` defaults to the number of eligible documents reaching `pass_mark`.

    Returns all rows and columns, with `log_weight`, `sampling_key` (log weight plus noise), `ruled_out_words` and
    `selected` added or replaced. Texts are never shuffled, but are scored twice: once to find the k-th sampling key
    and again when the result is evaluated.

    The noise is deterministic given `key` and `seed`, even for a null key. All rows tied with the k-th are selected,
    so duplicate rows get the same outcome. Null and blank texts, and those exceeding the model's limit on blocked
    words, have a null sampling key and are never selected. Long texts are not truncated, and empty input gives
    empty output.
    """
    gumbel = -F.log(-F.log(uniform("resample", seed, key)))
    is_eligible = F.col(text).rlike(r"[^\x20\x09-\x0D]") & (
        F.col("ruled_out_words") <= model.tolerated
    )
    scored_docs = model.weigh(docs, text).withColumn(
        "sampling_key", F.when(is_eligible, F.col("log_weight") + gumbel)
    )
    scores = materialize(scored_docs.select("log_weight", "sampling_key")).dropna()
    k = (
        scores.filter(F.col("log_weight") >= model.pass_mark).count()
        if k is None
        else min(k, scores.count())
    )
    cutoff = kth_largest(scores, "sampling_key", k) if k > 0 else math.inf
    return scored_docs.withColumn(
        "selected", F.coalesce(F.col("sampling_key") >= cutoff, F.lit(False))
    )


def _assign_label_roles(
    positives: DataFrame, negatives: DataFrame | None, max_labels: int, key: str
) -> DataFrame:
    """Return at most `max_labels` labelled keys, each with a `role` of 'target', 'held out' or 'unwanted'."""
    labels = positives.select(
        F.col(key).alias("key"), F.lit(False).alias("is_unwanted")
    )
    if negatives is not None:
        labels = labels.union(negatives.select(key, F.lit(True)))
    positive_role = F.when(
        uniform("held out", 0, "key") > HELD_OUT_SHARE, "target"
    ).otherwise("held out")
    role = F.when(F.bool_or("is_unwanted"), "unwanted").otherwise(positive_role)
    return (
        labels.dropna()
        .groupBy("key")
        .agg(role.alias("role"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_labels)
    )


def _hashed_features(
    words: pa.Array, word_ids: np.ndarray, offsets: np.ndarray, n_buckets: int
) -> list[np.ndarray]:
    """Return the unigram and bigram bucket indices, by word and by shape, for every word from `split_words`."""
    prev_ids = np.roll(word_ids, 1)
    prev_ids[offsets[:-1][np.diff(offsets) > 0]] = len(words)
    word_hashes, shape_hashes = (
        np.append(hashes, np.uint64(1))
        for hashes in (hash_words(words), _hash_word_shapes(words))
    )
    word_unigrams = word_hashes[word_ids]
    shape_unigrams = shape_hashes[word_ids] + (word_ids == prev_ids) * GOLDEN_GAMMA

    def to_bucket(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * n_buckets >> 32).view(np.int64)

    word_features = [
        to_bucket(word_unigrams),
        to_bucket(word_hashes[prev_ids] * GOLDEN_GAMMA + word_unigrams),
    ]
    return [
        *word_features,
        n_buckets + to_bucket(shape_unigrams),
        n_buckets + to_bucket(shape_hashes[prev_ids] * GOLDEN_GAMMA + shape_unigrams),
    ]


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's case, character classes, and leading and trailing punctuation."""
    data, offsets = to_utf8_bytes(words)
    codes = _PUNCTUATION[data[offsets[:-1]]] << 8 | _PUNCTUATION[data[offsets[1:] - 1]]
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_decimal,
    ):
        codes = codes << 1 | predicate(words).to_numpy(zero_copy_only=False)
    return mix64(codes + GOLDEN_GAMMA)
