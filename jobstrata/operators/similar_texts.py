"""Near-duplicate text detection over three-word shingles, without an all-pairs comparison.

MinHash LSH banding hashes likely matches into the same buckets. Small buckets are compared pairwise.
Large buckets, such as those caused by shared boilerplate, go through prefix filtering instead,
which is exact and uses only each text's rarest shingles.

Until a pair passes the sketch filter, each text is shuffled only as a numeric id and a sketch of a few bytes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.evaluation import evaluate_once, pushdown_barrier
from jobstrata.functions.sets import jaccard
from jobstrata.functions.text import word_ngrams
from jobstrata.operators.components import connected_components
from jobstrata.operators.joins import salted_join, sparse_join
from jobstrata.operators.ranking import top_per_key
from jobstrata.operators.set_filters import (
    may_reach_similarity,
    find_prefix_pairs,
    sketch,
)
from jobstrata.sources.scratch import materialize

SHINGLE_WORDS = 3
MIN_SIMILARITY = 0.8
LARGE_BUCKET_THRESHOLD = 50

# A pair of similarity s shares a bucket with probability 1 - (1 - s^7)^28: 99.86% at 0.8, and 1 at 1.
_BANDS = 28
_HASHES_PER_BAND = 7

_MIN_SIMILARITY_FRACTION = Fraction(str(MIN_SIMILARITY))


def find_similar_texts(
    texts: DataFrame, large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return id pairs `a` < `b` whose exact Jaccard `similarity` is at least `MIN_SIMILARITY`. A few may be missed.

    `texts` has a unique `text_id` and a `text` of at least `SHINGLE_WORDS` words, normalized to key form.
    """
    texts, entries = _assign_minhash_buckets(texts)

    # Keeping one member more than the threshold is enough to detect a large bucket.
    capped_entries = top_per_key(
        entries, ["bucket"], ["text_id"], large_bucket_threshold + 1
    )
    buckets = capped_entries.groupBy("bucket").agg(
        F.collect_list("text_id").alias("members")
    )
    buckets = materialize(buckets.filter(F.size("members") > 1))
    is_large = F.size("members") > large_bucket_threshold

    small_buckets = buckets.filter(~is_large).withColumn("a", F.explode("members"))
    candidates = small_buckets.select("a", F.explode("members").alias("b"))
    large_buckets = buckets.filter(is_large).select("bucket")
    if not large_buckets.isEmpty():
        large_bucket_texts = texts.join(
            sparse_join(entries, large_buckets, ["bucket"], spread_by=["text_id"]),
            "text_id",
            "left_semi",
        )
        candidates = candidates.union(
            find_prefix_candidates(
                large_bucket_texts.withColumn("chain", F.col("text_id"))
            )
        )
    return _restore_original_ids(_verify_candidates(candidates, texts))


def find_spanning_pairs(texts: DataFrame) -> DataFrame:
    """Return similar pairs, possibly with duplicates, that form the same connected components as all similar pairs.

    Each text is first compared with its buckets' representatives, which clusters near-duplicates in a few comparisons
    per member. The exact prefix filter then runs over all texts to find every similar pair across clusters (`chain`).
    """
    texts, entries = _assign_minhash_buckets(texts)
    representatives = (
        entries.groupBy("bucket")
        .agg(F.min("text_id").alias("a"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    star_candidates = sparse_join(
        entries.toDF("b", "bucket"),
        representatives.drop("size"),
        ["bucket"],
        spread_by=["b"],
    )
    star_edges = materialize(_verify_candidates(star_candidates, texts))
    clustered = texts.join(
        connected_components(star_edges.select("a", "b")).toDF("text_id", "chain"),
        "text_id",
        "left",
    )
    cross_cluster_pairs = find_prefix_candidates(
        clustered.withColumn("chain", F.coalesce("chain", "text_id"))
    )
    return _restore_original_ids(
        star_edges.union(_verify_candidates(cross_cluster_pairs, texts))
    )


def find_prefix_candidates(texts: DataFrame) -> DataFrame:
    """Return candidates (a, b) covering every similar pair with different `chain` values, with few false positives."""
    sets = materialize(
        texts.select(F.col("text_id").alias("id"), "chain", _shingle_hashes())
    )
    return find_prefix_pairs(sets, _MIN_SIMILARITY_FRACTION)


def _assign_minhash_buckets(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized texts with their `sketch`, and one row per `text_id` and MinHash `bucket`.

    In both DataFrames, `text_id` is a numeric surrogate key. The texts keep their original id in `name`.
    """
    hashed = texts.select(F.col("text_id").alias("name"), "text", _shingle_hashes())
    sketched = hashed.withColumns(
        {"sketch": sketch("members"), "buckets": _band_buckets(F.col("members"))}
    )
    materialized = materialize(
        sketched.drop("members").withColumn("text_id", F.monotonically_increasing_id())
    )
    return materialized, materialized.select(
        "text_id", F.explode("buckets").alias("bucket")
    )


def _shingle_hashes() -> Column:
    return pushdown_barrier(
        F.transform(
            word_ngrams("text", SHINGLE_WORDS), lambda shingle: F.xxhash64(shingle)
        )
    ).alias("members")


def _band_buckets(shingle_hashes: Column) -> Column:
    """Return one bucket id per MinHash band. Each hash function is a multiplication modulo 2^64."""
    shape = (_BANDS, _HASHES_PER_BAND)
    multipliers = np.random.default_rng(0).integers(
        2**64, size=shape, dtype=np.uint64
    ) | np.uint64(1)

    @F.arrow_udf("array<bigint>")
    def hash_bands(batch: pa.Array) -> pa.Array:
        values = batch.flatten().to_numpy().view(np.uint64)
        offsets = batch.offsets.to_numpy()
        buckets = np.zeros((len(multipliers), len(batch)), np.uint64)
        for bucket, band in zip(buckets, multipliers):
            for multiplier in band:
                bucket += np.minimum.reduceat(
                    values * multiplier, offsets[:-1] - offsets[0]
                )
        buckets_per_text = pa.FixedSizeListArray.from_arrays(
            buckets.T.ravel().view(np.int64), len(multipliers)
        )
        return buckets_per_text.cast(pa.list_(pa.int64()))

    return hash_bands(shingle_hashes)


def _verify_candidates(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate unordered candidate pairs (a, b) and return those meeting the threshold, with their original ids."""
    ordered = candidates.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    pairs = ordered.toDF("a", "b").distinct()
    sketches = texts.select("text_id", "sketch")
    for side in "ab":
        pairs = pairs.join(sketches.toDF(side, f"sketch_{side}").hint("merge"), side)
    pairs = materialize(
        pairs.filter(
            may_reach_similarity(
                F.col("sketch_a"), F.col("sketch_b"), _MIN_SIMILARITY_FRACTION
            )
        ).select("a", "b")
    )
    candidate_ids = pairs.select(
        F.explode(F.array("a", "b")).alias("text_id")
    ).distinct()
    candidate_texts = sparse_join(
        texts.select("text_id", "name", "text"),
        candidate_ids,
        ["text_id"],
        ["text_id"],
        "left_semi",
    )

    # A representative has the smallest id in its bucket, so join key `a` is the one that can be skewed.
    pairs = salted_join(
        pairs, candidate_texts.toDF("a", "name_a", "text_a"), ["a"], spread_by=["b"]
    )
    pairs = pairs.join(candidate_texts.toDF("b", "name_b", "text_b").hint("merge"), "b")
    shingles = F.struct(
        *(word_ngrams(f"text_{side}", SHINGLE_WORDS).alias(side) for side in "ab")
    )
    scored = pairs.withColumn(
        "similarity",
        pushdown_barrier(
            evaluate_once(shingles, lambda pair: jaccard(pair["a"], pair["b"]))
        ),
    )
    return scored.filter(F.col("similarity") >= MIN_SIMILARITY).select(
        "a", "b", "name_a", "name_b", "similarity"
    )


def _restore_original_ids(pairs: DataFrame) -> DataFrame:
    id_cols = ("name_a", "name_b")
    return pairs.select(
        F.least(*id_cols).alias("a"), F.greatest(*id_cols).alias("b"), "similarity"
    )
