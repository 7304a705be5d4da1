"""Join strategies for heavily skewed keys.

Adaptive query execution (AQE) splits skewed partitions only when both sides come directly from a shuffle, so it
does not help in the common case of joining a DataFrame back to its own aggregate. These joins also prevent
automatic broadcasts, because Spark's size estimates ignore the rows added by `explode`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.sources.scratch import materialize

NUM_SALTS = 1_024
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 16 * 2**20
FILTER_WORDS = 2**20


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup` table with few rows per key, salting the keys with a hash of the `spread_by` columns.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys need one copy and
    hot keys need at most `NUM_SALTS`. `df` is read twice, so materialize it if it is expensive to compute.
    """
    salted = df.withColumn("_salt", _salt(spread_by))
    replicated = (
        salted.select(*join_keys, "_salt")
        .distinct()
        .join(lookup.hint("merge"), list(join_keys))
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def fan_out_join(
    df: DataFrame, other: DataFrame, join_keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join where hot keys on both sides can make the output far larger than the input.

    `df` is salted by `spread_by`. `other` is first distributed by its own row hash, then replicated to each salt
    for its key. AQE sizes partitions by input and would coalesce this join into a few tasks, so an explicit
    repartition preserves parallelism. Both sides are read twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_lane", _salt(spread_by))
    salts_by_key = salted.groupBy(*join_keys).agg(
        F.collect_set("_lane").alias("_lanes")
    )
    replicated = (
        salted_join(other, salts_by_key, join_keys, other.columns)
        .withColumn("_lane", F.explode("_lanes"))
        .drop("_lanes")
    )
    left, right = (
        side.repartition(num_partitions, *join_keys, "_lane")
        for side in (salted, replicated)
    )
    return left.join(right.hint("merge"), [*join_keys, "_lane"]).drop("_lane")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a typically small `lookup` table, broadcasting it if it fits and falling back to `salted_join`.

    The lookup table is materialized once, and its size is checked on the executors before any rows are collected.
    """
    materialized = materialize(lookup)
    if fits_broadcast(materialized):
        return df.join(F.broadcast(materialized), list(join_keys), how)
    return salted_join(df, materialized, join_keys, spread_by, how)


def sparse_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, semi or anti `lookup_join` optimized for wide rows with a low match rate.

    If `lookup` is too large to broadcast, a Bloom filter of `FILTER_WORDS` words is broadcast instead. Only rows
    that pass the filter are shuffled for the exact join; the rest are resolved during the scan.
    """
    materialized = materialize(lookup)
    if fits_broadcast(materialized):
        return df.join(F.broadcast(materialized), list(join_keys), how)
    candidates, unmatched = split_by_bloom_filter(df, materialized, join_keys)
    joined = salted_join(candidates, materialized, join_keys, spread_by, how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches using a Bloom filter of the keys in `lookup`.

    Neither output requires shuffling `df`.
    """
    word_index = F.pmod(F.xxhash64(*join_keys), F.lit(FILTER_WORDS))
    bit_mask = (
        _bloom_bit_mask(join_keys, 1)
        .bitwiseOR(_bloom_bit_mask(join_keys, 2))
        .bitwiseOR(_bloom_bit_mask(join_keys, 3))
    )
    bloom_filter = F.broadcast(
        materialize(
            lookup.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
        )
    )
    might_match = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) == bit_mask
    )
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is within `BROADCAST_ROWS` and, when serialized as JSON, within `BROADCAST_BYTES`.

    The check runs in a single task and stops scanning as soon as the row limit is exceeded.
    """
    limited = df.coalesce(1).limit(BROADCAST_ROWS + 1)
    num_rows, num_bytes = limited.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return num_rows <= BROADCAST_ROWS and (num_bytes or 0) <= BROADCAST_BYTES


def _salt(columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS))


def _bloom_bit_mask(join_keys: Sequence[str], seed: int) -> Column:
    bit_index = F.pmod(F.xxhash64(F.lit(seed), *join_keys), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
