"""Salting and tiling helpers that split skewed groups into task-sized units of work."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.operators.joins import lookup_join


def split_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    limit: int,
    weight: Column | int = 1,
    estimate_from: float = 1.0,
) -> DataFrame:
    """Salt groups into parts of about `limit` weight, adding the part count (`parts`) and each row's salt (`part`).

    Only groups over the limit are in the lookup table, so most inputs need no shuffle. Weights can be estimated
    from a sample of fraction `estimate_from`; this affects how balanced the parts are but never drops rows.
    """
    sample_df = df.sample(estimate_from, seed=0) if estimate_from < 1 else df
    counts_df = sample_df.groupBy(*keys).agg(
        F.ceil(F.sum(F.lit(weight)) / (limit * estimate_from)).alias("parts")
    )
    joined_df = lookup_join(
        df, counts_df.filter("parts > 1"), keys, [salt_by], "left"
    ).fillna({"parts": 1})
    return joined_df.withColumn("part", F.pmod(F.xxhash64(salt_by), F.col("parts")))


def replicate_to_tiles(salted_df: DataFrame) -> DataFrame:
    """Replicate rows to tiles (`low`, `high`), with one tile per unordered pair of parts in a group."""
    pairs_df = salted_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return pairs_df.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    ).drop("other")


def repartition_and_sort(df: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Repartition by `key` and sort within partitions. An explicit count stops AQE from coalescing expensive tasks."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, key).sortWithinPartitions(key, *sort_cols)
