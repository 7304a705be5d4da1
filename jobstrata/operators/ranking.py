"""Helpers for selecting the top N rows per group and the latest snapshot of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based row number in `rank_col`.

    Spark applies the limit in each task before the shuffle (a partial WindowGroupLimit), so even a huge
    group shuffles only `n` rows per task. The filter must directly follow the window for this to apply.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with all of its columns."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows with the latest `snapshot_date`. On a partitioned table this prunes partitions."""
    return df.filter(F.col("snapshot_date") == latest(df, "snapshot_date"))


def latest(df: DataFrame, column: str) -> Column:
    """Return the maximum value of a column as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def distinct_dates(df: DataFrame, column: str) -> Column:
    """Return a date column's distinct values in ascending order as a scalar subquery (at most one per calendar day)."""
    return (
        df.select(column).distinct().agg(F.sort_array(F.collect_list(column))).scalar()
    )
