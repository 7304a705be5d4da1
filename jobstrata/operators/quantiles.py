"""Exact per-group quantiles, computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from jobstrata.sources.scratch import materialize

# Values are binned into log-scale bands, each 0.01% wider than the previous one.
_BANDS_PER_LOG_UNIT = 10_000


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the `count` and linearly interpolated quantiles of a positive `value_col` per group of non-null `keys`.

    Spark's `percentile` holds all distinct values of a group in one buffer. This instead uses a histogram of narrow
    bands to locate each target rank, then sorts only the distinct values in those few bands.
    """
    band = F.floor(F.ln(value_col) * _BANDS_PER_LOG_UNIT)
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("weight"))
        .withColumn("band", band)
    )
    value_counts = materialize(value_counts).dropna()

    group_window = Window.partitionBy(*keys)
    bands = value_counts.groupBy(*keys, "band").agg(F.sum("weight").alias("weight"))
    bands = bands.withColumns(
        {
            "count": F.sum("weight").over(group_window),
            "below": _cumulative_weight_before(group_window.orderBy("band")),
        }
    )
    positions = {
        name: quantile * (F.col("count") - 1) for name, quantile in quantiles.items()
    }
    ranks = F.array(
        *(
            round_fn(position)
            for position in positions.values()
            for round_fn in (F.floor, F.ceil)
        )
    )
    target_bands = bands.filter(F.exists(ranks, _contains_rank)).drop("weight")

    band_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    ranked = value_counts.join(target_bands, [*keys, "band"]).withColumn(
        "below", F.col("below") + _cumulative_weight_before(band_window)
    )

    def interpolate(position: Column) -> Column:
        low, high = (
            F.max(F.when(_contains_rank(round_fn(position)), F.col(value_col)))
            for round_fn in (F.floor, F.ceil)
        )
        return low + (high - low) * (position - F.floor(position))

    return ranked.groupBy(*keys, "count").agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def _cumulative_weight_before(window: WindowSpec) -> Column:
    return F.sum("weight").over(window) - F.col("weight")


def _contains_rank(rank: Column) -> Column:
    return (rank >= F.col("below")) & (rank < F.col("below") + F.col("weight"))
