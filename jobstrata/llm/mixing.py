"""Mix sources to target weights by Poisson resampling, using only built-in DataFrame functions.

A source's rate is its target size divided by its actual size. Each document's key is hashed to draw a Poisson
copy count with that mean, so the same rule downsamples large sources and upsamples small ones.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstrata.llm.draws import uniform
from jobstrata.operators.joins import lookup_join
from jobstrata.sources.scratch import materialize

COPIES_PER_RUN = 1_024


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | int = 1,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Resample documents so that each source has its target share, and shuffle the result globally.

    Shares are proportional to `weights`; unlisted sources are dropped and listed ones without documents are ignored.
    Without `weights` they are proportional to each source's size to the power of 1 / `temperature`. Size is the
    document count, or the sum of `size` with null and negative values treated as 0; a source of size 0 is dropped.
    The expected total size is `epochs` times that of the input.

    All columns are kept, and `copy` (zero-based) and `shuffle_key` (the sort key) are added or replaced. The result
    depends on the keys and `seed`, not on partitioning. Null sources and keys are treated as ordinary values. Rows
    with the same source and key get the same copy count. Texts are not inspected. Empty input gives empty output.
    """
    rates = materialize(
        repetition_rates(docs, weights, temperature, epochs, size, source)
    )
    passthrough_columns = [f"column_{index}" for index in range(len(docs.columns))]
    # Wrap the source in an array for a null-safe join key: arrays compare equal even if they contain a null.
    keyed = docs.select(F.array(source), key, "*").toDF(
        "source", "key", *passthrough_columns
    )
    with_cdf = lookup_join(keyed, _poisson_tables(rates), ["source"], spread_by=["key"])
    draw = uniform("copies", seed, "key")
    num_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda probability: probability < draw)
    )
    sampled = with_cdf.select(
        "key", *passthrough_columns, num_copies.alias("copies")
    ).filter("copies > 0")

    runs = sampled.withColumn(
        "first",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_RUN))),
    )
    if not rates.filter(F.col("rate") > COPIES_PER_RUN).isEmpty():
        has_multiple_runs = F.col("copies") > COPIES_PER_RUN
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        runs = runs.filter(~has_multiple_runs).union(
            runs.filter(has_multiple_runs).repartition(num_partitions, "key", "first")
        )
    last_copy = F.least(F.col("first") + COPIES_PER_RUN, "copies") - 1
    replicated = runs.withColumn("copy", F.explode(F.sequence("first", last_copy)))

    added_columns = {
        "copy": F.col("copy"),
        "shuffle_key": F.xxhash64(F.lit("order"), F.lit(seed), "key", "copy"),
    }
    columns = dict(zip(docs.columns, map(F.col, passthrough_columns))) | added_columns
    return replicated.select(*columns.values()).toDF(*columns).orderBy("shuffle_key")


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | int = 1,
    source: str = "source",
) -> DataFrame:
    """Return each `source` sampled by `mix_sources` with its `size`, target `share` and mean repetition `rate`."""
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and weights and epochs finite and not negative"
        )
    total = F.sum(F.greatest(F.lit(size).cast("double"), F.lit(0.0)))
    sizes = materialize(
        docs.groupBy(F.col(source).alias("source")).agg(total.alias("size"))
    )
    if weights is None:
        weight = F.pow(
            F.try_divide("size", sizes.agg(F.max("size")).scalar()), 1 / temperature
        )
    else:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    weighted = sizes.withColumn("weight", weight).filter("size > 0 AND weight > 0")
    share = F.col("weight") / weighted.agg(F.sum("weight")).scalar()
    rate = epochs * sizes.agg(F.sum("size")).scalar() * F.try_divide(share, "size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF (`cumulative`), starting at its minimum copy count (`fewest`).

    The CDF is truncated at ten standard deviations around the mean, as the tails are below a random draw's
    resolution. Computing the masses from successive ratios keeps them in floating-point range for any rate,
    whereas exp(-rate) underflows from a rate of about 750.
    """
    rate = F.col("rate")
    half_width = 10 * F.sqrt(rate) + 10
    counts = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    running_window = Window.partitionBy("source").orderBy("count")
    log_ratio = F.when(F.col("count") > 0, F.log(rate / F.col("count"))).otherwise(0.0)
    return (
        rates.filter(rate > 0)
        .select(
            F.array("source").alias("source"), "rate", F.explode(counts).alias("count")
        )
        .withColumn("mass", F.exp(F.sum(log_ratio).over(running_window)))
        .withColumn(
            "share",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(
            F.min("count").alias("fewest"),
            F.sort_array(F.collect_list("share")).alias("cumulative"),
        )
    )
