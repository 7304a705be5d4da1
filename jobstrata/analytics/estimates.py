"""Approximate aggregations using bounded-size sketches, which merge before the shuffle regardless of skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.keys import has_id, job_id
from jobstrata.functions.text import key_form, null_to_empty
from jobstrata.functions.times import utc_date
from jobstrata.sources.lake import Lake

# 2^14 HyperLogLog registers take 16 KB at most and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_MAX_TRACKED_TITLES = 10_000
_QUANTILE_ACCURACY = 10_000


def store_daily_sketches(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Write an HLL sketch of the postings per source and landing date in `bronze`, and return all stored sketches.

    Sketches for other partitions are retained, so distinct counts remain available after Bronze has expired.
    """
    sketches = (
        bronze.filter(has_id())
        .groupBy("source", "landing_date")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(job_id(), _HLL_LG_CONFIG_K).alias("postings"),
        )
    )
    stored = lake.save(
        "summaries/postings_by_folder",
        sketches,
        partition_by=("landing_date", "source"),
    )
    return stored.withColumn("source", null_to_empty("source"))


def rolling_postings(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Count records and estimate distinct postings in the `days` up to each landing date, per source and for 'ALL'."""
    exploded = (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("source", F.explode(F.array("source", F.lit(None))))
        .withColumn("landing_date", F.date_add("landing_date", "age"))
    )
    windows = exploded.groupBy("landing_date", "source").agg(
        F.min("age").alias("age"),
        F.sum("records").alias("records"),
        F.hll_union_agg("postings").alias("postings"),
    )

    # Union each sketch with itself: an unmerged sketch's estimate depends on input order, a merged one's does not.
    estimate = F.hll_sketch_estimate(F.hll_union("postings", "postings"))
    return windows.filter(F.col("age") == 0).select(
        "landing_date",
        F.coalesce("source", F.lit("ALL")).alias("source"),
        "records",
        estimate.alias("approx_postings"),
    )


def posting_age(silver: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 age of active postings in days, per snapshot and source."""
    valid_postings = silver.filter(
        F.col("is_active") & (F.col("posted_at") <= F.col("last_seen_at"))
    )
    age_days = F.datediff(utc_date("last_seen_at"), utc_date("posted_at"))
    percentiles = (50, 90, 99)
    ages = F.percentile_approx(
        age_days, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return valid_postings.groupBy("snapshot_date", "source").agg(
        F.count("*").alias("postings"),
        *(ages[index].alias(f"p{p}_days") for index, p in enumerate(percentiles)),
    )


def frequent_titles(bronze: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the normalized titles that make up at least `min_share` of the records with a title, in one pass.

    The sketch's count error is under 0.04% of the records. The reporting threshold is 0.05 percentage points
    below `min_share` to avoid false negatives.
    """
    if min_share < 0.001:
        raise ValueError("shares below 0.1% are lost in the sketch's error")
    threshold = min_share - 0.0005
    titles = bronze.select(F.nullif(key_form("title"), F.lit("")).alias("title_key"))
    top_k_sql = (
        f"approx_top_k(title_key, {int(1 / threshold) + 1}, {_MAX_TRACKED_TITLES})"
    )
    summary = titles.agg(
        F.expr(f"{top_k_sql} FILTER (WHERE title_key IS NOT NULL)").alias("leaders"),
        F.count("title_key").alias("total_records"),
    )
    title_counts = summary.select(
        F.inline("leaders").alias("title_key", "approx_records"), "total_records"
    )
    return title_counts.filter(
        F.col("approx_records") >= threshold * F.col("total_records")
    )
