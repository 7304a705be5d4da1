"""Audits of deduplication by job id and by content hash: dropped rows and false merges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstrata.functions.keys import POSTING_KEY, has_id, job_id
from jobstrata.functions.text import unicode_key_form
from jobstrata.layers.silver import latest_per_job


def dedup_funnel(bronze: DataFrame) -> DataFrame:
    """Count each source's Bronze rows by outcome: missing id, superseded, merged or published."""
    hash_counts = (
        latest_per_job(bronze, long_fields=False)
        .groupBy("dedup_hash", "source")
        .agg(
            F.count("*").alias("jobs"),
            F.sum("records").alias("records"),
            F.min("job_id").alias("first_id"),
        )
        .withColumn(
            "is_kept",
            F.col("first_id")
            == F.min("first_id").over(Window.partitionBy("dedup_hash")),
        )
    )
    job_count = F.col("jobs")
    is_kept = F.col("is_kept")
    dedup_counts = hash_counts.groupBy("source").agg(
        F.sum(F.col("records") - job_count).alias("superseded"),
        F.sum(F.when(is_kept, job_count - 1)).alias("merged_same_source"),
        F.sum(F.when(~is_kept, job_count)).alias("merged_other_source"),
        F.count_if(is_kept).alias("fact_rows"),
    )
    totals = bronze.groupBy("source").agg(
        F.count("*").alias("bronze_rows"), F.count_if(~has_id()).alias("missing_id")
    )
    return totals.join(dedup_counts, "source", "left").fillna(0)


def find_false_merges(silver: DataFrame) -> DataFrame:
    """Find content hashes shared by distinct jobs because hashing ignores '+', '#' and non-ASCII letters.

    `wrongly_dropped` counts active rows that differ in those characters from the row retained in the fact mart.
    """
    normalized_fields = (
        unicode_key_form(field, keep="+#") for field in ("company", "title", "location")
    )
    variants = (
        silver.filter("is_active")
        .groupBy("snapshot_date", "dedup_hash", F.concat_ws("|", *normalized_fields))
        .agg(F.count("*").alias("rows"), F.min("job_id").alias("first_id"))
    )
    hash_stats = variants.groupBy("snapshot_date", "dedup_hash").agg(
        F.sum("rows").alias("postings"),
        F.count("*").alias("variants"),
        F.min("first_id").alias("kept_job_id"),
        (F.sum("rows") - F.min_by("rows", "first_id")).alias("wrongly_dropped"),
    )
    return hash_stats.filter(F.col("variants") > 1)


def find_job_id_collisions(bronze: DataFrame) -> DataFrame:
    """Find ids shared by multiple boards of one source, which Silver deduplicates into a single posting.

    `shared_dates` counts the days on which multiple boards listed the id, ruling out a move between boards.
    """
    board_days = (
        bronze.filter(has_id() & F.col("board_token").isNotNull())
        .groupBy(*POSTING_KEY, "board_token")
        .agg(F.sort_array(F.collect_set("landing_date")).alias("days"))
        .select(*POSTING_KEY, "board_token", F.posexplode("days").alias("index", "day"))
    )

    # Count each board only on its first day, so the daily counts sum to the distinct board count.
    daily_stats = board_days.groupBy(*POSTING_KEY, "day").agg(
        F.count_if(F.col("index") == 0).alias("boards"),
        F.min("board_token").alias("first_board"),
        F.max("board_token").alias("last_board"),
    )
    id_stats = daily_stats.groupBy(*POSTING_KEY).agg(
        job_id().alias("job_id"),
        F.sum("boards").alias("boards"),
        F.min("first_board").alias("first_board"),
        F.max("last_board").alias("last_board"),
        F.count_if(F.col("first_board") != F.col("last_board")).alias("shared_dates"),
    )
    return id_stats.filter(F.col("boards") > 1)


def source_overlap(silver: DataFrame) -> DataFrame:
    """Count the jobs in `source` that also appear in `other_source`, per snapshot and ordered source pair.

    Jobs are pre-aggregated by source combination, so pairing explodes aggregate rows instead of individual jobs.
    """
    combinations = (
        silver.filter("is_active")
        .groupBy("snapshot_date", "dedup_hash")
        .agg(F.sort_array(F.collect_set("source")).alias("listed_on"))
        .groupBy("snapshot_date", "listed_on")
        .count()
    )
    source_pairs = (
        combinations.withColumn("source", F.explode("listed_on"))
        .withColumn(
            "sources", F.collect_set("source").over(Window.partitionBy("snapshot_date"))
        )
        .withColumn(
            "other_source", F.explode(F.array_remove("sources", F.col("source")))
        )
    )
    is_shared = F.array_contains("listed_on", F.col("other_source"))
    overlap = source_pairs.groupBy("snapshot_date", "source", "other_source").agg(
        F.sum("count").alias("jobs"),
        F.sum(F.when(is_shared, F.col("count")).otherwise(0)).alias("shared"),
    )
    return overlap.withColumn("share", F.col("shared") / F.col("jobs"))
