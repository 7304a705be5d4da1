"""Streaming metrics and alerts.

By default there is no watermark, so all late rows are counted and state is never evicted. Where supported,
`lateness` (e.g. '14 days') sets a watermark that finalizes older windows and evicts their state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jobstrata.feeds.pages import with_parsed_body
from jobstrata.functions.keys import POSTING_KEY, dedup_hash, has_id, job_id
from jobstrata.functions.text import key_form, null_to_empty
from jobstrata.functions.times import utc_date, utc_midnight
from jobstrata.operators.lexicon import Lexicon
from jobstrata.sources import files
from jobstrata.sources.keyed_table import KeyedTable
from jobstrata.sources.lake import Lake
from jobstrata.sources.tables import empty_dataframe
from jobstrata.streaming.sinks import append_to, deduplicate_within_batches, upsert_into

_ALERTS_PATH = "live/role_alerts"


def fetch_health(lake: Lake) -> KeyedTable:
    """Return the table of page counts, failures and payload bytes per source and UTC hour."""
    schema = """
        source string, hour_start timestamp, pages bigint, failed_pages bigint, failure_rate double,
        payload_bytes bigint"""
    return KeyedTable(
        lake.spark, lake.path("live/fetch_health"), schema, ("source", "hour_start")
    )


def monitor_fetches(
    lake: Lake, pages: DataFrame, lateness: str | None = None
) -> DataStreamWriter:
    """Upsert hourly metrics into `fetch_health` as responses arrive, including the current partial hour."""
    events = pages.withWatermark("fetched_at", lateness) if lateness else pages
    hourly_metrics = (
        with_parsed_body(events)
        .groupBy("source", F.window("fetched_at", "1 hour"))
        .agg(
            F.count("*").alias("pages"),
            F.count("failure").alias("failed_pages"),
            F.sum(F.octet_length(null_to_empty("payload"))).alias("payload_bytes"),
        )
    )
    derived_columns = {
        "hour_start": F.col("window.start"),
        "failure_rate": F.col("failed_pages") / F.col("pages"),
    }
    return upsert_into(fetch_health(lake), hourly_metrics.withColumns(derived_columns))


def role_alerts(lake: Lake) -> DataFrame:
    """Read all alerts, one per role and job, with the `batch` in which each first appeared."""
    schema = "role string, dedup_hash string, title_key string, job_id string, arrived_at timestamp, batch bigint"
    if not files.exists(lake.spark, lake.path(_ALERTS_PATH)):
        return empty_dataframe(lake.spark, schema)
    return lake.spark.read.schema(schema).parquet(lake.path(_ALERTS_PATH))


def raise_role_alerts(
    lake: Lake, bronze: DataFrame, roles: Lexicon
) -> DataStreamWriter:
    """Append one alert per role and new job to `role_alerts`, deduplicating across batches and boards."""
    matched = roles.per_match(bronze.filter(has_id()), "title", "role").select(
        "role",
        dedup_hash().alias("dedup_hash"),
        key_form("title").alias("title_key"),
        job_id().alias("job_id"),
    )
    dedup_keys = ["role", "dedup_hash"]
    alerts = deduplicate_within_batches(matched, dedup_keys).dropDuplicates(dedup_keys)
    return append_to(
        lake.path(_ALERTS_PATH), alerts.withColumn("arrived_at", F.current_timestamp())
    )


def rolling_demand(lake: Lake) -> KeyedTable:
    """Return the table of exact distinct posting counts per role and sliding window."""
    schema = "window_start date, window_end date, role string, postings bigint"
    return KeyedTable(
        lake.spark, lake.path("live/rolling_demand"), schema, ("window_start", "role")
    )


def maintain_rolling_demand(
    lake: Lake,
    bronze: DataFrame,
    roles: Lexicon,
    days: int = 7,
    lateness: str | None = None,
) -> DataStreamWriter:
    """Update `rolling_demand` over sliding windows of `days` days with a one-day slide.

    State is keyed by posting to avoid collecting all of a role's postings into one set. Each micro-batch
    increments the stored counts by the number of postings that are new to each window.
    """
    table = rolling_demand(lake)
    matched = roles.per_match(bronze.filter(has_id()), "title", "role").select(
        "role", *POSTING_KEY, "landing_date"
    )
    sightings = deduplicate_within_batches(matched, matched.columns).withColumn(
        "at", utc_midnight("landing_date")
    )
    events = sightings.withWatermark("at", lateness) if lateness else sightings
    new_postings = events.select(
        F.window("at", f"{days} days", "1 day"), "role", *POSTING_KEY
    ).dropDuplicates()

    def increment_counts(batch_df: DataFrame, _: int) -> DataFrame:
        bounds = (
            utc_date(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        )
        batch_counts = batch_df.groupBy(*bounds, "role").count()
        counts = batch_counts.join(
            table.read().drop("window_end"), list(table.keys), "left"
        )
        return counts.withColumn(
            "postings", F.col("count") + F.coalesce("postings", F.lit(0))
        )

    return upsert_into(table, new_postings, increment_counts)
