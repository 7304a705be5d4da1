"""Incremental updates to the Bronze, Silver and fact tables, as an alternative to daily rebuilds.

Stream writers are returned unstarted so that the caller can choose the trigger.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jobstrata.feeds.normalize import normalize_postings
from jobstrata.feeds.pages import with_parsed_body
from jobstrata.layers.silver import latest_per_job
from jobstrata.sources.keyed_table import KeyedTable
from jobstrata.sources.lake import Lake
from jobstrata.streaming.sinks import upsert_into


def land_pages(lake: Lake, pages: DataFrame) -> list[DataStreamWriter]:
    """Append the postings of arriving feed pages to Bronze, and failed pages to `quarantine/feed_pages`.

    Each page stands alone: waiting to learn the fate of its whole fetch would hold the stream up.
    """
    bronze_writer = lake.bronze.stream_writer(normalize_postings(pages))
    failed_pages = (
        with_parsed_body(pages).filter(F.col("failure").isNotNull()).drop("body")
    )
    quarantine_writer = failed_pages.writeStream.format("parquet").option(
        "path", lake.path("quarantine/feed_pages")
    )
    return [
        bronze_writer.option("checkpointLocation", lake.path("checkpoints/bronze")),
        quarantine_writer.option(
            "checkpointLocation", lake.path("checkpoints/failed_pages")
        ),
    ]


def live_silver_table(lake: Lake) -> KeyedTable:
    """Return the table holding the latest record for each posting."""
    schema = """
        job_id string, source string, source_job_id string, company string, title string, location string,
        is_remote boolean, posted_at timestamp, dedup_hash string, first_landed date, last_landed date"""
    return KeyedTable(lake.spark, lake.path("live/silver"), schema, ("job_id",))


def maintain_silver(lake: Lake, bronze: DataFrame) -> DataStreamWriter:
    """Upsert each micro-batch's postings into `live_silver_table`, using the daily job's deduplication rule."""
    return upsert_into(
        live_silver_table(lake), latest_per_job(bronze, long_fields=False)
    )


def live_fact_table(lake: Lake) -> KeyedTable:
    """Return the table holding the canonical posting and active `listings` count per job and snapshot."""
    schema = """
        snapshot_date date, dedup_hash string, job_id string, source string, company string, title string,
        location string, is_remote boolean, listings bigint"""
    keys = ("snapshot_date", "dedup_hash")
    return KeyedTable(
        lake.spark,
        lake.path("live/fact"),
        schema,
        keys,
        partition_by=("snapshot_date",),
    )


def maintain_fact(lake: Lake, silver: DataFrame) -> DataStreamWriter:
    """Upsert into `live_fact_table`, keeping the active posting with the smallest `job_id` as canonical."""
    table = live_fact_table(lake)
    listing = F.struct("job_id", "source", "company", "title", "location", "is_remote")
    active_postings = silver.filter("is_active")
    jobs = active_postings.groupBy(*table.keys).agg(
        F.min(listing).alias("kept"), F.count("*").alias("listings")
    )
    return upsert_into(table, jobs.select(*table.keys, "kept.*", "listings"))
