"""Sessionize postings into active periods (spells) and match jobs across feeds.

Both jobs must handle arbitrarily late data. Each keeps one small row per key in the state store, pre-aggregated
before the shuffle, and writes only the rows a micro-batch updates. Spells and matches are views over those rows,
so no batch reads earlier output, and a hot ID or job is never concentrated in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jobstrata.feeds.formats import AGGREGATOR
from jobstrata.functions.keys import POSTING_KEY, dedup_hash, has_id, job_id
from jobstrata.operators.joins import lookup_join, salted_join
from jobstrata.sources.keyed_table import KeyedTable
from jobstrata.sources.lake import Lake
from jobstrata.streaming.sinks import upsert_into


def track_spells(lake: Lake, bronze: DataFrame) -> DataStreamWriter:
    """Upsert record counts per posting, date and ingestion run (`landing`) for `listing_spells`.

    `BronzeStore.read_stream` provides `landing`. Records without it add to the counts but never supersede them.
    """
    table = _daily_sightings_table(lake)
    records = (
        bronze
        if "landing" in bronze.columns
        else bronze.withColumn("landing", F.lit(""))
    )
    counts = (
        records.filter(has_id())
        .groupBy(*table.keys)
        .agg(F.count("*").alias("sightings"))
    )
    return upsert_into(
        table,
        counts,
        lambda df, batch_id: df.withColumn("batch", F.lit(batch_id).cast("bigint")),
    )


def listing_spells(lake: Lake, max_gap_days: int = 7) -> DataFrame:
    """Return one row per posting and spell, with its first and last landing date and its record count.

    A gap of more than `max_gap_days` starts a new spell; a late row can fill the gap and merge the spells.
    When a Bronze partition is re-ingested, its records from earlier batches are excluded.
    """
    counts = _daily_sightings_table(lake).read()
    partition_keys = ["source", "landing_date"]
    runs = (
        counts.filter(F.col("landing") != "")
        .groupBy(*partition_keys, "landing")
        .agg(F.min("batch").alias("since"))
    )
    latest = runs.groupBy(*partition_keys).agg(F.max("since").alias("since"))
    valid = lookup_join(
        counts, latest, partition_keys, ["source_job_id"], "left"
    ).filter("since IS NULL OR batch >= since")

    posting_window = Window.partitionBy(*POSTING_KEY).orderBy("landing_date")
    gap_days = F.datediff("landing_date", F.lag("landing_date").over(posting_window))
    return (
        valid.withColumn("after_gap", gap_days > max_gap_days)
        .withColumn("spell", F.count_if("after_gap").over(posting_window))
        .groupBy(*POSTING_KEY, "spell")
        .agg(
            F.min("landing_date").alias("spell_start"),
            F.max("landing_date").alias("spell_end"),
            F.sum("sightings").alias("sightings"),
        )
        .drop("spell")
    )


def match_aggregator(lake: Lake, bronze: DataFrame) -> DataStreamWriter:
    """Upsert each job's landing dates on the aggregator and company boards for `aggregator_matches`.

    Dates are grouped per posting for the aggregator and per source for boards, so duplicates cause no join fan-out.
    """
    table = _days_per_job_table(lake)
    records = bronze.filter(has_id()).withColumn("dedup_hash", dedup_hash())
    keyed_records = records.withColumn(
        "job_id", F.when(F.col("source") == AGGREGATOR, job_id()).otherwise("")
    )
    return upsert_into(
        table,
        keyed_records.groupBy(*table.keys).agg(
            F.collect_set("landing_date").alias("days")
        ),
    )


def aggregator_matches(lake: Lake, max_days: int = 3) -> DataFrame:
    """Return aggregator postings whose job also appeared on an `other_source` company board within `max_days`."""
    job_dates = _days_per_job_table(lake).read()
    is_aggregator = F.col("source") == AGGREGATOR
    boards = job_dates.filter(~is_aggregator).selectExpr(
        "dedup_hash", "source AS other_source", "days AS board_days"
    )

    def is_within_tolerance(day: Column) -> Column:
        return F.exists(
            "board_days",
            lambda board_day: F.abs(F.datediff(day, board_day)) <= max_days,
        )

    candidates = salted_join(
        job_dates.filter(is_aggregator), boards, ["dedup_hash"], spread_by=["job_id"]
    )
    return candidates.filter(F.exists("days", is_within_tolerance)).select(
        "job_id", "dedup_hash", "other_source"
    )


def _daily_sightings_table(lake: Lake) -> KeyedTable:
    schema = "source string, source_job_id string, landing_date date, landing string, sightings bigint, batch bigint"
    return KeyedTable(
        lake.spark,
        lake.path("live/daily_sightings"),
        schema,
        (*POSTING_KEY, "landing_date", "landing"),
    )


def _days_per_job_table(lake: Lake) -> KeyedTable:
    schema = "dedup_hash string, source string, job_id string, days array<date>"
    return KeyedTable(
        lake.spark,
        lake.path("live/days_per_job"),
        schema,
        ("dedup_hash", "source", "job_id"),
    )
