"""Named end-to-end queries. Each loads its input tables into a temporary lake, runs a job and returns the result."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.feeds.fetch import fetch_pages
from jobstrata.feeds.normalize import normalize_postings
from jobstrata.feeds.registry import load_boards, select_boards
from jobstrata.feeds.transport import SavedResponses
from jobstrata.functions.times import run_time_on
from jobstrata.layers.gold import build_fact
from jobstrata.plans import landing
from jobstrata.plans.backfill import backfill
from jobstrata.plans.inventory import bronze_inventory, snapshot_inventory
from jobstrata.plans.publish import (
    publish_demand,
    publish_fact,
    publish_gold,
    publish_silver,
)
from jobstrata.plans.refresh import RefreshFailed, RefreshRun, refresh, restart
from jobstrata.sources.catalog import register_marts
from jobstrata.sources.lake import DEMAND_TABLE, FACT_TABLE, Lake
from jobstrata.sources.scratch import materialize
from jobstrata.sources.tables import ensure_min_partitions, load_table


def land_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the saved responses of registered boards and return the Bronze records."""
    lake = Lake.temporary(spark)
    landing.land_bronze(
        lake, load_boards(spark, sf_dir), _load_feed_pages(spark, sf_dir)
    )
    return lake.bronze.read()


def fetch_and_land(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetch and ingest all pages from the latest saved responses, and return posting counts per board."""
    boards = load_boards(spark, sf_dir)
    transport = SavedResponses(load_table(spark, sf_dir, "feed_pages"))
    pages = materialize(fetch_pages(select_boards(boards), transport))
    counts = landing.land_bronze(Lake.temporary(spark), boards, pages).counts
    return counts.filter(F.col("level") == "board").select(
        "source", "token", "postings"
    )


def reland_same_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each day in two runs, split at noon UTC, and return the Bronze inventory per board."""
    lake = Lake.temporary(spark)
    pages, _ = landing.validate_pages(
        load_boards(spark, sf_dir), _load_feed_pages(spark, sf_dir)
    )
    before_noon = F.pmod(F.unix_seconds("fetched_at"), F.lit(24 * 3_600)) < 12 * 3_600
    for run_filter in (before_noon, ~before_noon):
        lake.bronze.write(normalize_postings(pages.filter(run_filter)))
    return bronze_inventory(lake).drop("remote_records")


def bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a Silver snapshot from all Bronze records, as of the latest landing date."""
    lake = _build_bronze_lake(spark, sf_dir)
    run_date = _run_date(lake)
    publish_silver(lake, run_date, run_time_on(run_date))
    return lake.silver.read()


def silver_to_gold_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the fact mart for every Silver snapshot."""
    lake = _build_silver_lake(spark, sf_dir)
    publish_fact(lake, lake.silver.dates())
    return lake.fact.read()


def silver_to_gold_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the demand mart for every Silver snapshot, using the built-in roles."""
    lake = Lake.temporary(spark)
    lake.fact.write(build_fact(load_table(spark, sf_dir, "silver_jobs")))
    publish_demand(lake, lake.fact.dates())
    return lake.demand.read()


def daily_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the latest landing date and return the demand mart with Silver and fact row counts."""
    lake = _build_bronze_lake(spark, sf_dir)
    with _temporary_database(spark) as database:
        run = _refresh_for_date(lake, database, _run_date(lake))
        demand = materialize(spark.table(f"{database}.{DEMAND_TABLE}"))
    return demand.select(
        "snapshot_date",
        "role",
        "job_count",
        F.lit(run.completed["silver"]).cast("bigint").alias("silver_rows"),
        F.lit(run.completed["fact"]).cast("bigint").alias("fact_rows"),
    )


def feeds_to_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest new feed pages into an existing lake, refresh it and return posting counts per source."""
    lake = _build_bronze_lake(spark, sf_dir)
    landing.land_bronze(
        lake, load_boards(spark, sf_dir), _load_feed_pages(spark, sf_dir)
    )
    with _temporary_database(spark) as database:
        _refresh_for_date(lake, database, _run_date(lake))
        fact_sql = f"""SELECT snapshot_date, source, count(*) AS postings, count_if(is_remote) AS remote_postings
                       FROM {database}.{FACT_TABLE} GROUP BY snapshot_date, source"""
        fact_counts = materialize(spark.sql(fact_sql))
    silver_counts = (
        lake.silver.read()
        .groupBy("snapshot_date", "source")
        .agg(F.count("*").alias("silver_rows"))
    )
    return silver_counts.join(fact_counts, ["snapshot_date", "source"], "left").fillna(
        0
    )


def register_gold_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register both marts, publish and register the latest snapshot, then query per-snapshot totals via SQL."""
    lake = _build_silver_lake(spark, sf_dir)
    dates = lake.silver.dates()
    with _temporary_database(spark) as database:
        for batch in (dates[:-1], dates[-1:]):
            publish_gold(lake, batch)
            register_marts(lake, database)
        queries = (
            f"""SELECT '{table}' AS table_name, snapshot_date, count(*) AS row_count, sum({measure}) AS measure_total
                FROM {database}.{table} GROUP BY snapshot_date"""
            for table, measure in (
                (FACT_TABLE, "posting_count"),
                (DEMAND_TABLE, "job_count"),
            )
        )
        return materialize(spark.sql(" UNION ALL ".join(queries)))


def refresh_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt the second of two refreshes before its demand stage, restart it and return the snapshot inventory."""
    lake = _build_bronze_lake(spark, sf_dir)
    dates = lake.bronze.landing_dates()

    def fail_before_demand(stage: str) -> None:
        if stage == "demand":
            raise InterruptedError("stopped for a recovery drill")

    with _temporary_database(spark) as database:
        for run_date in dates[-2:-1]:
            _refresh_for_date(lake, database, run_date)
        for run_date in dates[-1:]:
            with suppress(RefreshFailed):
                refresh(
                    lake,
                    database,
                    run_date,
                    run_time_on(run_date),
                    before_stage=fail_before_demand,
                )
            restart(lake)
    return snapshot_inventory(lake)


def rebuild_latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the latest snapshot without unregistered boards and return per-snapshot totals for both marts."""
    lake = _build_silver_lake(spark, sf_dir)
    dates = lake.silver.dates()
    publish_gold(lake, dates)
    publish_gold(lake, dates[-1:], boards=load_boards(spark, sf_dir))
    matches = (
        lake.demand.read()
        .groupBy("snapshot_date")
        .agg(F.sum("job_count").alias("role_matches"))
    )
    return (
        _count_rows_per_snapshot(lake.fact.read(), "fact_rows")
        .join(matches, "snapshot_date", "left")
        .fillna(0)
    )


def backfill_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill each landing date from the Bronze data available as of that date, and return demand with row counts."""
    lake = _build_bronze_lake(spark, sf_dir)
    backfill(lake)
    return (
        lake.demand.read()
        .join(
            _count_rows_per_snapshot(lake.silver.read(), "silver_rows"), "snapshot_date"
        )
        .join(_count_rows_per_snapshot(lake.fact.read(), "fact_rows"), "snapshot_date")
    )


def _load_feed_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_min_partitions(load_table(spark, sf_dir, "feed_pages"))


def _build_bronze_lake(spark: SparkSession, sf_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    lake.bronze.write(
        ensure_min_partitions(
            load_table(spark, sf_dir, "bronze_postings"), "source", "landing_date"
        )
    )
    return lake


def _build_silver_lake(spark: SparkSession, sf_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    lake.silver.write(
        ensure_min_partitions(load_table(spark, sf_dir, "silver_jobs"), "snapshot_date")
    )
    return lake


@contextmanager
def _temporary_database(spark: SparkSession) -> Iterator[str]:
    """Yield a unique database name and drop the database on exit. External table files are not deleted."""
    name = f"jobstrata_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def _run_date(lake: Lake) -> date:
    return max(lake.bronze.landing_dates(), default=datetime.now(UTC).date())


def _refresh_for_date(lake: Lake, database: str, run_date: date) -> RefreshRun:
    return refresh(lake, database, run_date, run_time_on(run_date))


def _count_rows_per_snapshot(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("snapshot_date").agg(F.count("*").alias(count_col))
