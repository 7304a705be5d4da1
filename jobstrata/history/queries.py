"""Named queries over posting history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.history import changes, current, lifecycle, retention, versions
from jobstrata.operators.ranking import latest
from jobstrata.sources.lake import Lake
from jobstrata.sources.tables import load_table


def silver_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert subsequent landings into the latest Silver snapshot, preserving actual first and last seen times."""
    table = current.current_table(Lake.temporary(spark))
    current.seed_from_snapshot(table, load_table(spark, sf_dir, "silver_jobs"))
    current.merge_landings(table, load_table(spark, sf_dir, "bronze_postings"))
    return current.read_postings(table)


def posting_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each posting's version history from the earlier landings, then apply the latest one incrementally."""
    bronze = load_table(spark, sf_dir, "bronze_postings")
    table = versions.history_table(Lake.temporary(spark))
    is_latest = F.col("landing_date") == latest(bronze, "landing_date")
    versions.upsert_history(table, bronze.filter(~is_latest))
    versions.upsert_history(table, bronze.filter(is_latest))
    return versions.read_versions(table)


def posting_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each posting's first and last seen dates, close date and number of missed runs."""
    return lifecycle.posting_lifecycle(load_table(spark, sf_dir, "bronze_postings"))


def open_postings_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the postings opened, closed and still open per source and calendar day."""
    return lifecycle.open_postings_daily(posting_lifecycle(spark, sf_dir))


def posting_survival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier curve of how long postings stay open per source."""
    return lifecycle.posting_survival(posting_lifecycle(spark, sf_dir))


def reposted_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find jobs that were removed and reposted under a new ID, each with its predecessor."""
    return lifecycle.reposted_jobs(load_table(spark, sf_dir, "bronze_postings"))


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the postings added, removed and changed between consecutive Silver snapshots."""
    return changes.snapshot_diff(load_table(spark, sf_dir, "silver_jobs"))


def bronze_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which Bronze partitions expire under the 30-day retention policy and how many postings are lost."""
    return retention.retention_report(load_table(spark, sf_dir, "bronze_postings"))


def archive_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and validate a Bronze archive, then list each distinct record with all its landing dates."""
    return retention.archive_listing(_build_archive(spark, sf_dir))


def restore_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore Bronze from its archive, as needed to backfill expired dates."""
    return retention.restore_records(_build_archive(spark, sf_dir))


def _build_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return retention.archive_bronze(
        Lake.temporary(spark), load_table(spark, sf_dir, "bronze_postings"), "bronze"
    )
