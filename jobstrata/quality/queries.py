"""Named data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from jobstrata.feeds.registry import load_boards, select_boards
from jobstrata.quality import boards, dedup_audit, drift, rules
from jobstrata.sources.lake import Lake
from jobstrata.sources.tables import ensure_min_partitions, load_table


def silver_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count violations per quality rule and Silver snapshot, and record failing rows in the quarantine table."""
    return rules.check_silver(
        Lake.temporary(spark), load_table(spark, sf_dir, "silver_jobs")
    )


def feed_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fields and JSON types in the raw postings, with the date range of each."""
    return drift.detect_schema_drift(
        ensure_min_partitions(load_table(spark, sf_dir, "bronze_postings"))
    )


def dedup_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count Bronze rows by source and deduplication outcome."""
    return dedup_audit.dedup_funnel(load_table(spark, sf_dir, "bronze_postings"))


def dedup_false_merges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find distinct jobs merged by the ASCII-only content hash, such as C++ and C# roles."""
    return dedup_audit.find_false_merges(load_table(spark, sf_dir, "silver_jobs"))


def job_id_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find job ids shared by multiple boards of one source."""
    return dedup_audit.find_job_id_collisions(
        load_table(spark, sf_dir, "bronze_postings")
    )


def source_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the jobs shared by each pair of sources, per snapshot."""
    return dedup_audit.source_overlap(load_table(spark, sf_dir, "silver_jobs"))


def board_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the registry with Bronze, classifying boards as current, stale, never landed or unregistered."""
    selected_boards = select_boards(load_boards(spark, sf_dir))
    return boards.board_coverage(
        selected_boards, load_table(spark, sf_dir, "bronze_postings")
    )


def board_volume_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sharp drops in a board's posting volume, which suggest a missed or incomplete fetch."""
    return boards.detect_volume_drops(load_table(spark, sf_dir, "bronze_postings"))
