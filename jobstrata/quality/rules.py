"""Data quality rules for Silver snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.layers.gold import dedup_by_content
from jobstrata.sources.lake import Lake
from jobstrata.sources.snapshots import SnapshotTable

CONTENT_UNIQUE = "content_unique"


def row_rules() -> dict[str, Column]:
    """Return the row-level rules by name. A row violates a rule if its condition is false or null."""
    non_whitespace = r"[^ \t\r\n]"
    posted_at = F.col("posted_at")
    return {
        "title_present": F.col("title").rlike(non_whitespace),
        "company_present": F.col("company").rlike(non_whitespace),
        "url_https": F.col("apply_url").startswith("https://"),
        "posted_known": posted_at.isNotNull(),
        "posted_not_future": posted_at.isNull() | (posted_at <= F.col("last_seen_at")),
    }


def violations(silver: DataFrame) -> DataFrame:
    """Return one row per violation. Active duplicates dropped from the fact mart violate 'content_unique'."""
    keys = ["snapshot_date", "job_id"]
    failed_rules = F.array(
        *(
            F.when(~condition.eqNullSafe(True), rule)
            for rule, condition in row_rules().items()
        )
    )
    row_violations = silver.select(*keys, F.explode(failed_rules).alias("rule")).filter(
        F.col("rule").isNotNull()
    )

    # Join on the id rather than the content hash, which would be skewed by heavily duplicated jobs.
    duplicates = silver.filter("is_active").join(
        dedup_by_content(silver).select(*keys), keys, "left_anti"
    )
    return row_violations.union(duplicates.select(*keys, F.lit(CONTENT_UNIQUE)))


def quarantine_table(lake: Lake) -> SnapshotTable:
    """Return the table that stores the violations of each checked snapshot."""
    return SnapshotTable(
        lake.spark,
        lake.path("quarantine/silver"),
        "job_id string, rule string, snapshot_date date",
    )


def check_silver(lake: Lake, silver: DataFrame) -> DataFrame:
    """Overwrite each given snapshot's quarantine partition and report its results per rule. Silver is not modified."""
    row_counts = silver.groupBy("snapshot_date").agg(F.count("*").alias("checked"))
    dates = [row.snapshot_date for row in row_counts.collect()]
    quarantine = quarantine_table(lake)
    quarantine.write(violations(silver), dates)

    violation_counts = (
        quarantine.read(dates)
        .groupBy("snapshot_date", "rule")
        .agg(F.count("*").alias("violations"))
    )
    checks = row_counts.withColumn(
        "rule", F.explode(F.lit([*row_rules(), CONTENT_UNIQUE]))
    )
    report = checks.join(violation_counts, ["snapshot_date", "rule"], "left").fillna(0)
    return report.withColumn("passed", F.col("violations") == 0)
