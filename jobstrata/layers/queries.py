"""Named queries that build individual lake tables."""

from pyspark.sql import DataFrame, SparkSession

from jobstrata.layers import bronze, dimensions, roles
from jobstrata.layers.gold import build_fact, dedup_by_content, latest_active
from jobstrata.operators.ranking import latest
from jobstrata.sources.lake import Lake
from jobstrata.sources.tables import load_table


def read_bronze_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw Bronze lines into typed rows with a status, and write rejected lines to quarantine."""
    parsed_df = bronze.parse_lines(load_table(spark, sf_dir, "bronze_lines"))
    Lake.temporary(spark).save(
        "quarantine/bronze_lines", bronze.rejected_lines(parsed_df)
    )
    return parsed_df.drop("line")


def posting_role_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the jobs in every snapshot using a custom role taxonomy."""
    taxonomy = roles.role_taxonomy(load_table(spark, sf_dir, "role_patterns"))
    return roles.posting_role_bridge(
        dedup_by_content(load_table(spark, sf_dir, "silver_jobs")), taxonomy
    )


def dim_company(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the company dimension across all snapshots, write it alongside the Gold marts and read it back."""
    active_df = load_table(spark, sf_dir, "silver_jobs").filter("is_active")
    companies_df = dimensions.company_dimension(
        build_fact(active_df), now=latest(active_df, "snapshot_date")
    )
    return Lake.temporary(spark).save("gold/dim_company", companies_df)


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the date dimension covering the date keys of the latest snapshot."""
    return dimensions.date_dimension(
        build_fact(latest_active(load_table(spark, sf_dir, "silver_jobs")))
    )
