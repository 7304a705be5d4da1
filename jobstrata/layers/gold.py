"""Silver to Gold: the deduplicated job fact table and demand aggregated by role."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata import schemas
from jobstrata.functions.keys import company_key
from jobstrata.functions.times import utc_date
from jobstrata.layers.roles import BUILT_IN_ROLES, match_roles
from jobstrata.operators.joins import split_by_bloom_filter
from jobstrata.operators.lexicon import Lexicon
from jobstrata.operators.ranking import first_per_key, latest_snapshot


def dedup_by_content(silver_df: DataFrame, screened: bool = False) -> DataFrame:
    """Deduplicate active rows by snapshot and content hash, keeping the full row with the smallest `job_id`.

    `screened` returns the same rows, but first counts 64-bit hashes to find duplicate candidates and
    shuffles only those. It scans `silver_df` three times, which is worthwhile for a large stored table.
    """
    active_df = silver_df.filter("is_active")
    keys = ["snapshot_date", "dedup_hash"]
    if not screened:
        return first_per_key(active_df, keys, ["job_id"])
    hashed_df = active_df.withColumn("_content", F.xxhash64("dedup_hash"))
    duplicate_hashes_df = (
        hashed_df.groupBy("snapshot_date", "_content").count().filter("count > 1")
    )
    candidates_df, unique_df = split_by_bloom_filter(
        hashed_df, duplicate_hashes_df, ["_content"]
    )
    return first_per_key(candidates_df.drop("_content"), keys, ["job_id"]).unionByName(
        unique_df.drop("_content")
    )


def latest_active(silver_df: DataFrame) -> DataFrame:
    """Return the active rows of the latest snapshot that has any, to avoid deduplicating older snapshots."""
    return latest_snapshot(silver_df.filter("is_active"))


def build_fact(silver_df: DataFrame, screened: bool = False) -> DataFrame:
    """Build `fact_job_posting` from any number of Silver snapshots. For `screened`, see `dedup_by_content`."""
    derived_cols = {
        "company_key": company_key(),
        "posted_date_key": utc_date(F.coalesce("posted_at", "first_seen_at")),
        "first_seen_date_key": utc_date("first_seen_at"),
        "title_lower": F.lower("title"),
        "posting_count": F.lit(1),
    }
    return (
        dedup_by_content(silver_df, screened)
        .withColumns(derived_cols)
        .select(*schemas.column_names(schemas.FACT))
    )


def build_demand(fact_df: DataFrame, roles: Lexicon = BUILT_IN_ROLES) -> DataFrame:
    """Build `demand_by_role` from any number of fact snapshots. Roles with no matches are omitted."""
    matched_df = match_roles(fact_df.select("snapshot_date", "job_id", "title"), roles)
    demand_df = matched_df.groupBy("snapshot_date", "role").agg(
        F.count("*").alias("job_count")
    )
    return demand_df.select(*schemas.column_names(schemas.DEMAND))
