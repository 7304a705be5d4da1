"""Named queries for matching postings and companies."""

from pyspark.sql import DataFrame, SparkSession

from jobstrata.analytics.skills import jobs_with_skills, skill_lexicon
from jobstrata.layers.gold import dedup_by_content, latest_active
from jobstrata.matching import clusters, near_duplicates, suggestions
from jobstrata.sources.tables import load_table


def duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster postings transitively linked by a shared content hash or apply URL across snapshots."""
    return clusters.duplicate_clusters(load_table(spark, sf_dir, "silver_jobs"))


def company_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each company's spelling variants and renames to a canonical name."""
    return clusters.company_clusters(load_table(spark, sf_dir, "bronze_postings"))


def near_duplicate_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of active jobs with near-duplicate descriptions."""
    return near_duplicates.near_duplicate_pairs(
        dedup_by_content(_load_active_postings(spark, sf_dir))
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group active jobs with near-duplicate descriptions, returning one row per job regardless of group size."""
    return near_duplicates.near_duplicate_groups(
        dedup_by_content(_load_active_postings(spark, sf_dir))
    )


def similar_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each active job, return the top five jobs at other companies by skill similarity."""
    skills = skill_lexicon(load_table(spark, sf_dir, "skill_terms"))
    return suggestions.find_similar_postings(
        jobs_with_skills(_load_active_postings(spark, sf_dir), skills)
    )


def _load_active_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return latest_active(load_table(spark, sf_dir, "silver_jobs"))
