"""Recommend similar jobs."""

from pyspark.sql import DataFrame

from jobstrata.functions.text import null_to_empty
from jobstrata.operators.nearest_sets import find_nearest_sets


def find_similar_postings(jobs: DataFrame, top_k: int = 5) -> DataFrame:
    """For each job from `jobs_with_skills`, return the `top_k` jobs at other companies by skill similarity."""
    skill_sets = jobs.select("job_id", null_to_empty("company"), "skills").toDF(
        "item", "owner", "members"
    )
    return find_nearest_sets(skill_sets, top_k).toDF(
        "job_id", "place", "similar_job_id", "similarity"
    )
