"""Detect jobs with near-duplicate descriptions that exact content deduplication misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.text import key_form
from jobstrata.operators.components import connected_components
from jobstrata.operators.joins import fan_out_join, salted_join
from jobstrata.operators.similar_texts import (
    SHINGLE_WORDS,
    find_similar_texts,
    find_spanning_pairs,
)
from jobstrata.sources.scratch import materialize


def near_duplicate_pairs(jobs: DataFrame) -> DataFrame:
    """Return pairs (`job_id_a` < `job_id_b`) whose descriptions share at least 80% of their shingles.

    Descriptions are deduplicated before the similarity search, then expanded back to job pairs across many tasks.
    Output size is quadratic in the number of jobs sharing a text; `near_duplicate_groups` stays linear.
    """
    job_texts, texts = _deduplicate_texts(jobs)
    exact_matches = texts.filter(F.col("copies") > 1).select(
        "text_id", "text_id", F.lit(1.0)
    )
    matches = materialize(
        find_similar_texts(texts)
        .union(exact_matches)
        .toDF("text_a", "text_b", "similarity")
    )
    left_matches = materialize(
        fan_out_join(
            job_texts.toDF("a", "text_a"), matches, ["text_a"], spread_by=["a"]
        )
    )
    pairs = fan_out_join(
        left_matches, job_texts.toDF("b", "text_b"), ["text_b"], spread_by=["a"]
    )
    return pairs.filter(
        (F.col("text_a") != F.col("text_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("job_id_a"),
        F.greatest("a", "b").alias("job_id_b"),
        "similarity",
    )


def near_duplicate_groups(jobs: DataFrame) -> DataFrame:
    """Return one row per job with a near duplicate, with its connected component's smallest job ID and size."""
    job_texts, texts = _deduplicate_texts(jobs)
    components = connected_components(find_spanning_pairs(texts))
    job_components = salted_join(
        job_texts,
        components.toDF("text_id", "chain"),
        ["text_id"],
        spread_by=["job_id"],
        how="left",
    )
    members = materialize(
        job_components.select("job_id", F.coalesce("chain", "text_id").alias("group"))
    )
    groups = members.groupBy("group").agg(
        F.min("job_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(
        members, groups.filter(F.col("group_size") > 1), ["group"], spread_by=["job_id"]
    ).drop("group")


def _deduplicate_texts(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `job_id` to `text_id` mapping and the distinct texts, excluding texts shorter than one shingle."""
    normalized = jobs.select(
        "job_id", key_form("description").alias("text")
    ).withColumn("text_id", F.sha2("text", 256))
    normalized = materialize(
        normalized.withColumn(
            "has_phrase", F.size(F.split("text", " ", SHINGLE_WORDS)) == SHINGLE_WORDS
        )
    )
    eligible = normalized.filter("has_phrase")
    texts = eligible.groupBy("text_id").agg(
        F.first("text").alias("text"), F.count("*").alias("copies")
    )
    return eligible.select("job_id", "text_id"), texts
