"""Skill extraction and demand analysis for job descriptions."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstrata.analytics.market import count_by
from jobstrata.layers.gold import dedup_by_content
from jobstrata.layers.roles import match_roles
from jobstrata.operators.joins import lookup_join
from jobstrata.operators.lexicon import Lexicon
from jobstrata.sources.scratch import materialize


def skill_lexicon(terms: DataFrame) -> Lexicon:
    """Build a whole-word lexicon from a (skill, term) table, so 'java' does not match 'javascript'."""
    return Lexicon.from_table(
        terms.filter(F.col("term") != ""),
        label="skill",
        phrase="term",
        whole_words=True,
    )


def jobs_with_skills(silver: DataFrame, skills: Lexicon) -> DataFrame:
    """Return deduplicated Silver jobs with a sorted `skills` array extracted from each description.

    Skills are extracted before deduplicating by content to avoid shuffling the full descriptions.
    """
    return dedup_by_content(
        skills.with_labels(silver, "description", "skills").drop("description")
    )


def skill_demand(silver: DataFrame, roles: Lexicon, skills: Lexicon) -> DataFrame:
    """Compute the count and share of jobs that mention each skill, per snapshot and role."""
    jobs = jobs_with_skills(silver, skills)

    # Append a null skill to each job so the same aggregation also yields the role's total job count.
    group_keys = ["snapshot_date", "role"]
    mentions = match_roles(jobs, roles).select(
        *group_keys, F.explode(F.array_append("skills", None)).alias("skill")
    )
    role_total = F.max("postings").over(Window.partitionBy(*group_keys))
    counts = count_by(mentions, *group_keys, "skill").withColumn(
        "share", F.col("postings") / role_total
    )
    return counts.filter(F.col("skill").isNotNull())


def skill_bundles(
    jobs: DataFrame, min_percent: int = 1, min_postings: int = 2
) -> DataFrame:
    """Find frequent itemsets of two or more skills using parallel FP-growth.

    `lift` is the ratio of an itemset's observed support to its expected support if the skills were independent.
    """
    transactions = materialize(jobs.select("skills"))
    total = max(transactions.count(), 1)
    min_count = max(min_postings, math.ceil(total * min_percent / 100))

    # FP-growth uses ceil(minSupport * rows); subtract 0.5 so floating-point error cannot raise the threshold.
    fp_growth = FPGrowth(
        itemsCol="skills", minSupport=min(1.0, (min_count - 0.5) / total)
    )
    itemsets = fp_growth.fit(transactions).freqItemsets.filter(
        (F.col("freq") >= min_count) & (F.size("items") > 1)
    )
    bundle_skills = itemsets.select(
        F.sort_array("items").alias("bundle"), "freq", F.explode("items").alias("skill")
    )
    mentions = transactions.select(F.explode("skills").alias("skill"))
    skill_support = mentions.groupBy("skill").agg((F.count("*") / total).alias("share"))
    bundles = (
        lookup_join(bundle_skills, skill_support, ["skill"], spread_by=["bundle"])
        .groupBy("bundle", "freq")
        .agg(F.product("share").alias("expected_share"))
    )
    return bundles.select(
        F.array_join("bundle", "|").alias("skills"),
        F.size("bundle").alias("set_size"),
        F.col("freq").alias("postings"),
        (F.col("freq") / total / F.col("expected_share")).alias("lift"),
    )
