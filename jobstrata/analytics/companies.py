"""Hiring metrics by company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.analytics.market import count_by
from jobstrata.functions.text import key_form
from jobstrata.layers.gold import dedup_by_content
from jobstrata.layers.roles import match_roles
from jobstrata.operators.lexicon import Lexicon
from jobstrata.operators.ranking import latest, top_per_key


def top_companies_per_role(
    fact: DataFrame, roles: Lexicon, limit: int = 5
) -> DataFrame:
    """Return the top hiring companies per role and snapshot. The `share` denominator includes jobs with no company."""
    group_cols = ["snapshot_date", "role"]
    company_counts = count_by(match_roles(fact, roles), *group_cols, "company")
    totals = company_counts.groupBy(*group_cols).agg(F.sum("postings").alias("total"))

    # Rank the null company last and filter it out afterwards, so both branches reuse one shuffle.
    order_by = [F.col("company").isNull(), F.desc("postings"), "company"]
    top_companies = top_per_key(company_counts, group_cols, order_by, limit).filter(
        F.col("company").isNotNull()
    )
    share = F.col("postings") / F.col("total")
    return top_companies.join(totals, group_cols).select(
        *group_cols, "place", "company", "postings", share.alias("share")
    )


def company_momentum(silver: DataFrame, days: int = 14) -> DataFrame:
    """Count current, previous, new and removed jobs per company, against the latest snapshot at least `days` older.

    Companies are grouped by normalized name. Jobs are identified by content hash, so a repost does not count as new.
    """
    snapshot_date = F.col("snapshot_date")
    latest_date = latest(silver, "snapshot_date")
    baseline_date = latest(
        silver.filter(snapshot_date <= F.date_sub(latest_date, days)), "snapshot_date"
    )
    jobs = (
        dedup_by_content(
            silver.filter(
                (snapshot_date == latest_date) | (snapshot_date == baseline_date)
            )
        )
        .withColumn("is_now", snapshot_date == latest_date)
        .groupBy(key_form("company").alias("company_form"), "dedup_hash")
        .agg(
            F.bool_or("is_now").alias("now"),
            F.bool_or(~F.col("is_now")).alias("before"),
        )
    )
    return jobs.groupBy("company_form").agg(
        F.count_if("now").alias("postings_now"),
        F.count_if("before").alias("postings_before"),
        F.count_if(~F.col("before")).alias("new_jobs"),
        F.count_if(~F.col("now")).alias("gone_jobs"),
    )
