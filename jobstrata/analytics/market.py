"""Standard job market reports.

Except for `demand_trend`, each report takes a single snapshot, such as `latest_snapshot(lake.fact.read())`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def role_leaderboard(demand: DataFrame) -> DataFrame:
    """Return roles sorted by descending job count."""
    return demand.select("role", "job_count").orderBy(F.desc("job_count"), "role")


def demand_trend(demand: DataFrame) -> DataFrame:
    """Return demand per role and snapshot, newest first."""
    trend = demand.select("snapshot_date", "role", "job_count")
    return trend.orderBy(F.desc("snapshot_date"), F.desc("job_count"), "role")


def remote_split(fact: DataFrame) -> DataFrame:
    """Return the count and percentage of remote and on-site jobs."""
    total = F.sum("postings").over(Window.partitionBy("snapshot_date"))
    counts = count_by(fact, "snapshot_date", "is_remote")
    shares = counts.select(
        "is_remote", "postings", percentage(F.col("postings"), total).alias("pct")
    )
    return shares.orderBy(F.desc("postings"), "is_remote")


def top_companies(fact: DataFrame, limit: int = 20) -> DataFrame:
    """Return the companies with the most jobs. Spelling variants are counted separately."""
    return (
        count_by(fact, "company")
        .orderBy(F.desc("postings"), F.asc_nulls_last("company"))
        .limit(limit)
    )


def source_volume(fact: DataFrame) -> DataFrame:
    """Count jobs per source. A cross-posted job is attributed to the source of the row kept by deduplication."""
    return count_by(fact, "source").orderBy(F.desc("postings"), "source")


def remote_by_source(fact: DataFrame) -> DataFrame:
    """Return the count and percentage of remote jobs per source, largest source first."""
    source_counts = fact.groupBy("source").agg(
        F.count("*").alias("postings"), F.count_if("is_remote").alias("remote_postings")
    )
    shares = source_counts.withColumn(
        "remote_pct", percentage(F.col("remote_postings"), F.col("postings"))
    )
    return shares.orderBy(F.desc("postings"), "source")


def search_postings(
    fact: DataFrame, phrase: str = "data engineer", limit: int = 50
) -> DataFrame:
    """Return the first `limit` jobs, sorted by company, whose title contains the literal `phrase`, ignoring case."""
    matches = fact.filter(F.lower("title").contains(phrase.lower()))
    results = matches.orderBy(F.asc_nulls_last("company"), "job_id").limit(limit)
    return results.select("company", "title", "location", "is_remote", "apply_url")


def count_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Count rows per key as `postings`."""
    return fact.groupBy(*keys).agg(F.count("*").alias("postings"))


def percentage(part: Column, total: Column) -> Column:
    """Compute a percentage to one decimal place. Uses decimals because doubles do not reliably round half up."""
    return F.round((part * 100).cast("decimal(20, 0)") / total, 1).cast("double")
