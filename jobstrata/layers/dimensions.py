"""Company and date dimensions referenced by the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.keys import company_key
from jobstrata.functions.text import null_to_empty


def company_dimension(fact_df: DataFrame, now: Column) -> DataFrame:
    """Build one row per exact company name across all snapshots. `postings_now` counts postings in snapshot `now`."""
    jobs_df = fact_df.groupBy(null_to_empty("company").alias("company"), "job_id").agg(
        F.min("snapshot_date").alias("first"),
        F.max("snapshot_date").alias("last"),
        F.collect_set("source").alias("sources"),
    )
    companies_df = (
        jobs_df.withColumn("is_current", F.col("last") == now)
        .groupBy("company")
        .agg(
            F.min("first").alias("first_snapshot"),
            F.max("last").alias("last_snapshot"),
            F.count("*").alias("postings_ever"),
            F.size(F.array_distinct(F.flatten(F.collect_set("sources"))))
            .cast("bigint")
            .alias("sources"),
            F.count_if("is_current").alias("postings_now"),
        )
    )
    return companies_df.select(company_key().alias("company_key"), "*")


def date_dimension(fact_df: DataFrame) -> DataFrame:
    """Build one row per day from the fact table's earliest to latest date key, with that day's posting count."""
    keys_df = fact_df.select(
        F.posexplode(F.array("posted_date_key", "first_seen_date_key")).alias(
            "kind", "date_key"
        )
    )
    counts_df = keys_df.groupBy("date_key").agg(
        F.count_if(F.col("kind") == 0).alias("postings")
    )
    range_df = counts_df.agg(
        F.sequence(
            F.min(F.unix_date("date_key")), F.max(F.unix_date("date_key"))
        ).alias("days")
    )
    calendar_df = range_df.select(F.explode("days").alias("day")).select(
        F.date_from_unix_date("day"), F.lit(0)
    )
    days_df = (
        counts_df.union(calendar_df)
        .groupBy("date_key")
        .agg(F.sum("postings").alias("postings"))
    )
    return days_df.select(
        "date_key",
        F.extract(F.lit("YEAROFWEEK"), "date_key").alias("iso_year"),
        F.weekofyear("date_key").alias("iso_week"),
        (F.weekday("date_key") + 1).alias("weekday"),
        F.trunc("date_key", "month").alias("month_start"),
        "postings",
    )
