"""Posting lifecycle metrics: open and close dates, survival analysis and repost detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstrata.functions.keys import POSTING_KEY, has_id
from jobstrata.layers.silver import latest_per_job
from jobstrata.operators.joins import lookup_join, salted_join
from jobstrata.sources.scratch import materialize


def posting_lifecycle(bronze: DataFrame) -> DataFrame:
    """Return each posting's first and last seen dates, counts of runs seen and missed, and close date.

    A posting closes on its source's first run after it was last seen. Runs are counted per source,
    so an outage of an entire feed does not close any postings.
    """
    valid_records = bronze.filter(has_id())
    source_runs = valid_records.groupBy("source").agg(
        F.sort_array(F.collect_set("landing_date")).alias("runs")
    )
    postings = valid_records.groupBy(*POSTING_KEY).agg(
        F.min("landing_date").alias("first_seen"),
        F.max("landing_date").alias("last_seen"),
        F.size(F.collect_set("landing_date")).cast("bigint").alias("runs_seen"),
    )
    first_run_pos, last_run_pos = (
        F.array_position("runs", F.col(name)) for name in ("first_seen", "last_seen")
    )
    closed_on = F.get("runs", last_run_pos.cast("int"))
    return lookup_join(
        postings, source_runs, ["source"], spread_by=["source_job_id"]
    ).select(
        *postings.columns,
        (last_run_pos - first_run_pos + 1 - F.col("runs_seen")).alias("runs_missed"),
        closed_on.alias("closed_on"),
        F.datediff(F.coalesce(closed_on, "last_seen"), "first_seen").alias("days_open"),
    )


def open_postings_daily(lifecycle: DataFrame) -> DataFrame:
    """Count the postings opened, closed and still open per source for every calendar day."""

    def build_event(day: Column, opened: Column, closed: Column) -> Column:
        return F.struct(
            day.alias("day"), opened.alias("opened"), closed.alias("closed")
        )

    # A posting that is still open emits a no-op event, which extends its source's date range to the last run.
    open_event = build_event(F.col("first_seen"), F.lit(True), F.lit(False))
    end_event = build_event(
        F.coalesce("closed_on", "last_seen"),
        F.lit(False),
        F.col("closed_on").isNotNull(),
    )
    daily_counts = (
        lifecycle.select("source", F.inline(F.array(open_event, end_event)))
        .groupBy("source", "day")
        .agg(F.count_if("opened").alias("opened"), F.count_if("closed").alias("closed"))
    )
    source_window = Window.partitionBy("source").orderBy("day")
    running_totals = daily_counts.withColumns(
        {
            "open_postings": F.sum(F.col("opened") - F.col("closed")).over(
                source_window
            ),
            "quiet_days": F.coalesce(
                F.datediff(F.lead("day").over(source_window), "day") - 1, F.lit(0)
            ),
        }
    )
    gap_filled = running_totals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "quiet_days"))
    )
    return gap_filled.select(
        "source",
        F.date_add("day", "offset").alias("calendar_date"),
        *(
            F.when(F.col("offset") == 0, F.col(metric)).otherwise(0).alias(metric)
            for metric in ("opened", "closed")
        ),
        "open_postings",
    )


def posting_survival(lifecycle: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of days open per source, treating open postings as right-censored.

    Postings present in their source's first run are excluded because their start date is unknown.
    """
    cohorts = lifecycle.groupBy("source", "first_seen", "days_open").agg(
        F.count("closed_on").alias("closed"),
        F.count_if(F.col("closed_on").isNull()).alias("censored"),
    )
    source_window = Window.partitionBy("source")
    durations = (
        cohorts.withColumn("first_run", F.min("first_seen").over(source_window))
        .filter(F.col("first_seen") > F.col("first_run"))
        .groupBy("source", "days_open")
        .agg(F.sum("closed").alias("closed"), F.sum("censored").alias("censored"))
        .withColumn(
            "at_risk",
            F.sum(F.col("closed") + F.col("censored")).over(
                source_window.orderBy(F.desc("days_open"))
            ),
        )
    )
    survival = F.product(1 - F.col("closed") / F.col("at_risk")).over(
        source_window.orderBy("days_open")
    )
    return durations.select(
        "source",
        "days_open",
        "at_risk",
        "closed",
        "censored",
        survival.alias("survival"),
    )


def reposted_jobs(bronze: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Find jobs that appeared up to `max_gap_days` after a job with the same source and content was last seen.

    The predecessor is the job that ended most recently, with ties broken by the smallest ID. To avoid a pairwise
    self-join, each content hash keeps one candidate per end date, regardless of how many duplicates it has.
    """
    join_keys = ["source", "dedup_hash"]
    jobs = latest_per_job(bronze, long_fields=False).select(
        "job_id", *join_keys, "first_landed", "last_landed"
    )
    jobs = materialize(jobs)
    candidates = (
        jobs.groupBy(*join_keys, "last_landed")
        .agg(F.min("job_id").alias("job_id"))
        .groupBy(*join_keys)
        .agg(F.collect_list(F.struct("last_landed", "job_id")).alias("endings"))
    )
    recent = F.filter(
        "endings",
        lambda job: F.datediff("first_landed", job["last_landed"]).between(
            1, max_gap_days
        ),
    )
    joined = salted_join(jobs, candidates, join_keys, spread_by=["job_id"]).withColumn(
        "previous", F.array_max(recent)
    )
    return joined.filter(F.col("previous").isNotNull()).select(
        "job_id",
        *join_keys,
        F.col("first_landed").alias("first_seen"),
        F.col("previous.job_id").alias("previous_job_id"),
        F.datediff("first_landed", "previous.last_landed").alias("gap_days"),
    )
