"""Demand per role: history, segment breakdowns and forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstrata.functions.text import key_form
from jobstrata.layers.gold import build_demand, dedup_by_content
from jobstrata.layers.roles import role_taxonomy
from jobstrata.operators.lexicon import Lexicon
from jobstrata.operators.ranking import distinct_dates

_EPSILON = 1e-9


def demand_history(silver: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return `job_count` for every taxonomy role in every snapshot, including zero counts."""
    demand = build_demand(dedup_by_content(silver), role_taxonomy(patterns))
    zero_counts = patterns.withColumn(
        "dates", distinct_dates(silver, "snapshot_date")
    ).select(
        "role", F.lit(0).alias("job_count"), F.explode("dates").alias("snapshot_date")
    )
    return (
        demand.unionByName(zero_counts)
        .groupBy("snapshot_date", "role")
        .agg(F.sum("job_count").alias("job_count"))
    )


def demand_change(history: DataFrame) -> DataFrame:
    """Add each role's rank, and its delta and growth since the previous snapshot, to `demand_history` output."""
    previous_count = F.lag("job_count").over(
        Window.partitionBy("role").orderBy("snapshot_date")
    )
    delta = F.col("job_count") - previous_count
    rank = F.rank().over(
        Window.partitionBy("snapshot_date").orderBy(F.desc("job_count"))
    )
    return history.withColumns(
        {
            "delta": delta,
            "growth": F.try_divide(delta, previous_count),
            "demand_rank": rank,
        }
    )


def demand_forecast(
    history: DataFrame, days_ahead: Sequence[int] = (7, 14, 21, 28)
) -> DataFrame:
    """Forecast each role's demand past the latest snapshot by linear regression on `demand_history` output.

    The regression uses day offsets to handle unevenly spaced snapshots. Forecasts are clamped at zero.
    """
    with_latest = history.withColumn(
        "latest", F.max("snapshot_date").over(Window.partitionBy("role"))
    )
    day_offset = F.datediff("snapshot_date", "latest")
    trends = with_latest.groupBy("role", "latest").agg(
        F.coalesce(F.regr_slope("job_count", day_offset), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("job_count", day_offset), F.avg("job_count")).alias(
            "level"
        ),
    )
    forecast = F.greatest(F.col("level") + F.col("slope") * F.col("ahead"), F.lit(0.0))
    return trends.withColumn("ahead", F.explode(F.lit(list(days_ahead)))).select(
        "role",
        F.date_add("latest", "ahead").alias("forecast_date"),
        _zero_if_negligible(F.col("slope")).alias("slope_per_day"),
        _zero_if_negligible(forecast).alias("forecast"),
    )


def demand_cube(fact: DataFrame, roles: Lexicon) -> DataFrame:
    """Count jobs and hiring companies per snapshot by role, source and work mode, with all subtotals.

    A rolled-up dimension shows 'ALL', and `rolled_up` is a bitmask: 4 for role, 2 for source and 1 for work mode.
    Each job is exploded to one row per role plus one for the all-roles total. This keeps plain sums from
    double counting, and only per-company counts pass through the grouping sets.
    """
    jobs = roles.with_labels(fact, "title", "roles")
    job_roles = F.when(F.size("roles") > 0, F.col("roles")).otherwise(
        F.lit(["Unclassified"])
    )
    company_counts = (
        jobs.withColumn(
            "work_mode", F.when(F.col("is_remote"), "remote").otherwise("onsite")
        )
        .withColumn("role", F.explode(F.array_append(job_roles, None)))
        .groupBy("snapshot_date", "role", "company", "source", "work_mode")
        .count()
    )
    base_cols = ["snapshot_date", "role", "company"]
    grouping_sets = [
        [*base_cols, "source", "work_mode"],
        [*base_cols, "source"],
        [*base_cols, "work_mode"],
        base_cols,
    ]
    cube = (
        company_counts.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.sum("count").alias("jobs"))
        .groupBy("snapshot_date", "role", "source", "work_mode")
        .agg(F.sum("jobs").alias("postings"), F.count("company").alias("companies"))
    )
    rollup_bits = {"role": 4, "source": 2, "work_mode": 1}
    return cube.select(
        "snapshot_date",
        sum(
            F.col(name).isNull().cast("int") * bit for name, bit in rollup_bits.items()
        ).alias("rolled_up"),
        *(F.coalesce(name, F.lit("ALL")).alias(name) for name in rollup_bits),
        "postings",
        "companies",
    )


def unmatched_titles(fact: DataFrame, roles: Lexicon) -> DataFrame:
    """Count jobs and companies per normalized title, for titles that match no taxonomy role.

    The most frequent titles show which patterns are worth adding.
    """
    unmatched = roles.with_labels(fact, "title", "roles").filter(F.size("roles") == 0)
    return unmatched.groupBy(key_form("title").alias("title_key")).agg(
        F.count("*").alias("postings"),
        F.count_distinct("company").alias("companies"),
        F.min("title").alias("example_title"),
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
