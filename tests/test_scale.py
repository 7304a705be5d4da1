"""Test the physical plan properties that let jobs scale to large and skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from jobstrata.analytics import queries as analytics
from jobstrata.feeds import queries as feeds
from jobstrata.functions.times import run_time_on
from jobstrata.history import queries as history
from jobstrata.layers.bronze import parse_lines, rejected_lines, retention_window
from jobstrata.layers.gold import build_fact
from jobstrata.layers.silver import build_silver
from jobstrata.operators import joins
from jobstrata.operators.joins import salted_join
from jobstrata.plans import landing
from jobstrata.sources import scratch
from jobstrata.sources.tables import ensure_min_partitions, load_table
from tests.builders import bronze, day, rows, settings

NO_AUTO_OPTIMIZATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_physical_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def find_shuffles_with_column(df, column):
    """Return the plan subtree, as a string, of each shuffle whose schema includes the column."""
    shuffle_plans = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            shuffle_plans.append(node.toString())
    return shuffle_plans


def make_skewed_df(spark, num_rows):
    return spark.range(num_rows).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )


def get_partition_sizes(df):
    return [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]


def test_silver_uses_one_shuffle_with_partial_aggregation(spark, sample_dir):
    plan = get_physical_plan(
        build_silver(
            load_table(spark, sample_dir, "bronze_postings"),
            day(1),
            run_time_on(day(1)),
        )
    )
    _, before_shuffle = plan.split("Exchange")
    assert "partial_min" in before_shuffle
    assert "raw_json" not in get_scanned_columns(plan)
    assert "EvalPython" not in plan


def test_fact_uses_one_shuffle_with_map_side_deduplication(spark, sample_dir):
    plan = get_physical_plan(build_fact(load_table(spark, sample_dir, "silver_jobs")))
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)
    assert "description" not in get_scanned_columns(plan)


def test_roles_are_matched_once_without_join(spark, sample_dir):
    plan = get_physical_plan(analytics.demand_trend(spark, sample_dir))
    assert "Join" not in plan and plan.count("lower(") == 1
    assert get_scanned_columns(plan) == {
        "job_id",
        "title",
        "dedup_hash",
        "is_active",
        "snapshot_date",
    }


def test_pages_are_parsed_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(feeds.normalize_lever(spark, sample_dir))
    assert "Exchange" not in plan and plan.count("parseJson") == 1
    assert "EqualTo(source,lever)" in plan
    assert "EvalPython" not in get_physical_plan(
        feeds.feed_posted_times(spark, sample_dir)
    )


def test_status_filter_does_not_reparse_lines(spark, sample_dir):
    assert (
        get_physical_plan(
            rejected_lines(parse_lines(load_table(spark, sample_dir, "bronze_lines")))
        ).count("parseJson")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.company_momentum,
        analytics.demand_change,
        analytics.demand_cube,
        analytics.ranked_search,
        analytics.salary_by_role,
        analytics.skill_demand,
        history.open_postings_daily,
        history.reposted_jobs,
        history.snapshot_diff,
    ],
)
def test_grid_and_range_queries_avoid_cross_joins_and_python_udfs(
    spark, sample_dir, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython",
        get_physical_plan(query(spark, sample_dir)),
    )


def test_retention_window_prunes_partitions(spark, lake):
    lake.bronze.write(
        bronze(
            spark, *({"landing_date": day(day_number)} for day_number in (1, 2, 31, 32))
        )
    )
    retained_df = retention_window(lake.bronze.read(), day(31))
    assert sorted(rows(retained_df, "landing_date")) == [(day(2),), (day(31),)]
    assert re.search(
        r"DataFilters: \[\].*PartitionFilters: \[[^\]]*2025-03-31",
        get_physical_plan(retained_df),
    )


def test_salted_join_distributes_hot_key_evenly(spark):
    skewed_df = make_skewed_df(spark, 90_000)
    with settings(spark, NO_AUTO_OPTIMIZATION_CONF):
        sizes = get_partition_sizes(
            salted_join(
                skewed_df, skewed_df.groupBy("key").count(), ["key"], spread_by=["id"]
            )
        )
    assert sum(sizes) == 90_000 and max(sizes) < 1.25 * 90_000 / 16


def test_fan_out_join_balances_partitions_when_both_sides_are_skewed(
    spark, monkeypatch
):
    skewed_df = make_skewed_df(spark, 3_000)
    captured_dfs = []
    with settings(spark, NO_AUTO_OPTIMIZATION_CONF), monkeypatch.context() as patched:
        repartition = type(skewed_df).repartition
        patched.setattr(
            type(skewed_df),
            "repartition",
            lambda df, *args: captured_dfs.append(df) or repartition(df, *args),
        )
        joined_df = joins.fan_out_join(
            skewed_df, skewed_df.toDF("other", "key"), ["key"], spread_by=["id"]
        )
        replicated_sizes = get_partition_sizes(captured_dfs[-1])
        joined_sizes = get_partition_sizes(joined_df)
    assert sum(joined_sizes) == 1_000**2 + 2_000
    assert (
        max(replicated_sizes) < 2 * sum(replicated_sizes) / 16
        and max(joined_sizes) < 2 * sum(joined_sizes) / 16
    )


def test_landing_above_broadcast_threshold_shuffles_only_prefiltered_payloads(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    materialized_dfs = []
    materialize = landing.materialize
    monkeypatch.setattr(
        landing,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    valid_df, _ = landing.validate_pages(
        *(load_table(spark, sample_dir, name) for name in ("boards", "feed_pages"))
    )
    assert materialized_dfs and not any(
        find_shuffles_with_column(df, "payload") for df in materialized_dfs
    )
    (shuffle_plan,) = find_shuffles_with_column(valid_df, "payload")
    assert re.search("BroadcastHashJoin .* LeftSemi", shuffle_plan)


def test_large_text_columns_are_shuffled_at_most_once(spark, sample_dir):
    assert not find_shuffles_with_column(
        analytics.skill_demand(spark, sample_dir), "description"
    )
    assert not find_shuffles_with_column(
        analytics.experience_requirements(spark, sample_dir), "description"
    )
    assert (
        len(
            find_shuffles_with_column(
                feeds.replay_raw_fields(spark, sample_dir), "raw_json"
            )
        )
        == 1
    )


def test_leaderboard_needs_no_scratch_storage(spark, sample_dir, monkeypatch):
    monkeypatch.delattr(scratch, "scratch_folder")
    assert rows(analytics.role_leaderboard(spark, sample_dir))


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_min_partitions(df) is df
