"""Tests for the shuffle, spill and output volume of lake jobs. The postings are synthetic."""

import random
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobstrata.functions.times import run_time_on
from jobstrata.layers.bronze import retention_window
from jobstrata.layers.gold import build_fact
from jobstrata.layers.silver import build_silver, build_silver_history
from jobstrata.operators import joins
from jobstrata.plans import queries
from jobstrata.plans.publish import publish_fact, publish_silver
from jobstrata.sources.tables import load_table
from tests.builders import (
    bag,
    boards,
    bronze,
    day,
    feed_pages,
    rows,
    settings,
    sha256,
    silver,
)

POSTINGS, DAYS, TEXT_BYTES = 500, 6, 3_000
BRONZE_BYTES = POSTINGS * DAYS * TEXT_BYTES * 2
# Read one file per task to simulate a large lake, where a posting's daily records are read by different tasks.
FILE_PER_TASK_CONF = {"spark.sql.files.openCostInBytes": "128m"}


@contextmanager
def measured(spark):
    """Yield a Counter that is populated on exit with stage metrics for the Spark jobs run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(60_000)
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Long-running sessions evict skipped stages from the status store first. They did no I/O, so ignore them.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    for stage in map(jvm_sc.statusStore().lastStageAttempt, stage_ids):
        metrics["shuffled"] += stage.shuffleWriteBytes()
        metrics["moved"] += (
            stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        )
        metrics["buffered"] += stage.peakExecutionMemory()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(29)
    tables_dir = tmp_path_factory.mktemp("volume")
    sentences = [
        f"You will look after system {n} together with the rest of the team."
        for n in range(30)
    ]
    descriptions = [
        " ".join(rng.choices(sentences, k=50))[:TEXT_BYTES] for _ in range(POSTINGS)
    ]
    postings = [
        {
            "source_job_id": str(n),
            "title": f"Data Engineer {n}",
            "description": text,
            "raw_json": f'"{text}"',
        }
        for n, text in enumerate(descriptions)
    ]
    records = (
        posting | {"landing_date": day(n + 1)}
        for n in range(DAYS)
        for posting in postings
    )
    num_partitions = spark.sparkContext.defaultParallelism
    bronze(spark, *records).repartition(num_partitions).write.parquet(
        str(tables_dir / "bronze_postings.parquet")
    )
    return str(tables_dir)


@pytest.fixture(scope="module")
def noisy_tables(spark, tmp_path_factory):
    """Write postings that repeat daily, with random descriptions that shuffle compression cannot shrink."""
    rng = random.Random(31)
    tables_dir = tmp_path_factory.mktemp("noisy")
    postings = [
        {
            "source_job_id": str(n),
            "title": f"Data Engineer {n}",
            "description": rng.randbytes(TEXT_BYTES // 2).hex(),
        }
        for n in range(POSTINGS)
    ]
    records = (
        posting | {"landing_date": day(n + 1)}
        for n in range(DAYS)
        for posting in postings
    )
    num_partitions = spark.sparkContext.defaultParallelism
    bronze(spark, *records).repartition(num_partitions).write.parquet(
        str(tables_dir / "bronze_postings.parquet")
    )
    return str(tables_dir)


def test_backfill_writes_less_than_half_of_bronze_size(spark, tables):
    with measured(spark) as metrics:
        actual = bag(queries.backfill_snapshots(spark, tables))
    assert actual == [
        (day(n + 1), "Data Engineer", POSTINGS, POSTINGS, POSTINGS) for n in range(DAYS)
    ]
    assert 0 < metrics["moved"] < BRONZE_BYTES / 2


@pytest.mark.parametrize("days", [1, 14, 10_000])
def test_silver_history_matches_per_date_builds(spark, awkward_dir, days):
    bronze_df = load_table(spark, awkward_dir, "bronze_postings")
    dates = [day(31), day(32), day(46)]
    first, second, third = (
        build_silver(retention_window(bronze_df, dt, days), dt, run_time_on(dt))
        for dt in dates
    )
    assert (
        bag(build_silver_history(bronze_df, dates, days))
        == bag(first.union(second).union(third))
        != []
    )


def test_multi_snapshot_fact_does_not_shuffle_unique_jobs(spark, lake):
    dates = [day(1), day(2)]
    lake.silver.write(
        silver(
            spark,
            *(
                {"job_id": sha256(str(n)), "snapshot_date": dates[n % 2]}
                for n in range(4_000)
            ),
        )
    )
    with measured(spark) as metrics:
        assert publish_fact(lake, dates) == 4_000
    assert 0 < metrics["shuffled"] < 32 * 4_000


@pytest.mark.parametrize("filter_words", [1, joins.FILTER_WORDS])
def test_prefiltering_does_not_change_fact_output(
    spark, awkward_dir, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    edge_cases_df = silver(
        spark,
        *({"job_id": key, "dedup_hash": None} for key in "ab"),
        {"job_id": "c"},
        {"job_id": "c"},
    )
    jobs_df = load_table(spark, awkward_dir, "silver_jobs").union(edge_cases_df)
    assert Counter(rows(build_fact(jobs_df, screened=True))) == Counter(
        rows(build_fact(jobs_df))
    )


def test_bronze_write_does_not_buffer_rows(spark, lake, tables):
    with measured(spark) as metrics:
        lake.bronze.write(load_table(spark, tables, "bronze_postings"))
    assert metrics["moved"] > BRONZE_BYTES and metrics["buffered"] == 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "1"


def test_restarted_refresh_writes_less_than_half_of_bronze_size(spark, tables):
    with measured(spark) as metrics:
        actual = bag(
            queries.refresh_restart(spark, tables), "snapshot_date", "row_count"
        )
    assert actual == [
        (day(n), count) for n in (DAYS - 1, DAYS) for count in (1, POSTINGS, POSTINGS)
    ]
    assert 0 < metrics["moved"] < BRONZE_BYTES / 2


def test_ingest_and_refresh_write_less_than_half_of_bronze_size(spark, tables):
    boards(spark, ("lever", "acme")).write.parquet(f"{tables}/boards.parquet")
    page = {
        "payload": '[{"id": "new", "text": "SRE"}]',
        "fetched_at": run_time_on(day(DAYS + 1)),
    }
    feed_pages(spark, page).write.parquet(f"{tables}/feed_pages.parquet")
    with measured(spark) as metrics:
        actual = rows(queries.feeds_to_marts(spark, tables))
    assert actual == [(day(DAYS + 1), "lever", POSTINGS + 1, POSTINGS + 1, 0)]
    assert 0 < metrics["moved"] < BRONZE_BYTES / 2


def test_silver_build_writes_less_than_half_of_bronze_size(spark, tables):
    with measured(spark) as metrics:
        actual = rows(queries.bronze_to_silver(spark, tables), F.length("description"))
    assert actual == [(TEXT_BYTES,)] * POSTINGS
    assert 0 < metrics["moved"] < BRONZE_BYTES / 2


def test_daily_refresh_writes_less_than_half_of_bronze_size(spark, tables):
    with measured(spark) as metrics:
        actual = rows(queries.daily_refresh(spark, tables))
    assert actual == [(day(DAYS), "Data Engineer", POSTINGS, POSTINGS, POSTINGS)]
    assert 0 < metrics["moved"] < BRONZE_BYTES / 2


def test_restarted_refresh_shuffles_each_description_once_per_snapshot(
    spark, noisy_tables
):
    with settings(spark, FILE_PER_TASK_CONF), measured(spark) as metrics:
        actual = bag(
            queries.refresh_restart(spark, noisy_tables), "snapshot_date", "row_count"
        )
    assert actual == [
        (day(n), count) for n in (DAYS - 1, DAYS) for count in (1, POSTINGS, POSTINGS)
    ]
    assert 0 < metrics["shuffled"] < 3 * POSTINGS * TEXT_BYTES


@pytest.mark.parametrize(
    ("filter_words", "days"),
    [(1, 2), (joins.FILTER_WORDS, 2), (joins.FILTER_WORDS, None)],
)
def test_prefiltering_does_not_change_silver_output(
    lake, monkeypatch, filter_words, days
):
    # Synthetic lines, some deliberately malformed or ambiguous.
    lines_by_partition = {
        day(1): [
            '{"source_job_id": "expired"}',
            '{"source_job_id": "1", "posted_at": "2025-02-03", "title": "old"}',
        ],
        day(2): [
            '{"source_job_id": 1, "posted_at": "2025-02-02", "title": "numeric"}',
            '{"raw_json": {"source_job_id": "1"}, "source_job_id": "nested"}',
            '{"source_job_id": "1", "source_job_id": "repeated"}',
            r'{"source\u005fjob_id": "escaped"}',
            r'{"source_job_id": "1\"quoted"}',
            '{"source_job_id": "cut", "title": "whole"}',
            '{"source_job_id": "dated", "posted_at": "1960-01-01"}',
        ],
        day(3): [
            r'{"source_job_id": "\u0031", "posted_at": "2025-02-01"}',
            '{"source_job_id": "cut", "title": ',
            '{"source_job_id": "dated", "posted_at": "soon"}',
            '{"source_job_id": ""}',
            *(
                f'{{"source_job_id": "tied", "description": "{text}"}}'
                for text in "baac"
            ),
        ],
        day(4): ['{"source_job_id": "escaped", "title": "later"}'],
        "unknown": [
            '{"source_job_id": "undated"}',
            '{"source_job_id": "tied", "description": ""}',
        ],
    }
    for partition_value, lines in lines_by_partition.items():
        partition_dir = Path(
            lake.bronze.path, "source=lever", f"date={partition_value}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "postings.json").write_text("\n".join(lines))
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    bronze_df = (
        retention_window(lake.bronze.read(), day(3), days)
        if days
        else lake.bronze.read()
    )
    assert publish_silver(lake, day(3), run_time_on(day(3)), days) == (
        8 if days else 10
    )
    assert bag(lake.silver.read()) == bag(
        build_silver(bronze_df, day(3), run_time_on(day(3)))
    )


def test_silver_build_shuffles_each_description_once(spark, noisy_tables):
    with settings(spark, FILE_PER_TASK_CONF), measured(spark) as metrics:
        actual = rows(
            queries.bronze_to_silver(spark, noisy_tables), F.length("description")
        )
    assert actual == [(TEXT_BYTES,)] * POSTINGS
    assert 0 < metrics["shuffled"] < 1.5 * POSTINGS * TEXT_BYTES


def test_keeps_latest_record_per_id_when_lines_share_long_prefix(spark, lake):
    prefix = "x" * 1_000
    jobs = [{"source_job_id": f"{prefix}{n}"} for n in "ab"] + [
        {"source_job_id": n, "board_token": prefix} for n in "ab"
    ]
    job_days = ((job, d) for n, job in enumerate(jobs) for d in range(1, n + 2))
    lake.bronze.write(
        bronze(
            spark,
            *(job | {"landing_date": day(d), "title": str(d)} for job, d in job_days),
        )
    )
    assert publish_silver(lake, day(4), run_time_on(day(4))) == 4
    assert bag(lake.silver.read(), "title") == [("1",), ("2",), ("3",), ("4",)]


def test_single_snapshot_fact_does_not_shuffle_unique_jobs(spark, lake):
    lake.silver.write(
        silver(spark, *({"job_id": sha256(str(n))} for n in range(4_000)))
    )
    with measured(spark) as metrics:
        assert publish_fact(lake, [day(1)]) == 4_000
    assert 0 < metrics["shuffled"] < 32 * 4_000
