"""Verify that incrementally maintained tables do not depend on how dates are batched across runs."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from jobstrata.cli import main
from jobstrata.functions.times import run_time_on
from jobstrata.history import current, queries, retention, versions
from jobstrata.quality.rules import check_silver, quarantine_table
from jobstrata.sources.tables import load_table
from tests.builders import NOON, bag, bronze, day, run_duckdb_statement, sha256, silver


def test_late_partial_and_overwritten_partitions_match_full_rebuild(
    spark, lake, awkward_dir
):
    bronze_df = load_table(spark, awkward_dir, "bronze_postings")
    landing_date = F.col("landing_date")
    history_table = versions.history_table(lake)
    current_table = current.current_table(lake)
    current.seed_from_snapshot(
        current_table, load_table(spark, awkward_dir, "silver_jobs")
    )
    incorrect_df = bronze_df.withColumn("title", F.lit("Landed by mistake"))
    batches = [
        incorrect_df.union(
            incorrect_df.withColumn("source_job_id", F.lit("phantom"))
        ).filter(landing_date > day(16)),
        bronze_df.filter((landing_date > day(30)) & (F.col("source") == "lever")),
        bronze_df.filter(landing_date <= day(2)),
        bronze_df.filter((landing_date > day(30)) & (F.col("source") != "lever")),
        bronze_df.filter(landing_date.between(day(2), day(30))),
    ]
    for batch_df in batches:
        versions.upsert_history(history_table, batch_df)
        current.merge_landings(current_table, batch_df)
    assert Counter(bag(versions.read_versions(history_table))) == Counter(
        run_duckdb_statement("posting_history", awkward_dir)[1]
    )
    assert bag(current.read_postings(current_table)) == bag(
        queries.silver_upsert(spark, awkward_dir)
    )


def test_track_is_idempotent_and_late_arriving_data_splits_version(spark, lake):
    def run_track(*daily_titles):
        lake.bronze.write(
            bronze(
                spark,
                *(
                    {"source_job_id": "1", "title": title, "landing_date": day(n)}
                    for n, title in daily_titles
                ),
            )
        )
        assert main(["track", lake.root], spark) == 0
        assert bag(
            current.read_postings(current.current_table(lake)), "action", "is_active"
        ) == [("inserted", True)]
        return bag(
            versions.read_versions(versions.history_table(lake)),
            "version",
            "title",
            "days_landed",
        )

    assert run_track((1, "A"), (3, "A")) == run_track() == [(1, "A", 2)]
    assert spark.read.parquet(f"{current.current_table(lake).path}/changes").isEmpty()
    assert run_track((2, "B")) == [(1, "A", 1), (2, "B", 1), (3, "A", 1)]


def test_merge_tracks_first_and_last_seen_and_is_idempotent(spark, lake):
    table = current.current_table(lake)
    seed_records = (
        {
            "job_id": sha256(f"lever|{source_id}"),
            "source_job_id": source_id,
            "title": "Old",
        }
        for source_id in ("kept", "gone")
    )
    current.seed_from_snapshot(table, silver(spark, *seed_records))
    observations = [("kept", 2), ("kept", 3), ("brief", 2), ("gone", 1)]
    bronze_df = bronze(
        spark,
        *(
            {"source_job_id": source_id, "landing_date": day(n)}
            for source_id, n in observations
        ),
    )
    for _ in range(2):
        current.merge_landings(table, bronze_df)
        postings_df = current.read_postings(table)
        assert bag(
            postings_df,
            "source_job_id",
            "action",
            "title",
            "first_seen_at",
            "last_seen_at",
            "is_active",
        ) == [
            (
                "brief",
                "inserted",
                None,
                run_time_on(day(2)),
                run_time_on(day(2)),
                False,
            ),
            ("gone", "absent", "Old", NOON, NOON, False),
            ("kept", "updated", None, NOON, run_time_on(day(3)), True),
        ]

    current.merge_landings(
        table, bronze(spark, {"source_job_id": "brief", "landing_date": day(9)})
    )
    active_df = table.read().filter("is_active")
    assert bag(active_df, "source_job_id", "first_seen_at") == [
        ("brief", run_time_on(day(2)))
    ]


def test_archive_restores_all_rows_and_rejects_overwrite(spark, lake, awkward_dir):
    duplicates_df = bronze(spark, {"title": "Flood"}).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20_001)))
    )
    bronze_df = load_table(spark, awkward_dir, "bronze_postings").union(
        duplicates_df.drop("copy")
    )
    assert bag(
        retention.restore_records(retention.archive_bronze(lake, bronze_df, "all"))
    ) == bag(bronze_df)
    with pytest.raises(AnalysisException, match="already exists"):
        retention.archive_bronze(lake, bronze_df, "all")


def test_archive_raises_on_missing_rows(spark, lake, monkeypatch):
    original_compact = retention.compact_records
    monkeypatch.setattr(
        retention, "compact_records", lambda df: original_compact(df.limit(1))
    )
    with pytest.raises(retention.ArchiveMismatch):
        retention.archive_bronze(lake, bronze(spark, {}, {}), "short")


def test_quarantine_records_each_violation_and_clears_after_fix(spark, lake):
    valid_record = {"job_id": "a", "dedup_hash": "H", "title": "T", "company": "C"}
    valid_record |= {"apply_url": "https://x", "posted_at": NOON}
    check_silver(
        lake,
        silver(spark, valid_record, valid_record | {"job_id": "b", "title": "\t\n"}),
    )
    assert bag(quarantine_table(lake).read()) == [
        ("b", "content_unique", day(1)),
        ("b", "title_present", day(1)),
    ]
    assert (
        bag(check_silver(lake, silver(spark, valid_record)), "passed") == [(True,)] * 6
    )
    assert quarantine_table(lake).read().isEmpty()
