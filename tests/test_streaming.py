"""Micro-batch tests for streaming jobs: late data, restarts and batch replays."""

from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobstrata import schemas
from jobstrata.layers.roles import BUILT_IN_ROLES, role_taxonomy
from jobstrata.operators import lexicon
from jobstrata.session import ROCKSDB_STATE_SETTINGS
from jobstrata.sources.keyed_table import KeyedTable
from jobstrata.streaming import layers, monitors, queries, sightings
from jobstrata.streaming.replay import replay, run_available_now
from tests import brute_force
from tests.builders import (
    bag,
    bronze,
    day,
    feed_pages,
    make_dataframe,
    read_table,
    rows,
    sha256,
    silver,
)


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a factory of runners that append rows to a source directory and run a job from its checkpoint."""

    def make_runner(schema, job):
        def run_batch(batch_df):
            batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
            run_available_now(
                job(spark.readStream.schema(schema).parquet(str(tmp_path / "inbox")))
            )

        return run_batch

    return make_runner


def make_posting(day_number, source_job_id="1", **fields):
    return {
        "source_job_id": source_job_id,
        "title": "Data Engineer",
        "landing_date": day(day_number),
    } | fields


def test_alerts_are_deduplicated_by_role_and_job(spark, data_dir):
    patterns = read_table(data_dir, "role_patterns")
    candidates = set()
    for row in read_table(data_dir, "bronze_postings"):
        keys = [
            brute_force.key_form(row[field])
            for field in ("company", "title", "location")
        ]
        identity = (
            sha256("|".join(keys)).upper(),
            keys[1],
            sha256(f"{row['source']}|{row['source_job_id']}"),
        )
        if row["source_job_id"] and row["title"] is not None:
            candidates |= {
                (entry["role"], *identity)
                for entry in patterns
                if entry["pattern"] in row["title"].lower()
            }
    alerts = rows(queries.stream_role_alerts(spark, data_dir))
    assert set(alerts) <= candidates
    assert sorted(alert[:2] for alert in alerts) == sorted(
        {alert[:2] for alert in candidates}
    )


@pytest.mark.parametrize("inline_entries", [0, 1000])
def test_alert_is_written_only_by_first_matching_batch(
    spark, lake, inbox, monkeypatch, inline_entries
):
    monkeypatch.setattr(lexicon, "INLINE_ENTRIES", inline_entries)
    roles = role_taxonomy(
        make_dataframe(
            spark, schemas.ROLE_PATTERNS, [("Data", "data"), ("Data", "engineer")]
        )
    )
    run_batch = inbox(
        schemas.BRONZE, lambda stream: monitors.raise_role_alerts(lake, stream, roles)
    )
    run_batch(bronze(spark, make_posting(9), make_posting(9, "2")))
    run_batch(
        bronze(
            spark,
            make_posting(1, "0", source="ashby"),
            make_posting(400, title="Lead Data Engineer"),
        )
    )
    assert bag(monitors.role_alerts(lake), "batch", "title_key") == [
        (0, "data engineer"),
        (1, "lead data engineer"),
    ]


@pytest.mark.parametrize("stored_before_crash", [False, True])
def test_recovery_from_crash_around_commit_is_exactly_once(
    spark, lake, inbox, monkeypatch, stored_before_crash
):
    run_batch = inbox(
        schemas.BRONZE,
        partial(monitors.maintain_rolling_demand, lake, roles=BUILT_IN_ROLES, days=1),
    )
    run_batch(bronze(spark, make_posting(1, "a")))
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, changes, commit):
        if stored_before_crash:
            original_upsert(table, changes, commit)
        raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="power cut"):
        patched.setattr(KeyedTable, "upsert", failing_upsert)
        run_batch(bronze(spark, make_posting(1, "a"), make_posting(1, "b")))
    run_batch(bronze(spark, make_posting(1, "b"), make_posting(1, "c")))
    assert rows(monitors.rolling_demand(lake).read()) == [
        (day(1), day(2), "Data Engineer", 3)
    ]


def test_watermark_drops_late_rows_for_closed_windows(spark, lake, inbox):
    job = partial(
        monitors.maintain_rolling_demand,
        lake,
        roles=BUILT_IN_ROLES,
        days=1,
        lateness="5 days",
    )
    run_batch = inbox(schemas.BRONZE, job)
    run_batch(bronze(spark, make_posting(1, "a"), make_posting(20, "a")))
    run_batch(bronze(spark, make_posting(1, "too late"), make_posting(18, "in time")))
    window_counts = bag(
        monitors.rolling_demand(lake).read(), "window_start", "postings"
    )
    assert window_counts == [(day(1), 1), (day(18), 1), (day(20), 1)]


def test_late_row_merges_two_listing_sessions(spark, lake, inbox):
    run_batch = inbox(
        schemas.BRONZE, lambda stream: sightings.track_spells(lake, stream)
    )
    run_batch(
        bronze(
            spark,
            make_posting(1),
            make_posting(1),
            make_posting(15),
            make_posting(22),
            make_posting(30),
        )
    )
    assert bag(sightings.listing_spells(lake), "spell_start", "sightings") == [
        (day(1), 2),
        (day(15), 2),
        (day(30), 1),
    ]
    run_batch(bronze(spark, make_posting(8), make_posting(16)))
    assert bag(sightings.listing_spells(lake), "spell_end", "sightings") == [
        (day(22), 6),
        (day(30), 1),
    ]


def test_reingested_partition_replaces_its_sightings(spark, lake):
    def ingest(*records):
        lake.bronze.write(bronze(spark, *records).repartition(2))
        run_available_now(
            sightings.track_spells(lake, lake.bronze.read_stream(batch_files=1))
        )
        return bag(
            sightings.listing_spells(lake), "source_job_id", "spell_end", "sightings"
        )

    assert ingest(make_posting(1), make_posting(2, "gone")) == [
        ("1", day(1), 1),
        ("gone", day(2), 1),
    ]
    assert ingest(make_posting(2), make_posting(2)) == [("1", day(2), 3)]
    assert ingest(make_posting(2)) == [("1", day(2), 2)]


@pytest.mark.parametrize("job", [sightings.track_spells, sightings.match_aggregator])
def test_batch_writes_only_affected_keys_without_reading_table(
    spark, lake, inbox, monkeypatch, job
):
    monkeypatch.delattr(KeyedTable, "read")
    run_batch = inbox(schemas.BRONZE, partial(job, lake))
    run_batch(bronze(spark, *(make_posting(1, name, company=name) for name in "abc")))
    run_batch(bronze(spark, *[make_posting(2, "a", company="a")] * 50))
    assert spark.read.parquet(lake.path("live/*/changes/commit=1")).count() == 1


def test_replay_uses_rocksdb_state_store_without_modifying_caller_session(spark, lake):
    original_conf = spark.conf.getAll
    captured_confs = []

    def build_writer(stream):
        def capture_confs(batch_df, _):
            captured_confs.append(
                (spark.conf.getAll, batch_df.sparkSession.conf.getAll)
            )

        return stream.writeStream.option("checkpointLocation", lake.root).foreachBatch(
            capture_confs
        )

    replay(bronze(spark, make_posting(1)), build_writer, state_partitions=2)
    ((caller_conf, stream_conf),) = captured_confs
    expected = ROCKSDB_STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    assert caller_conf == original_conf and expected.items() <= stream_conf.items()


def test_alert_is_not_duplicated_when_clock_moves_backwards(
    spark, lake, inbox, monkeypatch
):
    run_batch = inbox(
        schemas.BRONZE, partial(monitors.raise_role_alerts, lake, roles=BUILT_IN_ROLES)
    )
    for year in (2031, 2030):
        monkeypatch.setattr(
            F, "current_timestamp", partial(F.lit, datetime(year, 1, 1, tzinfo=UTC))
        )
        run_batch(bronze(spark, make_posting(1)))
    assert rows(monitors.role_alerts(lake), "batch") == [(0,)]


def test_active_duplicate_with_smaller_id_replaces_canonical_record(spark, lake, inbox):
    run_batch = inbox(schemas.SILVER, lambda stream: layers.maintain_fact(lake, stream))
    run_batch(silver(spark, {"job_id": "m", "dedup_hash": "H", "title": "First"}))
    assert rows(layers.live_fact_table(lake).read(), "job_id", "title", "listings") == [
        ("m", "First", 1)
    ]
    run_batch(
        silver(
            spark,
            {"job_id": "b", "dedup_hash": "H"},
            {"job_id": "a", "dedup_hash": "H", "is_active": False},
        )
    )
    assert rows(layers.live_fact_table(lake).read(), "job_id", "title", "listings") == [
        ("b", None, 2)
    ]


def test_pages_are_ingested_once_and_failures_are_quarantined(spark, lake, inbox):
    run_batch = inbox(
        schemas.FEED_PAGES, lambda stream: layers.land_pages(lake, stream)
    )
    # The truncated payload is synthetic.
    run_batch(
        feed_pages(
            spark,
            {"payload": '[{"id": "a"}]'},
            {"fetch_id": 0, "page": 2, "payload": '[{"id'},
        )
    )
    run_batch(feed_pages(spark, {"payload": '[{"id": "b"}]'}))
    assert bag(lake.bronze.read(), "source_job_id", "landing_date") == [
        ("a", day(1)),
        ("b", day(1)),
    ]
    quarantine_df = spark.read.parquet(lake.path("quarantine/feed_pages"))
    assert rows(quarantine_df, "payload", "failure") == [('[{"id', "invalid_json")]
    with pytest.raises(ValueError, match="filled by a stream"):
        lake.bronze.write(bronze(spark, make_posting(1)))


def test_stream_rejects_bronze_populated_by_batch_writes(spark, lake, inbox):
    lake.bronze.write(bronze(spark, make_posting(1)))
    with pytest.raises(ValueError, match="filled by batch landings"):
        inbox(schemas.FEED_PAGES, lambda stream: layers.land_pages(lake, stream))(
            feed_pages(spark, {})
        )
    assert not Path(lake.bronze.path, "_spark_metadata").exists()
