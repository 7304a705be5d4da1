"""Tests for lake reads and writes. The malformed lines and files are synthetic."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from jobstrata import schemas
from jobstrata.layers.bronze import parse_lines, rejected_lines
from jobstrata.sources.catalog import CatalogChanges, register_marts
from jobstrata.sources.csv_results import export_result, read_result
from jobstrata.sources.keyed_table import KeyedTable
from jobstrata.sources.scratch import materialize, scratch_folder
from jobstrata.sources.tables import load_table
from tests.builders import bag, bronze, day, make_dataframe, settings, get_file_mtimes


def demand(spark, *records):
    return make_dataframe(spark, schemas.DEMAND, records)


def test_bronze_round_trip_is_lossless(spark, lake, awkward_dir):
    edge_cases_df = bronze(spark, {"source": "", "title": "\x00\r "}, {"source": "007"})
    bronze_df = load_table(spark, awkward_dir, "bronze_postings").union(edge_cases_df)
    lake.bronze.write(bronze_df)
    assert bag(lake.bronze.read()) == bag(bronze_df)


def test_bronze_writes_utf8_json_lines_with_all_fields(spark, lake):
    lake.bronze.write(bronze(spark, {"title": "東京"}))
    (file,) = Path(lake.bronze.path).glob("source=lever/date=2025-03-01/part-*")
    assert "東京" in file.read_text(encoding="utf-8")
    assert tuple(json.loads(file.read_bytes())) == schemas.RECORD_FIELDS


def test_bronze_tolerates_malformed_lines_and_invalid_partitions(lake):
    lines = [
        '{"source_job_id": 7, "remote": "yes", "title": ["x"]}',
        '{"source_job_id": "cut',
        '{"remote": "maybe"}',
    ]
    for partition_value in ("2025-03-01", "latest"):
        partition_dir = Path(lake.bronze.path, f"source=lever/date={partition_value}")
        partition_dir.mkdir(parents=True)
        (partition_dir / "jobs.json").write_text("\n".join(lines))
    dated_df = lake.bronze.read().filter("landing_date IS NOT NULL")
    assert bag(dated_df, "source_job_id", "remote", "title") == [
        ("7", True, '["x"]'),
        (None,) * 3,
        (None,) * 3,
    ]
    assert lake.bronze.landing_dates() == [day(1)]


def test_line_truncated_at_any_offset_yields_no_posting(lake):
    line = json.dumps(
        {
            "source_job_id": "7",
            "title": "A\nB",
            "remote": True,
            "extra": {"a": [1]},
            "company": 12,
        }
    )
    partition_dir = Path(lake.bronze.path, "source=lever/date=2025-03-01")
    partition_dir.mkdir(parents=True)
    (partition_dir / "jobs.json").write_text(
        "\n".join(line[:end] for end in range(len(line) + 1))
    )
    valid_df = lake.bronze.read().filter("source_job_id IS NOT NULL")
    assert valid_df.count() == len(bag(valid_df)) == 1


def test_each_line_is_routed_to_either_silver_or_quarantine(lake):
    line = '{"source_job_id": 12.0, "title": "a", "title": "b"}'
    corrupt = [f"{line} junk", f"[{line}, {line}]", line.replace('"', "'")]
    partition_dir = Path(lake.bronze.path, "source=lever/date=2025-03-01")
    partition_dir.mkdir(parents=True)
    (partition_dir / "jobs.json").write_text("\n".join([line, *corrupt]))
    assert bag(
        lake.bronze.read().dropna(subset="source_job_id"), "source_job_id", "title"
    ) == [("12", "b")]
    assert bag(
        rejected_lines(parse_lines(lake.bronze.read_lines())), "line_no", "line"
    ) == list(enumerate(corrupt, 2))


def test_line_numbers_are_sequential_across_file_splits(spark, lake):
    partition_dir = Path(lake.bronze.path, "source=lever/date=2025-03-01")
    partition_dir.mkdir(parents=True)
    for filename in ("a.json", "b.json"):
        (partition_dir / filename).write_text("".join(f"{n}\n" for n in range(1, 1001)))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert bag(lake.bronze.read_lines(), "line_no", "line") == sorted(
            [(n, str(n)) for n in range(1, 1001)] * 2
        )


def test_overwrite_replaces_or_clears_only_target_snapshots(spark, lake):
    lake.demand.write(
        demand(spark, ("A", 1, day(1)), ("A", 2, day(2)), ("A", 3, day(3)))
    )
    first_day_mtimes = get_file_mtimes(f"{lake.demand.path}/snapshot_date={day(1)}")
    lake.demand.write(demand(spark, ("B", 9, day(2))), [day(2), day(3)])
    assert bag(lake.demand.read()) == [("A", 1, day(1)), ("B", 9, day(2))]
    assert bag(lake.demand.latest()) == [("B", 9, day(2))]
    assert (
        get_file_mtimes(f"{lake.demand.path}/snapshot_date={day(1)}")
        == first_day_mtimes
    )


def test_failed_overwrite_preserves_existing_snapshot(spark, lake):
    published_df = demand(spark, ("A", 1, day(1)))
    lake.demand.write(published_df)
    failing_df = published_df.repartition(1).withColumn(
        "role", F.expr("string(raise_error('disk full'))")
    )
    with pytest.raises(Exception, match="disk full"):
        lake.demand.write(failing_df, [day(1)])
    assert bag(lake.demand.read()) == bag(published_df)


def test_catalog_tracks_changes_to_gold_directories(spark, lake, database, tmp_path):
    lake.demand.write(demand(spark, ("A", 1, day(1))))
    lake.save("gold/dim_role", make_dataframe(spark, "role string", [("A",)]))
    assert register_marts(lake, database).new_tables == ["demand_by_role", "dim_role"]
    assert register_marts(lake, database) == CatalogChanges()
    assert bag(spark.table(f"{database}.demand_by_role")) == [("A", 1, day(1))]

    lake.demand.write(demand(spark, ("A", 2, day(2))).withColumn("share", F.lit(0.5)))
    changes = register_marts(lake, database)
    assert changes.new_columns == ["demand_by_role.share"]
    assert changes.new_snapshots == [f"demand_by_role/snapshot_date={day(2)}"]
    assert bag(spark.table(f"{database}.demand_by_role"), "job_count", "share") == [
        (1, None),
        (2, 0.5),
    ]

    moved_paths = ["dim_role", f"demand_by_role/snapshot_date={day(1)}"]
    for index, path in enumerate(moved_paths):
        Path(lake.path(f"gold/{path}")).rename(tmp_path / f"misplaced-{index}")
    assert register_marts(lake, database) == CatalogChanges(vanished=moved_paths)
    assert spark.catalog.tableExists(f"{database}.dim_role")
    assert spark.sql(f"SHOW PARTITIONS {database}.demand_by_role").count() == 2


def test_catalog_rejects_database_registered_to_another_lake(
    spark, lake, database, tmp_path
):
    other_lake = replace(lake, root=str(tmp_path / "another lake"))
    for target_lake in (lake, other_lake):
        target_lake.demand.write(demand(spark, ("A", 1, day(1))))
    register_marts(other_lake, database)
    assert register_marts(other_lake, database) == CatalogChanges()
    with pytest.raises(ValueError, match="already points to"):
        register_marts(lake, database)


def test_csv_export_round_trips_and_is_idempotent(spark, tmp_path):
    texts = ["a,b", '"', '""', "\\", '\\"', "a\nb", "a\r\nb", "\r", " a "]
    texts += ["#x", "null", "text", "東京 🚀", "\x00", "", None]
    timestamps = [
        datetime(1, 1, 1, tzinfo=UTC),
        datetime(2025, 3, 9, 5, 30, 0, 7, UTC),
        None,
    ]
    df = make_dataframe(
        spark,
        "text string, at timestamp",
        [(text, ts) for text in texts for ts in timestamps],
    )
    for _ in range(2):
        export_result(df.repartition(3), str(tmp_path))
    expected_df = df.withColumn("text", F.nullif("text", F.lit("")))
    assert bag(read_result(spark, str(tmp_path), df.schema)) == bag(expected_df)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), "key string, value int", ("key",))


@pytest.mark.parametrize("partition_by", [(), ("key",)])
def test_upserts_keep_latest_value_per_key_across_compactions(
    spark, table, partition_by
):
    table, expected = replace(table, compact_every=3, partition_by=partition_by), {}
    for value, keys in enumerate(["ab", "bc", "", "c", "ad", "d"]):
        table.upsert(
            make_dataframe(spark, table.schema, [(key, value) for key in keys])
        )
        expected |= dict.fromkeys(keys, value)
        assert bag(table.read()) == sorted(expected.items())
    assert not any(
        "commit=0" in file or "commit=1" in file for file in table.read().inputFiles()
    )


def test_uncommitted_upsert_is_ignored_and_can_be_retried(spark, table):
    table.upsert(make_dataframe(spark, table.schema, [("a", 1)]))
    uncommitted_writer = make_dataframe(spark, table.schema, [("a", 2), ("b", 2)]).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{table.path}/changes/commit=1")
    assert bag(table.read()) == [("a", 1)]
    table.upsert(make_dataframe(spark, table.schema, [("a", 3)]))
    assert bag(table.read()) == [("a", 3)]
    with pytest.raises(ValueError, match="does not come after"):
        table.upsert(table.read(), commit=1)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(stub_spark)
