"""End-to-end job tests on a small synthetic lake, using the Python API and the CLI."""

import gzip
import json
import re
from argparse import Namespace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobstrata.analytics import market
from jobstrata.cli import REPORTS, main
from jobstrata.functions.times import run_time_on
from jobstrata.history.current import current_table
from jobstrata.history.versions import history_table, read_versions
from jobstrata.layers.silver import latest_per_job
from jobstrata.operators.lexicon import Lexicon
from jobstrata.plans.backfill import backfill
from jobstrata.plans.inventory import snapshot_inventory
from jobstrata.plans.landing import NothingToLand, land_bronze
from jobstrata.plans.publish import publish_gold
from jobstrata.plans.queries import daily_refresh
from jobstrata.plans.refresh import RefreshFailed, read_last_run, refresh, restart
from jobstrata.sources.csv_results import read_result
from jobstrata.sources.lake import Lake
from jobstrata.sources.tables import load_table
from jobstrata.streaming.layers import live_silver_table
from jobstrata.streaming.monitors import role_alerts
from tests.builders import (
    bag,
    boards,
    bronze,
    day,
    feed_pages,
    make_dataframe,
    rows,
    sha256,
    get_file_mtimes,
)

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
COLUMNS = (
    "source",
    "source_job_id",
    "company",
    "title",
    "location",
    "remote",
    "posted_at",
    "landing_date",
)
POSTINGS = [
    (
        "greenhouse",
        "101",
        "Acme, Inc.",
        "Data Engineer",
        "Remote - US",
        True,
        "2025-03-01T10:00:00Z",
        day(1),
    ),
    (
        "greenhouse",
        "101",
        "Acme, Inc.",
        "Senior Data Engineer",
        "Remote - US",
        True,
        "2025-03-01T23:30-05:00",
        day(2),
    ),
    (
        "lever",
        "abc",
        "ACME Inc",
        "Senior Data-Engineer",
        "remote (us)",
        True,
        "2025-03-01",
        day(2),
    ),
    (
        "ashby",
        "x1",
        "Beta",
        "ML Engineer / Data Engineer",
        "Remote",
        False,
        None,
        day(2),
    ),
    (
        "arbeitnow",
        "s-1",
        "Gamma GmbH",
        "Site Reliability Engineer (SRE)",
        "München",
        False,
        "2025-03-01",
        day(2),
    ),
    ("greenhouse", "102", "Acme, Inc.", "Account Executive", None, None, None, day(2)),
    ("greenhouse", "", "Acme, Inc.", "Backend Engineer", None, False, None, day(2)),
]


@pytest.fixture
def filled(spark, lake):
    lake.bronze.write(
        bronze(spark, *(dict(zip(COLUMNS, posting)) for posting in POSTINGS))
    )
    return lake


def test_market_reports_after_refresh(filled, database):
    run = refresh(
        filled, database, run_time=datetime(2025, 3, 3, 23, 59, 59, tzinfo=UTC)
    )
    assert (run.run_date, run.completed["silver"], run.completed["fact"]) == (
        day(3),
        5,
        4,
    )

    fact_df = filled.fact.latest()
    assert bag(fact_df, "posted_date_key") == [
        (day(1),),
        (day(2),),
        (day(3),),
        (day(3),),
    ]
    assert rows(market.role_leaderboard(filled.demand.latest())) == [
        ("Data Engineer", 2),
        ("DevOps Engineer", 1),
        ("Machine Learning Engineer", 1),
    ]
    assert rows(market.remote_split(fact_df)) == [(False, 3, 75.0), (True, 1, 25.0)]
    assert rows(market.top_companies(fact_df, 2)) == [("Acme, Inc.", 2), ("Beta", 1)]
    assert rows(market.source_volume(fact_df)) == [
        ("greenhouse", 2),
        ("arbeitnow", 1),
        ("ashby", 1),
    ]
    assert rows(market.remote_by_source(fact_df), "remote_pct") == [
        (50.0,),
        (0.0,),
        (0.0,),
    ]
    assert rows(market.search_postings(fact_df, "Data Engineer"), "company") == [
        ("Acme, Inc.",),
        ("Beta",),
    ]
    assert rows(market.search_postings(fact_df, "data_engineer")) == []


def test_landing_reports_failures_and_overwrites_only_affected_partitions(
    spark, filled, caplog
):
    registry_df = boards(
        spark,
        ("lever", "acme"),
        ("lever", "quiet"),
        ("arbeitnow", ""),
        ("unheard of", "x"),
    )
    second_day = {"fetched_at": run_time_on(day(2))}
    pages_df = feed_pages(
        spark,
        second_day | {"payload": '[{"id": "new"}]'},
        second_day | {"token": "quiet", "payload": "[]"},
        second_day | {"token": "unlisted", "payload": '[{"id": "stray"}]'},
        second_day
        | {
            "fetch_id": 9,
            "source": "arbeitnow",
            "payload": '{"data": [{"slug": "voided"}]}',
        },
        second_day
        | {"fetch_id": 9, "source": "arbeitnow", "page": 2, "error": "HTTP 503"},
    )
    for _ in range(2):
        landing = land_bronze(filled, registry_df, pages_df)
    landed_ids = [
        source_job_id for (source_job_id,) in bag(filled.bronze.read(), "source_job_id")
    ]
    assert landed_ids == ["", "101", "101", "102", "new", "s-1", "x1"]
    assert bag(landing.counts.filter("level = 'board'"), "token", "postings") == [
        ("acme", 1),
        ("quiet", 0),
    ]
    assert bag(landing.failed_pages, "fetch_id", "error") == [(9, "HTTP 503")]
    assert "arbeitnow/acme (HTTP 503)" in caplog.text


def test_landing_without_postings_writes_nothing_and_fails(spark, lake):
    pages_df = feed_pages(spark, {"payload": "[{}]"}, {"error": "timeout"})
    with pytest.raises(NothingToLand) as exc_info:
        land_bronze(lake, boards(spark, ("lever", "acme")), pages_df)
    assert rows(exc_info.value.failed_pages, "token", "error") == [("acme", "timeout")]
    assert not Path(lake.root).exists()


def test_failed_refresh_records_stage_and_resumes_same_run(spark, filled, database):
    def fail_before_demand(stage):
        if stage == "demand":
            raise OSError("storage is down")

    refresh(filled, database, day(1), run_time_on(day(1)))
    with pytest.raises(RefreshFailed, match="'demand'"):
        refresh(
            filled,
            database,
            day(2),
            run_time_on(day(2)),
            before_stage=fail_before_demand,
        )
    assert (read_last_run(filled).status, read_last_run(filled).failed_stage) == (
        "failed",
        "demand",
    )
    assert set(rows(spark.table(f"{database}.fact_job_posting"), "snapshot_date")) == {
        (day(1),)
    }

    with pytest.raises(ValueError, match="other roles"):
        restart(
            filled,
            Lexicon(
                make_dataframe(spark, "label string, phrase string", [("Ops", "sre")])
            ),
        )

    mtimes_before = get_file_mtimes(filled.root)
    Path(filled.path("runs/refresh/00000500.json")).touch()
    run = restart(Lake(spark, filled.root))
    assert (run.status, run.run_date, run.run_time) == (
        "succeeded",
        day(2),
        run_time_on(day(2)),
    )
    assert mtimes_before.items() <= get_file_mtimes(filled.root).items()
    assert spark.table(f"{database}.demand_by_role").count() == 4
    assert restart(filled) == run


def test_refresh_stops_at_first_failed_stage(lake, database):
    with pytest.raises(RefreshFailed, match="'silver'"):
        refresh(lake, database)
    assert not Path(lake.path("gold")).exists()


def test_empty_rebuild_removes_stale_rows(spark, filled):
    backfill(filled)
    publish_gold(filled, [day(2)], boards=boards(spark, ("lever", "nobody")))
    assert bag(
        snapshot_inventory(filled).filter("row_count = 0"), "snapshot_date", "dataset"
    ) == [
        (day(2), "demand_by_role"),
        (day(2), "fact_job_posting"),
    ]


def test_backfill_matches_daily_refreshes_and_is_idempotent(
    spark, lake, database, awkward_dir
):
    lake.bronze.write(load_table(spark, awkward_dir, "bronze_postings"))
    dates = [day(30), day(31), day(46)]
    for date in dates:
        refresh(lake, database, date, run_time_on(date))
    expected = [bag(table.read()) for table in (lake.silver, lake.fact, lake.demand)]
    assert backfill(lake, day(25), day(31)) == dates[:2]
    assert backfill(lake, start=day(31), days_per_pass=5) == [day(31), day(32), day(46)]
    assert [
        bag(table.read(dates)) for table in (lake.silver, lake.fact, lake.demand)
    ] == expected


def test_cli_runs_from_landing_to_reports(spark, filled, database, tmp_path, capsys):
    def run_cli(command, *args):
        return main([command, filled.root, *map(str, args)], spark)

    registry, pages, roles, results = (
        tmp_path / name for name in ("boards.json", "pages", "roles.csv", "results")
    )
    registry.write_text(
        json.dumps(
            {"boards": [{"source": "ashby"}, {"source": "Lever", "token": "acme"}]}
        )
    )
    feed_pages(spark, {"payload": '[{"id": "n", "text": "Accountant"}]'}).write.parquet(
        str(pages)
    )
    roles.write_text("role,pattern\nFinance,account\n")

    assert (
        run_cli("land", "--registry", registry, "--saved-pages", pages, "--limit", 1)
        == 1
    )
    assert run_cli("land", "--registry", registry, "--saved-pages", pages) == 0
    assert (
        run_cli(
            "silver", "--snapshot-date", day(3), "--run-time", "2025-03-03T08:00+02:00"
        )
        == 0
    )
    assert set(rows(filled.silver.read(), "last_seen_at")) == {(run_time_on(day(3)),)}
    assert run_cli("gold", "--roles", roles) == 0
    assert run_cli("report", "role_leaderboard", "--output", results) == 0
    assert rows(read_result(spark, str(results), "role string, job_count bigint")) == [
        ("Finance", 2)
    ]

    assert run_cli("backfill", "--end", day(1)) == 0
    assert run_cli("refresh", "--snapshot-date", day(4), "--database", database) == 0
    assert filled.fact.dates() == [day(1), day(3), day(4)]
    for command in (["restart"], ["dimensions"], ["check"], ["rejects"], ["track"]):
        assert run_cli(*command) == 0
    assert (
        current_table(filled).read().count(),
        read_versions(history_table(filled)).count(),
    ) == (6, 7)
    assert all(run_cli("report", name) == 0 for name in REPORTS)

    capsys.readouterr()
    join_sql = "SELECT count(*) AS jobs FROM fact_job_posting JOIN dim_company USING (company_key)"
    assert (
        run_cli(
            "sql",
            f"{join_sql} JOIN dim_date ON date_key = posted_date_key",
            "--database",
            database,
        )
        == 0
    )
    assert f" {filled.fact.read().count()}|" in capsys.readouterr().out


def test_cli_runs_named_query(spark, sample_dir, capsys):
    assert main(["query", sample_dir, "source_volume"], spark) == 0
    assert "greenhouse" in capsys.readouterr().out


def test_cli_runs_from_feeds_to_marts(spark, lake, database, tmp_path):
    (tmp_path / "boards.json").write_text(
        json.dumps({"boards": [{"source": "lever", "token": "acme"}]})
    )
    page = {"payload": '[{"id": "n", "text": "SRE"}]', "fetched_at": datetime.now(UTC)}
    feed_pages(spark, page).write.parquet(str(tmp_path / "pages"))
    options = [
        "--registry",
        tmp_path / "boards.json",
        "--saved-pages",
        tmp_path / "pages",
        "--database",
        database,
    ]
    assert main(["run", lake.root, *map(str, options)], spark) == 0
    assert rows(spark.table(f"{database}.demand_by_role"), "role", "job_count") == [
        ("DevOps Engineer", 1)
    ]


def test_first_run_needs_no_registry_and_outage_saves_failed_pages(
    spark, lake, tmp_path
):
    pages_df = feed_pages(
        spark, {"source": "arbeitnow", "payload": '{"data": [{"slug": "s"}]}'}
    )
    pages_df.write.parquet(str(tmp_path / "up"))
    pages_df.withColumn("error", F.lit("timeout")).write.parquet(str(tmp_path / "down"))
    outage_args = ["--saved-pages", tmp_path / "down", "--output", tmp_path / "failed"]
    assert (
        main(
            [
                "land",
                lake.root,
                "--registry",
                str(EXAMPLES_DIR / "boards.json"),
                *map(str, outage_args),
            ],
            spark,
        )
        == 1
    )
    assert rows(
        spark.read.csv(str(tmp_path / "failed"), header=True), "source", "error"
    ) == [("arbeitnow", "timeout")]
    assert main(["land", lake.root, "--saved-pages", str(tmp_path / "up")], spark) == 0
    assert rows(lake.bronze.read(), "source_job_id") == [("s",)]


def test_example_sql_matches_reports(spark, filled, database):
    for day_number in (1, 2):
        refresh(filled, database, day(day_number), run_time_on(day(day_number)))
    statements = dict(
        re.findall(
            r"^-- (\w+):.*\n([^;]+);",
            (EXAMPLES_DIR / "market_questions.sql").read_text(),
            re.M,
        )
    )
    session = spark.newSession()
    session.catalog.setCurrentDatabase(database)
    for name, report in REPORTS.items():
        assert (
            rows(session.sql(statements[name]))
            == rows(report(filled, Namespace(phrase="data engineer")))
            != []
        )


def test_named_query_drops_temporary_database(spark, awkward_dir):
    databases_before = set(rows(spark.sql("SHOW DATABASES")))
    result_df = daily_refresh(spark, awkward_dir)
    assert set(rows(spark.sql("SHOW DATABASES"))) == databases_before and rows(
        result_df
    )


def test_cli_chains_streams_with_checkpointed_state(spark, lake, tmp_path):
    inbox = str(tmp_path / "inbox")
    for company in ("Acme", "ACME", "Bolt"):
        page = {
            "company": company,
            "payload": json.dumps([{"id": company, "text": "SRE"}]),
        }
        feed_pages(spark, page).write.mode("append").parquet(inbox)
        assert main(["stream", lake.root, "land_bronze", "--inbox", inbox], spark) == 0
        assert (
            main(["stream", lake.root, "role_alerts", "--state-partitions", "2"], spark)
            == 0
        )
    assert bag(role_alerts(lake), "batch", "job_id") == [
        (0, sha256("lever|Acme")),
        (2, sha256("lever|Bolt")),
    ]


def test_stream_reads_batch_landings(spark, filled):
    assert main(["stream", filled.root, "silver", "--batch-files", "3"], spark) == 0
    live_df = live_silver_table(filled).read()
    assert bag(live_df) == bag(latest_per_job(filled.bronze.read()), *live_df.columns)


def test_cli_restores_archive(spark, filled):
    rows_before = bag(filled.bronze.read())
    assert main(["archive", filled.root, "march"], spark) == 0
    filled.bronze.write(
        bronze(spark, {"source": "greenhouse", "title": "Landed by mistake"})
    )
    assert main(["restore", filled.root, "march"], spark) == 0
    assert bag(filled.bronze.read()) == rows_before


def test_bronze_reads_mixed_compressed_and_uncompressed_files(spark, filled, tmp_path):
    count_before = filled.bronze.read().count()
    page = {
        "source": "arbeitnow",
        "payload": '{"data": [{"slug": "s", "title": "東京"}]}',
    }
    feed_pages(spark, page).write.parquet(str(tmp_path / "pages"))
    assert (
        main(
            [
                "land",
                filled.root,
                "--saved-pages",
                str(tmp_path / "pages"),
                "--compress",
            ],
            spark,
        )
        == 0
    )
    (part_file,) = Path(filled.bronze.path).glob(
        "source=arbeitnow/date=2025-03-01/part-*"
    )
    assert json.loads(gzip.decompress(part_file.read_bytes()))["title"] == "東京"
    assert (
        filled.bronze.read().dropna(subset="title").count()
        == filled.bronze.read_lines().count()
        == count_before + 1
    )
