"""Run pipelines and queries on a job postings data lake."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata import schemas
from jobstrata.analytics import market
from jobstrata.feeds.fetch import TIMEOUT_SECONDS, fetch_pages
from jobstrata.feeds.registry import read_boards, select_boards, default_boards
from jobstrata.feeds.transport import HttpTransport
from jobstrata.history import current, retention, versions
from jobstrata.layers.bronze import RETENTION_DAYS, parse_lines, rejected_lines
from jobstrata.layers.roles import BUILT_IN_ROLES, role_taxonomy
from jobstrata.named_queries import named_queries
from jobstrata.operators.lexicon import Lexicon
from jobstrata.plans.backfill import backfill
from jobstrata.plans.landing import NothingToLand, land_bronze
from jobstrata.plans.publish import publish_dimensions, publish_gold, publish_silver
from jobstrata.plans.refresh import RefreshFailed, refresh, restart
from jobstrata.quality.rules import check_silver
from jobstrata.session import get_session
from jobstrata.sources.catalog import register_marts
from jobstrata.sources.csv_results import export_result
from jobstrata.sources.lake import Lake
from jobstrata.streaming import layers, monitors, sightings
from jobstrata.streaming.replay import run_available_now, create_stream_session

log = logging.getLogger("jobstrata")

MAX_DISPLAY_ROWS = 100

REPORTS = {
    "role_leaderboard": lambda lake, args: market.role_leaderboard(
        lake.demand.latest()
    ),
    "demand_trend": lambda lake, args: market.demand_trend(lake.demand.read()),
    "remote_split": lambda lake, args: market.remote_split(lake.fact.latest()),
    "top_companies": lambda lake, args: market.top_companies(lake.fact.latest()),
    "source_volume": lambda lake, args: market.source_volume(lake.fact.latest()),
    "remote_by_source": lambda lake, args: market.remote_by_source(lake.fact.latest()),
    "search_postings": lambda lake, args: market.search_postings(
        lake.fact.latest(), args.phrase
    ),
}

STREAMS = {
    "land_bronze": (schemas.FEED_PAGES, layers.land_pages),
    "fetch_health": (schemas.FEED_PAGES, monitors.monitor_fetches),
    "silver": (schemas.BRONZE, layers.maintain_silver),
    "role_alerts": (schemas.BRONZE, monitors.raise_role_alerts),
    "role_demand": (schemas.BRONZE, monitors.maintain_rolling_demand),
    "listing_spells": (schemas.BRONZE, sightings.track_spells),
    "aggregator_matches": (schemas.BRONZE, sightings.match_aggregator),
    "fact": (schemas.SILVER, layers.maintain_fact),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Any resulting DataFrame is displayed, or exported with --output."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.command(
            Lake(spark or get_session(), args.root, args.compress), args
        )
    except (NothingToLand, RefreshFailed, retention.ArchiveMismatch) as exc:
        log.error("%s", exc)
        if isinstance(exc, NothingToLand):
            _show_or_export(exc.failed_pages, args.output)
        return 1
    if result is not None:
        _show_or_export(result, args.output)
    return 0


def _show_or_export(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        log.info("saved to %s", export_result(df, output_path))
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def _land(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Fetch the registered boards and land their postings in Bronze."""
    boards = (
        read_boards(lake.spark, args.registry)
        if args.registry
        else default_boards(lake.spark)
    )
    if args.saved_pages:
        pages = lake.spark.read.schema(schemas.FEED_PAGES).parquet(args.saved_pages)
    else:
        transport = HttpTransport(args.connections)
        pages = fetch_pages(
            select_boards(boards, args.limit), transport, args.max_pages, args.timeout
        )
    return land_bronze(lake, boards, pages, args.limit).counts.orderBy(
        F.desc("postings"), F.desc("level")
    )


def _run(lake: Lake, args: argparse.Namespace) -> None:
    """Land the feeds and then refresh, stopping at the first failure."""
    _land(lake, args)
    refresh(
        lake,
        args.database,
        roles=_load_roles(lake, args),
        retention_days=args.retention_days,
    )


def _silver(lake: Lake, args: argparse.Namespace) -> None:
    """Write one Silver snapshot from all of Bronze."""
    publish_silver(lake, args.snapshot_date or args.run_time.date(), args.run_time)


def _gold(lake: Lake, args: argparse.Namespace) -> None:
    """Write both marts from one Silver snapshot, by default the latest."""
    boards = read_boards(lake.spark, args.only_boards) if args.only_boards else None
    publish_gold(
        lake, _resolve_snapshot_dates(lake, args), _load_roles(lake, args), boards
    )


def _dimensions(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild the company and date dimension tables alongside the marts."""
    publish_dimensions(lake)


def _catalog(lake: Lake, args: argparse.Namespace) -> None:
    """Register the Gold tables in the catalog, or sync their new partitions and columns."""
    log.info("%s", register_marts(lake, args.database))


def _refresh(lake: Lake, args: argparse.Namespace) -> None:
    """Refresh Silver from Bronze data in the retention window, then both marts, then the catalog."""
    refresh(
        lake,
        args.database,
        args.snapshot_date,
        args.run_time,
        _load_roles(lake, args),
        args.retention_days,
    )


def _restart(lake: Lake, args: argparse.Namespace) -> None:
    """Resume the most recent refresh if it did not complete."""
    restart(lake, _load_roles(lake, args))


def _backfill(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild Silver and both marts for every landing date in a range."""
    backfill(lake, args.start, args.end, _load_roles(lake, args), args.retention_days)


def _track(lake: Lake, args: argparse.Namespace) -> None:
    """Merge new, late-arriving and overwritten landings in a date range into the current Silver and history tables."""
    current.merge_landings(current.current_table(lake), _read_bronze_range(lake, args))
    versions.upsert_history(
        versions.history_table(lake), _read_bronze_range(lake, args)
    )


def _archive(lake: Lake, args: argparse.Namespace) -> None:
    """Compact a date range of Bronze data into a verified archive without modifying Bronze."""
    retention.archive_bronze(lake, _read_bronze_range(lake, args), args.name)


def _restore(lake: Lake, args: argparse.Namespace) -> None:
    """Restore archived records to their Bronze partitions, for example before a backfill."""
    lake.bronze.write(
        retention.restore_records(retention.read_archive(lake, args.name))
    )


def _rejects(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Quarantine and list the Bronze lines that cannot be loaded into Silver."""
    return lake.save(
        "quarantine/bronze_lines", rejected_lines(parse_lines(lake.bronze.read_lines()))
    )


def _check(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run data quality checks on one Silver snapshot, by default the latest."""
    return check_silver(lake, lake.silver.read(_resolve_snapshot_dates(lake, args)))


def _stream(lake: Lake, args: argparse.Namespace) -> None:
    """Run a streaming job on data added to Bronze or the --inbox directory since its last checkpoint."""
    schema, job = STREAMS[args.job]
    lake = replace(lake, spark=create_stream_session(lake.spark, args.state_partitions))
    if args.inbox:
        stream = (
            lake.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", args.batch_files)
            .load(args.inbox)
        )
    elif schema == schemas.BRONZE:
        stream = lake.bronze.read_stream(args.batch_files)
    else:
        raise SystemExit(
            f"the {args.job} stream does not read Bronze and needs --inbox"
        )
    needs_roles = args.job in ("role_alerts", "role_demand")
    writers = (
        job(lake, stream, _load_roles(lake, args)) if needs_roles else job(lake, stream)
    )
    run_available_now(writers)


def _report(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run a predefined report against the marts."""
    return REPORTS[args.report](lake, args)


def _sql(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over the Gold tables."""
    register_marts(lake, args.database)
    lake.spark.catalog.setCurrentDatabase(args.database)
    return lake.spark.sql(args.statement)


def _query(tables: Lake, args: argparse.Namespace) -> DataFrame:
    """Run a named query, treating the root as a read-only directory of input tables."""
    return named_queries()[args.query](tables.spark, tables.root)


def _load_roles(lake: Lake, args: argparse.Namespace) -> Lexicon:
    if not args.roles:
        return BUILT_IN_ROLES
    return role_taxonomy(
        lake.spark.read.schema(schemas.ROLE_PATTERNS).csv(
            args.roles, header=True, mode="FAILFAST"
        )
    )


def _resolve_snapshot_dates(lake: Lake, args: argparse.Namespace) -> list[date]:
    return [
        args.snapshot_date or max(lake.silver.dates(), default=datetime.now(UTC).date())
    ]


def _read_bronze_range(lake: Lake, args: argparse.Namespace) -> DataFrame:
    return lake.bronze.read().filter(
        F.col("landing_date").between(str(args.start), str(args.end))
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parse_date = date.fromisoformat
    options = {
        "root": dict(
            help="the root of the lake: a path or any URI that Spark can write to"
        ),
        "report": dict(choices=REPORTS),
        "query": dict(
            choices=named_queries(), metavar="query", help="one of: %(choices)s"
        ),
        "job": dict(choices=STREAMS),
        "statement": dict(help="a SQL statement"),
        "name": dict(help="the archive's folder under archive/"),
        "--registry": dict(
            help="a JSON document like examples/boards.json; by default just the aggregator"
        ),
        "--limit": dict(type=int, help="take only the first entries of the registry"),
        "--max-pages": dict(
            type=int, help="pages to read of the aggregator; by default all"
        ),
        "--timeout": dict(
            type=float, default=TIMEOUT_SECONDS, help="seconds to wait for an answer"
        ),
        "--connections": dict(
            type=int, default=HttpTransport.connections, help="requests at a time"
        ),
        "--saved-pages": dict(
            help="land this Parquet table of feed pages instead of fetching"
        ),
        "--compress": dict(
            action="store_true",
            help="write Bronze as gzip files, which all commands read",
        ),
        "--snapshot-date": dict(type=parse_date, help="YYYY-MM-DD"),
        "--run-time": dict(
            type=_instant,
            default=datetime.now(UTC),
            help="ISO date-time; by default now",
        ),
        "--retention-days": dict(
            type=int, default=RETENTION_DAYS, help="days of Bronze that a snapshot sees"
        ),
        "--start": dict(
            type=parse_date, default=date.min, help="the first landing date"
        ),
        "--end": dict(type=parse_date, default=date.max, help="the last landing date"),
        "--roles": dict(
            help="a CSV file with the header role,pattern to use instead of the built-in roles"
        ),
        "--only-boards": dict(help="a registry; postings of other boards are left out"),
        "--database": dict(
            default="jobs_gold", help="the SQL database of the Gold tables"
        ),
        "--inbox": dict(
            help="a folder in which the stream's input arrives as Parquet files"
        ),
        "--batch-files": dict(type=int, default=1_000, help="files per micro-batch"),
        "--state-partitions": dict(
            type=int, help="fixed at a stream's first run; by default one per core"
        ),
        "--phrase": dict(
            default="data engineer", help="what search_postings looks for in titles"
        ),
        "--output": dict(help="save the whole result to this folder as CSV"),
    }
    fetch_options = "--registry --limit --max-pages --timeout --connections --saved-pages --compress --output"
    commands = {
        _run: f"{fetch_options} --retention-days --roles --database",
        _land: fetch_options,
        _silver: "--snapshot-date --run-time",
        _gold: "--snapshot-date --roles --only-boards",
        _dimensions: "",
        _catalog: "--database",
        _refresh: "--snapshot-date --run-time --retention-days --roles --database",
        _restart: "--roles",
        _backfill: "--start --end --retention-days --roles",
        _track: "--start --end",
        _archive: "name --start --end",
        _restore: "name --compress",
        _rejects: "--output",
        _check: "--snapshot-date --output",
        _stream: "job --inbox --roles --batch-files --state-partitions --compress",
        _report: "report --phrase --output",
        _sql: "statement --database --output",
        _query: "query --output",
    }
    parser = argparse.ArgumentParser(prog="jobstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in commands.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.lstrip("_"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command, compress=False)
        for name in ("root", *option_names.split()):
            subparser.add_argument(name, **options[name])
    return parser
