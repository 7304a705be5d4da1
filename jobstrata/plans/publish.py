"""Jobs that write Silver and Gold. Each reads the previous job's output and is safe to rerun."""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame

from jobstrata.feeds.registry import filter_selected_boards, select_boards
from jobstrata.layers.bronze import retention_window
from jobstrata.layers.dimensions import company_dimension, date_dimension
from jobstrata.layers.gold import build_demand, build_fact
from jobstrata.layers.roles import BUILT_IN_ROLES
from jobstrata.layers.silver import build_silver, latest_record_dates
from jobstrata.operators.lexicon import Lexicon
from jobstrata.operators.ranking import latest
from jobstrata.sources.lake import Lake

log = logging.getLogger(__name__)


def publish_silver(
    lake: Lake,
    snapshot_date: date,
    run_time: datetime,
    retention_days: int | None = None,
) -> int:
    """Write one Silver snapshot and return its row count. If `retention_days` is None, all of Bronze is used."""

    def apply_retention(df: DataFrame) -> DataFrame:
        return (
            df
            if retention_days is None
            else retention_window(df, snapshot_date, retention_days)
        )

    bronze = apply_retention(
        lake.bronze.read_screened(lambda df: latest_record_dates(apply_retention(df)))
    )
    lake.silver.write(build_silver(bronze, snapshot_date, run_time), [snapshot_date])
    row_count = lake.silver.read([snapshot_date]).count()
    log.info("Silver %s: %d rows", snapshot_date, row_count)
    return row_count


def publish_fact(
    lake: Lake, dates: Collection[date], boards: DataFrame | None = None
) -> int:
    """Write the fact table for the given Silver snapshots and return the number of rows written.

    If a `boards` registry is given, postings from other boards are filtered out before content deduplication,
    so a job whose canonical posting came from a removed board falls back to its next duplicate.
    """
    silver = lake.silver.read(dates)
    if boards is not None:
        silver = filter_selected_boards(
            silver, select_boards(boards), "board_token", row_id=["job_id"]
        )
    lake.fact.write(build_fact(silver, screened=True), dates)
    row_count = lake.fact.read(dates).count()
    log.info("fact: %d rows in %d snapshots", row_count, len(dates))
    return row_count


def publish_demand(
    lake: Lake, dates: Collection[date], roles: Lexicon = BUILT_IN_ROLES
) -> int:
    """Write demand per role for the given fact snapshots and return the number of rows written."""
    lake.demand.write(build_demand(lake.fact.read(dates), roles), dates)
    demand = lake.demand.read(dates)
    if log.isEnabledFor(logging.INFO):
        for role, job_count, snapshot_date in demand.toLocalIterator():
            log.info("demand %s, %s: %d", snapshot_date, role, job_count)
    return demand.count()


def publish_gold(
    lake: Lake,
    dates: Collection[date],
    roles: Lexicon = BUILT_IN_ROLES,
    boards: DataFrame | None = None,
) -> None:
    """Write both marts for the given snapshots, leaving other snapshots unchanged."""
    publish_fact(lake, dates, boards)
    publish_demand(lake, dates, roles)


def publish_dimensions(lake: Lake) -> None:
    """Overwrite the company and date dimensions so they cover the keys of all fact snapshots."""
    fact = lake.fact.read()
    lake.save(
        "gold/dim_company", company_dimension(fact, now=latest(fact, "snapshot_date"))
    )
    lake.save("gold/dim_date", date_dimension(fact))
