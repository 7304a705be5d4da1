"""Backfill historical snapshots to match what the daily refresh would have produced."""

import logging
from datetime import date
from itertools import groupby

from jobstrata.layers.bronze import RETENTION_DAYS
from jobstrata.layers.roles import BUILT_IN_ROLES
from jobstrata.layers.silver import build_silver_history
from jobstrata.operators.lexicon import Lexicon
from jobstrata.plans.publish import publish_gold
from jobstrata.sources.lake import Lake

log = logging.getLogger(__name__)


def backfill(
    lake: Lake,
    start: date = date.min,
    end: date = date.max,
    roles: Lexicon = BUILT_IN_ROLES,
    retention_days: int = RETENTION_DAYS,
    days_per_pass: int = 60,
) -> list[date]:
    """Write Silver and both marts for every landing date from `start` to `end`, and return those dates.

    Bronze is read once per batch of up to `days_per_pass` consecutive days. Each snapshot is fully
    overwritten, so the backfill is idempotent and safe to rerun or restart.
    """
    dates = [day for day in lake.bronze.landing_dates() if start <= day <= end]
    for _, group in groupby(
        dates, key=lambda day: (day - dates[0]).days // days_per_pass
    ):
        batch_dates = list(group)
        lake.silver.write(
            build_silver_history(lake.bronze.read(), batch_dates, retention_days),
            batch_dates,
        )
        log.info(
            "Silver %s to %s: %d snapshots",
            batch_dates[0],
            batch_dates[-1],
            len(batch_dates),
        )
        publish_gold(lake, batch_dates, roles)
    return dates
