"""Daily refresh of Silver, both marts and the catalog, with a journal for resuming interrupted runs."""

import json
import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime

from jobstrata.layers.bronze import RETENTION_DAYS
from jobstrata.layers.roles import BUILT_IN_ROLES
from jobstrata.operators.lexicon import Lexicon
from jobstrata.plans.publish import publish_demand, publish_fact, publish_silver
from jobstrata.sources import files
from jobstrata.sources.catalog import register_marts
from jobstrata.sources.lake import Lake

log = logging.getLogger(__name__)

_JOURNAL_PATH = "runs/refresh"


@dataclass(frozen=True)
class RefreshRun:
    """Journaled state of a refresh. `completed` maps each finished stage to its count of rows or new snapshots."""

    run_date: date
    run_time: datetime
    database: str
    retention_days: int | None
    roles_fingerprint: str
    status: str = "running"
    completed: dict[str, int] = field(default_factory=dict)
    failed_stage: str | None = None


class RefreshFailed(RuntimeError):
    """Raised when a refresh stage fails. Downstream stages are not run."""

    def __init__(self, run: RefreshRun):
        super().__init__(
            f"the refresh of {run.run_date} failed in stage '{run.failed_stage}'"
        )
        self.run = run


def refresh(
    lake: Lake,
    database: str,
    run_date: date | None = None,
    run_time: datetime | None = None,
    roles: Lexicon = BUILT_IN_ROLES,
    retention_days: int | None = RETENTION_DAYS,
    before_stage: Callable[[str], None] | None = None,
) -> RefreshRun:
    """Run the stages 'silver', 'fact', 'demand' and 'catalog' in order, stopping at the first failure.

    The run date and time default to now and are resolved once, so a run that crosses midnight still builds one
    snapshot. The `before_stage` hook is called with each stage's name and can raise to abort the run, for
    example to block publishing Gold after a failed quality check.
    """
    run_time = (run_time or datetime.now(UTC)).astimezone(UTC)
    run = RefreshRun(
        run_date or run_time.date(),
        run_time,
        database,
        retention_days,
        roles.fingerprint(),
    )
    return _execute_stages(lake, run, roles, before_stage)


def restart(lake: Lake, roles: Lexicon = BUILT_IN_ROLES) -> RefreshRun:
    """Resume the most recent refresh with its original date and time, skipping completed stages.

    `roles` must match the original run, or the restart would publish different demand counts.
    """
    run = read_last_run(lake)
    if run is None:
        raise LookupError(f"no refresh has been started in {lake.root}")
    if run.status == "succeeded":
        return run
    if roles.fingerprint() != run.roles_fingerprint:
        raise ValueError(f"the refresh of {run.run_date} was started with other roles")
    return _execute_stages(lake, run, roles, None)


def read_last_run(lake: Lake) -> RefreshRun | None:
    """Return the latest run state in the journal, skipping entries truncated by a crash."""
    for name in reversed(files.list_folder(lake.spark, lake.path(_JOURNAL_PATH))):
        with suppress(json.JSONDecodeError):
            entry = json.loads(
                files.read_text(lake.spark, lake.path(f"{_JOURNAL_PATH}/{name}"))
            )
            entry["run_date"] = date.fromisoformat(entry["run_date"])
            entry["run_time"] = datetime.fromisoformat(entry["run_time"])
            return RefreshRun(**entry)
    return None


def _execute_stages(
    lake: Lake,
    run: RefreshRun,
    roles: Lexicon,
    before_stage: Callable[[str], None] | None,
) -> RefreshRun:
    stages = {
        "silver": lambda: publish_silver(
            lake, run.run_date, run.run_time, run.retention_days
        ),
        "fact": lambda: publish_fact(lake, [run.run_date]),
        "demand": lambda: publish_demand(lake, [run.run_date], roles),
        "catalog": lambda: len(register_marts(lake, run.database).new_snapshots),
    }
    run = replace(run, status="running", failed_stage=None)
    for name, run_stage in stages.items():
        if name in run.completed:
            continue
        _append_to_journal(lake, run)
        try:
            if before_stage:
                before_stage(name)
            run = replace(run, completed=run.completed | {name: run_stage()})
        except Exception as exc:
            failure = RefreshFailed(
                _append_to_journal(
                    lake, replace(run, status="failed", failed_stage=name)
                )
            )
            log.error("%s: %s", failure, exc)
            raise failure from exc
    return _append_to_journal(lake, replace(run, status="succeeded"))


def _append_to_journal(lake: Lake, run: RefreshRun) -> RefreshRun:
    entries = files.list_folder(lake.spark, lake.path(_JOURNAL_PATH))
    seq_no = int(entries[-1].removesuffix(".json")) + 1 if entries else 1
    files.create_text(
        lake.spark,
        lake.path(f"{_JOURNAL_PATH}/{seq_no:08d}.json"),
        json.dumps(asdict(run), default=str),
    )
    return run
