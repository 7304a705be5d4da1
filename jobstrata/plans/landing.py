"""Landing job that ingests feed pages into Bronze."""

import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.feeds.normalize import normalize_postings
from jobstrata.feeds.pages import landing_report, flag_failed_fetches, page_outcomes
from jobstrata.feeds.registry import (
    flag_selected_boards,
    log_unknown_sources,
    select_boards,
)
from jobstrata.operators.joins import sparse_join
from jobstrata.sources.lake import Lake
from jobstrata.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_LOGGED_FAILURES = 100


class NothingToLand(RuntimeError):
    """Raised when no board returns any postings, which suggests an outage rather than an empty job market."""

    def __init__(self, failed_pages: DataFrame):
        super().__init__("no board gave any posting; nothing was written")
        self.failed_pages = failed_pages


@dataclass(frozen=True)
class LandingReports:
    """Reports for one landing run, stored in the lake under `reports/landings`."""

    counts: DataFrame
    failed_pages: DataFrame


def validate_pages(
    boards: DataFrame, pages: DataFrame, limit: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the valid pages, and the `page_outcomes` of all pages of the selected boards with an `is_voided` flag.

    Only the narrow outcome rows are joined to the registry and the failures. Payloads are anti-joined once to
    the rejected pages, and only potential matches are shuffled, regardless of how many pages are rejected.
    """
    page_key = ["fetch_id", "page"]
    outcomes = materialize(
        flag_selected_boards(
            page_outcomes(pages), select_boards(boards, limit), "token", row_id=page_key
        )
    )
    flagged = flag_failed_fetches(
        outcomes,
        failed=outcomes.filter(F.col("is_chosen") & F.col("failure").isNotNull()),
    )
    rejected = flagged.filter(F.col("is_voided") | ~F.col("is_chosen")).select(
        *page_key
    )
    return sparse_join(
        pages, rejected, page_key, page_key, "left_anti"
    ), flagged.filter("is_chosen").drop("is_chosen")


def land_bronze(
    lake: Lake, boards: DataFrame, pages: DataFrame, limit: int | None = None
) -> LandingReports:
    """Ingest the pages of registered boards into Bronze, partitioned by source and landing date.

    If any page of a fetch fails, the entire fetch is dropped and reported; other fetches are unaffected.
    Each partition that receives records is overwritten, so reruns are idempotent. If there are no postings,
    Bronze is left unchanged and `NothingToLand` is raised.
    """
    log_unknown_sources(boards, limit)
    valid_pages, outcomes = validate_pages(boards, pages, limit)
    failed = outcomes.filter(F.col("failure").isNotNull()).drop("postings", "is_voided")
    _log_failures(failed)
    valid_outcomes = outcomes.filter(~F.col("is_voided"))
    if valid_outcomes.filter("postings > 0").isEmpty():
        raise NothingToLand(failed)

    lake.bronze.write(normalize_postings(valid_pages))

    report_dir = (
        f"reports/landings/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    counts = lake.save(f"{report_dir}/counts", landing_report(valid_outcomes))
    if log.isEnabledFor(logging.INFO):
        for row in sorted(counts.filter(F.col("level") != "board").collect()):
            log.info(
                "%s %s: %d postings from %d boards",
                row.landing_date,
                row.source,
                row.postings,
                row.boards,
            )
        log.info(
            "the counts per board and each failed page are in %s", lake.path(report_dir)
        )
    return LandingReports(counts, lake.save(f"{report_dir}/failed_pages", failed))


def _log_failures(failed: DataFrame) -> None:
    failures = failed.orderBy("source", "token", "fetch_id", "page").take(
        MAX_LOGGED_FAILURES + 1
    )
    messages = [
        f"{page.source}/{page.token} ({page.error or page.failure})"
        for page in failures[:MAX_LOGGED_FAILURES]
    ]
    if messages:
        suffix = (
            ", and more that the table of failed pages lists"
            if failures[MAX_LOGGED_FAILURES:]
            else ""
        )
        log.warning("dropping the failed fetches of %s%s", ", ".join(messages), suffix)
