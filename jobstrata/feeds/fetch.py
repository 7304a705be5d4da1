"""Fetch feeds for the selected boards and handle aggregator pagination."""

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.feeds.formats import AGGREGATOR, FEEDS, NEXT_LINK_PATH, lookup_by_source
from jobstrata.feeds.pages import posting_array, with_parsed_body
from jobstrata.feeds.transport import Transport
from jobstrata.functions.evaluation import pushdown_barrier
from jobstrata.functions.json_values import variant_at_path, is_object, json_string
from jobstrata.sources.scratch import materialize

log = logging.getLogger(__name__)

TIMEOUT_SECONDS = 30.0


def fetch_first_pages(
    boards: DataFrame, transport: Transport, timeout: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Fetch each board's first page. `status` is 'ok', 'failed' or 'unreachable'; only 'ok' has a payload."""
    responses = with_parsed_body(transport.send(_build_first_requests(boards), timeout))
    is_ok = F.col("failure").isNull()
    status = (
        F.when(F.col("fetch_id").isNull(), "unreachable")
        .when(is_ok, "ok")
        .otherwise("failed")
    )
    return responses.select(
        "pos",
        "source",
        "token",
        status.alias("status"),
        "fetch_id",
        F.when(is_ok, F.col("payload")).alias("payload"),
    )


def fetch_pages(
    boards: DataFrame,
    transport: Transport,
    max_pages: int | None = None,
    timeout: float = TIMEOUT_SECONDS,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Fetch each board's feed, following pagination links, and return one row per page.

    Pagination stops early at a previously visited URL or after `max_pages`, if set; both cases are
    logged. A failed request yields a page with an `error`. All pages share the same `fetched_at`,
    so a run that crosses midnight still has a single landing date.
    """
    _validate_max_pages(max_pages)
    fetched_at = F.lit(fetched_at or datetime.now(UTC))
    batches = [transport.send(_build_first_requests(boards), timeout)]
    while True:
        requests = materialize(_build_next_requests(batches[-1]))
        is_visited = F.array_contains("visited", F.xxhash64("url"))
        cycle_count, pending_count = requests.agg(
            F.count_if(is_visited), F.count_if(~is_visited)
        ).first()
        if cycle_count:
            log.warning(
                "%d feeds link back to an earlier page from page %d and end there",
                cycle_count,
                len(batches),
            )
        if not pending_count:
            break
        if len(batches) == max_pages:
            log.warning(
                "%d feeds go on past the cap of %d pages; the rest of them is not fetched",
                pending_count,
                max_pages,
            )
            break
        batches.append(transport.send(requests.filter(~is_visited), timeout))
    return reduce(DataFrame.unionByName, batches).select(
        F.xxhash64(fetched_at, "pos").alias("fetch_id"),
        "page",
        "source",
        "token",
        "company",
        fetched_at.alias("fetched_at"),
        "payload",
        F.coalesce("error", F.when(F.col("fetch_id").isNull(), "no answer")).alias(
            "error"
        ),
    )


def follow_pages(pages: DataFrame, max_pages: int = 2) -> DataFrame:
    """Replay pagination for each saved aggregator fetch, up to `max_pages`, and report why it stops.

    `stop_reason` is 'missing', 'failed', 'not_object', 'last_page' or 'cap'. The first two invalidate the fetch.
    """
    _validate_max_pages(max_pages)
    page_num = F.col("page")
    page_stop_reason = (
        F.when(F.col("failure").isNotNull(), "failed")
        .when(~is_object("body"), "not_object")
        .when(_next_link().isNull(), "last_page")
        .when(page_num == max_pages, "cap")
    )
    entry_count = F.coalesce(F.array_size(posting_array()), F.lit(0))
    step = F.when(
        page_num.between(1, max_pages),
        F.struct(
            page_num, page_stop_reason.alias("stop"), entry_count.alias("entries")
        ),
    )
    fetches = (
        with_parsed_body(pages.filter(F.col("source") == AGGREGATOR))
        .groupBy("fetch_id")
        .agg(F.sort_array(F.collect_set(step)).alias("steps"))
    )

    def update_state(state: Column, page: Column) -> Column:
        was_read = page["stop"].isNull() | page["stop"].isin("last_page", "cap")
        next_state = _pagination_state(
            state["pages_read"] + was_read.cast("int"),
            page["stop"],
            state["entries"] + page["entries"],
        )
        return F.when(
            state["stop"].isNull() & (page["page"] == state["pages_read"] + 1),
            next_state,
        ).otherwise(state)

    initial_state = _pagination_state(
        F.lit(0), F.lit(None).cast("string"), F.lit(0).cast("bigint")
    )
    final_states = fetches.select(
        "fetch_id", F.aggregate("steps", initial_state, update_state).alias("walk")
    )
    stop_reason = F.coalesce("walk.stop", F.lit("missing"))
    return final_states.select(
        "fetch_id",
        "walk.pages_read",
        stop_reason.alias("stop_reason"),
        F.when(stop_reason.isin("missing", "failed"), 0)
        .otherwise(F.col("walk.entries"))
        .alias("entries"),
    )


def _pagination_state(
    pages_read: Column, stop_reason: Column, entry_count: Column
) -> Column:
    return F.struct(
        pages_read.alias("pages_read"),
        stop_reason.alias("stop"),
        entry_count.alias("entries"),
    )


def _validate_max_pages(max_pages: int | None) -> None:
    if max_pages is not None and max_pages < 1:
        raise ValueError("max_pages must be at least 1")


def _next_link() -> Column:
    return F.nullif(json_string(variant_at_path("body", NEXT_LINK_PATH)), F.lit(""))


def _build_first_requests(boards: DataFrame) -> DataFrame:
    url_template = lookup_by_source(
        {source: F.lit(feed.address) for source, feed in FEEDS.items()}
    )
    url = F.replace(url_template, F.lit("{token}"), "encoded_token")
    initial_state = {
        "fetch_id": F.lit(None).cast("bigint"),
        "visited": F.array().cast("array<bigint>"),
    }
    return _build_requests(boards, page=F.lit(1), url=url, **initial_state)


def _build_next_requests(responses: DataFrame) -> DataFrame:
    aggregator_pages = with_parsed_body(responses.filter(F.col("source") == AGGREGATOR))
    next_state = {
        "fetch_id": F.col("fetch_id"),
        "visited": F.array_append("visited", F.xxhash64("url")),
    }
    with_next_link = aggregator_pages.withColumn("link", pushdown_barrier(_next_link()))
    requests = _build_requests(
        with_next_link, page=F.col("page") + 1, url=F.col("link"), **next_state
    )
    return requests.filter(F.col("url").isNotNull())


def _build_requests(boards: DataFrame, **fields: Column) -> DataFrame:
    return boards.select(
        "pos",
        "source",
        "token",
        "company",
        *(value.alias(name) for name, value in fields.items())
    )
