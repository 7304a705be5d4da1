"""Normalize postings from all feeds to the common Bronze schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.feeds.formats import AGGREGATOR, board_token, feed_field
from jobstrata.feeds.pages import explode_postings
from jobstrata.functions.json_values import json_integer, json_string, json_true
from jobstrata.functions.keys import has_id
from jobstrata.functions.text import (
    first_non_empty,
    html_to_text,
    looks_remote,
    null_to_empty,
)
from jobstrata.functions.times import (
    epoch_to_text,
    normalize_iso,
    parse_timestamp,
    utc_date,
)

# Columns that trace a record back to its position in the saved pages.
LINEAGE_COLUMNS = ("fetch_id", "page", "position")

# The parser for each common field used to build a Bronze record.
_FIELD_PARSERS = {
    **dict.fromkeys(
        ("company", "title", "location", "plain_text", "html", "url", "other_url"),
        json_string,
    ),
    **dict.fromkeys(
        ("work_mode", "remote_hint", "other_remote_hint", "updated", "published"),
        json_string,
    ),
    "epoch_millis": json_integer,
    "epoch_seconds": json_integer,
    "remote_flag": json_true,
}


def normalize_postings(pages: DataFrame) -> DataFrame:
    """Return one Bronze record per posting with an id, including lineage columns and `landing_date`.

    Duplicates are kept. All sources are processed in a single scan with no shuffle, and columns that are
    unused downstream are pruned.
    """
    postings = (
        explode_postings(pages.withColumnRenamed("company", "registry_name"))
        .filter(has_id())
        .withColumns({field: feed_field("posting", field) for field in _FIELD_PARSERS})
        .withColumns({field: parser(field) for field, parser in _FIELD_PARSERS.items()})
        .withColumns({"board_token": board_token("token"), "posted": _raw_posted_at()})
    )

    # The aggregator's registry entry names the aggregator, not the hiring company.
    fallback_company = F.when(F.col("source") != AGGREGATOR, F.col("registry_name"))
    is_remote = (
        F.col("remote_flag")
        | F.lower("work_mode").eqNullSafe("remote")
        | looks_remote("remote_hint", "other_remote_hint")
    )
    fallback_html = F.when(null_to_empty("plain_text") == "", F.col("html"))
    return postings.select(
        *LINEAGE_COLUMNS,
        "source",
        "board_token",
        "source_job_id",
        first_non_empty("company", fallback_company, "board_token").alias("company"),
        null_to_empty("title").alias("title"),
        "location",
        is_remote.alias("remote"),
        first_non_empty("plain_text", html_to_text(fallback_html)).alias("description"),
        first_non_empty("url", "other_url").alias("apply_url"),
        normalize_iso("posted").alias("posted_at"),
        F.to_json("posting").alias("raw_json"),
        utc_date("fetched_at").alias("landing_date"),
    )


def posted_times(pages: DataFrame) -> DataFrame:
    """Return each posting's date as a normalized ISO string and a timestamp, both null if the value is invalid."""
    return normalize_postings(pages).select(
        *LINEAGE_COLUMNS,
        "source",
        F.col("posted_at").alias("posted_text"),
        parse_timestamp("posted_at").alias("posted_at"),
    )


def _raw_posted_at() -> Column:
    """Coalesce the date fields before validation, so a malformed `updated` does not fall back to `published`."""
    return F.coalesce(
        F.nullif("updated", F.lit("")),
        "published",
        epoch_to_text(F.col("epoch_millis"), ticks_per_second=1_000),
        epoch_to_text(F.col("epoch_seconds"), ticks_per_second=1),
    )
