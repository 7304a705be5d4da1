"""Parse feed pages, classify failures and extract postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.feeds.formats import FEEDS, lookup_by_source, feed_field
from jobstrata.functions.evaluation import pushdown_barrier
from jobstrata.functions.json_values import elements, json_id, parse_json
from jobstrata.functions.text import null_to_empty
from jobstrata.functions.times import utc_date
from jobstrata.operators.joins import lookup_join, salted_join


def with_parsed_body(pages: DataFrame) -> DataFrame:
    """Add the parsed payload as `body` and the failure reason, if any, as `failure`.

    Valid JSON with an unexpected schema is treated as a board with no postings, not as a failure.
    """
    failure_reason = (
        F.when(F.col("error").isNotNull(), "request_error")
        .when(null_to_empty("payload") == "", "no_body")
        .when(F.col("body").isNull(), "invalid_json")
    )
    parsed = pages.withColumn(
        "body", parse_json(F.when(F.col("error").isNull(), F.col("payload")))
    )
    return parsed.withColumn("failure", failure_reason)


def posting_array() -> Column:
    """Extract the postings array from a page's `body`; null if the array is missing or the source is unknown."""
    return lookup_by_source(
        {source: elements("body", feed.postings) for source, feed in FEEDS.items()}
    )


def explode_postings(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per `posting`, with its `position` and nullable `source_job_id`."""
    page_columns = [
        column for column in pages.columns if column not in ("payload", "error")
    ]
    postings = with_parsed_body(pages).select(
        *page_columns, F.posexplode(posting_array()).alias("position", "posting")
    )
    postings = postings.withColumn("source_job_id", feed_field("posting", "id"))
    return postings.withColumn(
        "source_job_id", pushdown_barrier(json_id("source_job_id"))
    )


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Summarize each page with its `failure`, if any, and its count of `postings` with an id, dropping the payload.

    All landing reports can be derived from this small DataFrame, so payloads only need to be parsed once.
    """
    postings_with_id = F.filter(
        posting_array(), lambda posting: json_id(feed_field(posting, "id")).isNotNull()
    )
    return with_parsed_body(pages).select(
        "fetch_id",
        "page",
        "source",
        "token",
        "fetched_at",
        utc_date("fetched_at").alias("landing_date"),
        "error",
        "failure",
        F.coalesce(F.array_size(postings_with_id), F.lit(0)).alias("postings"),
    )


def flag_failed_fetches(outcomes: DataFrame, failed: DataFrame) -> DataFrame:
    """Add `is_voided`, true if any page of the same fetch is in `failed`, to prevent partial loads of a board."""
    failed_fetch_ids = failed.select(
        "fetch_id", F.lit(True).alias("is_voided")
    ).distinct()
    flagged = lookup_join(
        outcomes, failed_fetch_ids, ["fetch_id"], spread_by=["page"], how="left"
    )
    return flagged.withColumn("is_voided", F.col("is_voided").isNotNull())


def successful_outcomes(outcomes: DataFrame) -> DataFrame:
    """Filter page outcomes to fetches with no failed pages."""
    return flag_failed_fetches(
        outcomes, outcomes.filter(F.col("failure").isNotNull())
    ).filter(~F.col("is_voided"))


def failed_fetches(outcomes: DataFrame) -> DataFrame:
    """Return one row per failed fetch, with the details of its first failed page.

    `pages_lost` counts the successful pages dropped with it. `recovered` is true if a later fetch of the
    same board fully succeeded on the same day.
    """
    is_failed = F.col("failure").isNotNull()
    details = F.struct(
        "page", "source", "token", "error", "failure", "fetched_at", "landing_date"
    )
    failures = (
        outcomes.groupBy("fetch_id")
        .agg(
            F.min(F.when(is_failed, details)).alias("first"),
            F.count_if(~is_failed).alias("pages_lost"),
        )
        .filter(F.col("first").isNotNull())
        .select("fetch_id", "first.*", "pages_lost")
    )
    join_keys = ["source", "token", "landing_date"]
    last_success = (
        successful_outcomes(outcomes)
        .groupBy(*join_keys)
        .agg(F.max("fetched_at").alias("succeeded_at"))
    )
    return salted_join(
        failures, last_success, join_keys, spread_by=["fetch_id"], how="left"
    ).select(
        "fetch_id",
        "page",
        "source",
        "token",
        "error",
        F.col("failure").alias("reason"),
        "pages_lost",
        F.coalesce(F.col("succeeded_at") > F.col("fetched_at"), F.lit(False)).alias(
            "recovered"
        ),
    )


def landing_report(outcomes: DataFrame) -> DataFrame:
    """Sum postings in `successful_outcomes` per landing date by 'board', 'source' and 'total'. Empty boards show 0."""
    per_board = outcomes.groupBy("landing_date", "source", "token").agg(
        F.sum("postings").alias("postings")
    )
    grouping_sets = [
        ["landing_date", "source", "token"],
        ["landing_date", "source"],
        ["landing_date"],
    ]
    totals = per_board.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("postings").alias("postings"),
        F.count("*").alias("boards"),
        F.size(F.collect_set("source")).cast("bigint").alias("sources"),
    )
    level = (
        F.when(F.col("source").isNull(), "total")
        .when(F.col("token").isNull(), "source")
        .otherwise("board")
    )
    return totals.select(
        "landing_date",
        level.alias("level"),
        F.coalesce("source", F.lit("ALL")).alias("source"),
        F.coalesce("token", F.lit("ALL")).alias("token"),
        "postings",
        "boards",
        "sources",
    )
