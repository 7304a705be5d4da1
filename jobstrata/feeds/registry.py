"""Load and filter the manually maintained registry of job boards."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata import schemas
from jobstrata.feeds.formats import AGGREGATOR, FEEDS, board_token
from jobstrata.functions.text import null_to_empty, percent_encode, strip_space
from jobstrata.operators.joins import lookup_join
from jobstrata.sources import files
from jobstrata.sources.tables import load_table

log = logging.getLogger(__name__)

MAX_LOGGED_SOURCES = 1_000
_REGISTRY_SCHEMA = (
    "boards array<struct<source: string, token: string, company: string>>"
)


def read_boards(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON registry of the form `{"boards": [...]}`, with each entry's array index as `pos`."""
    document = spark.read.schema(_REGISTRY_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST"
    )
    entries = document.select(F.posexplode("boards").alias("pos", "entry"))
    return entries.select(F.col("pos").cast("bigint"), "entry.*")


def default_boards(spark: SparkSession) -> DataFrame:
    """Return the registry for a first run: only the aggregator, which needs no token and covers many companies."""
    return spark.createDataFrame([(0, AGGREGATOR, None, None)], schemas.BOARDS)


def load_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry from `boards.json` in `data_dir` if it exists, otherwise from the `boards` table."""
    json_path = f"{data_dir}/boards.json"
    return (
        read_boards(spark, json_path)
        if files.exists(spark, json_path)
        else load_table(spark, data_dir, "boards")
    )


def select_boards(boards: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the entries to fetch, with a normalized `source` and a URL-encoded token.

    `limit` takes the first entries before any filtering; 0 means no limit. Unknown sources are skipped.
    The aggregator is a single feed, so only its first entry is kept.
    """
    entries = _normalize_entries(boards, limit)
    is_aggregator = F.col("source") == AGGREGATOR
    aggregator_pos = entries.filter(is_aggregator).agg(F.min("pos")).scalar()
    selected = entries.filter(
        F.col("source").isin(*FEEDS)
        & (~is_aggregator | (F.col("pos") == aggregator_pos))
    )
    return selected.withColumn("encoded_token", percent_encode("token"))


def skipped_boards(boards: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the entries that `select_boards` skips because their source is unknown."""
    return _normalize_entries(boards, limit).filter(~F.col("source").isin(*FEEDS))


def log_unknown_sources(boards: DataFrame, limit: int | None = None) -> None:
    """Warn about each unknown source to surface typos. Past `MAX_LOGGED_SOURCES`, log a single summary warning."""
    unknown = (
        skipped_boards(boards, limit)
        .groupBy("source")
        .agg(F.count("*"), F.min("pos").alias("first"))
    )
    source_counts = unknown.orderBy("first").take(MAX_LOGGED_SOURCES + 1)
    for source, count, first_pos in source_counts[:MAX_LOGGED_SOURCES]:
        log.warning(
            "skipping unknown source %r: %d entries, the first at position %d",
            source,
            count,
            first_pos,
        )
    if source_counts[MAX_LOGGED_SOURCES:]:
        log.warning(
            "skipping %d unknown sources in all; skipped_boards lists every entry",
            unknown.count(),
        )


def flag_selected_boards(
    df: DataFrame, selected: DataFrame, token_col: str, row_id: Sequence[str]
) -> DataFrame:
    """Add `is_chosen`: whether `source` and `token_col` match a selected board. The aggregator matches any token.

    If the registry is too large to broadcast, `row_id` spreads a large board's rows across tasks to avoid skew.
    """
    boards = selected.select(
        "source", board_token("token").alias("_board"), F.lit(True).alias("is_chosen")
    ).distinct()
    joined = lookup_join(
        df.withColumn("_board", board_token(token_col)),
        boards,
        ["source", "_board"],
        row_id,
        "left",
    )
    return joined.select(*df.columns, F.col("is_chosen").isNotNull().alias("is_chosen"))


def filter_selected_boards(
    df: DataFrame, selected: DataFrame, token_col: str, row_id: Sequence[str]
) -> DataFrame:
    """Keep the rows that match a selected board, as determined by `flag_selected_boards`."""
    return (
        flag_selected_boards(df, selected, token_col, row_id)
        .filter("is_chosen")
        .drop("is_chosen")
    )


def _normalize_entries(boards: DataFrame, limit: int | None) -> DataFrame:
    if limit:
        boards = boards.orderBy("pos").limit(limit)
    source = F.lower(strip_space(null_to_empty("source")))
    return boards.select(
        "pos", source.alias("source"), null_to_empty("token").alias("token"), "company"
    )
