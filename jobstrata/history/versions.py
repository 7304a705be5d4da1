"""Slowly changing dimension (SCD Type 2) history of each posting's title, location and remote flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.keys import POSTING_KEY, has_id
from jobstrata.history.timelines import merge_daily_states
from jobstrata.layers.bronze import cast_postings
from jobstrata.operators.ranking import first_per_key
from jobstrata.sources.keyed_table import KeyedTable
from jobstrata.sources.lake import Lake

TRACKED_COLUMNS = ("title", "location", "is_remote")

_STATE_SCHEMA = "title: string, location: string, is_remote: boolean"
_SCHEMA = f"""
    source string, source_job_id string,
    versions array<struct<version: int, {_STATE_SCHEMA}, valid_from: date, valid_to: date, days_landed: bigint>>,
    days array<struct<landing_date: date, state: struct<{_STATE_SCHEMA}>>>"""


def history_table(lake: Lake) -> KeyedTable:
    """Return the history table. A posting's versions share a row, so late data can split or merge them in one upsert."""
    return KeyedTable(
        lake.spark, lake.path("silver/posting_versions"), _SCHEMA, POSTING_KEY
    )


def read_versions(history: KeyedTable) -> DataFrame:
    """Return one row per version. `valid_to` is the next version's `valid_from`, or null for the current version."""
    return history.read().select(*POSTING_KEY, F.inline("versions"))


def upsert_history(history: KeyedTable, bronze: DataFrame) -> None:
    """Merge complete Bronze partitions (new, late-arriving or reloaded), upserting only the postings that change.

    The merge is idempotent, and merging partitions in any order is equivalent to merging them all at once.
    """
    postings = cast_postings(bronze.filter(has_id()))
    daily = first_per_key(
        postings,
        [*POSTING_KEY, "landing_date"],
        [F.asc_nulls_last(field) for field in TRACKED_COLUMNS],
    )
    merged = merge_daily_states(
        history.read(),
        daily.withColumn("state", F.struct(*TRACKED_COLUMNS)),
        bronze,
        POSTING_KEY,
    )
    history.upsert(_with_versions(merged.filter("changed")))


def _with_versions(postings: DataFrame) -> DataFrame:
    """Add `versions`, starting a new version on a posting's first landing date and whenever its state changes."""

    def get_index_if_changed(day: Column, index: Column) -> Column:
        return F.when(
            ~day["state"].eqNullSafe(F.get("days", index - 1)["state"]), index
        )

    def build_version(start: Column, index: Column) -> Column:
        first_day = F.get("days", start)
        end = F.coalesce(F.get("starts", index + 1), F.size("days"))
        return F.struct(
            (index + 1).alias("version"),
            *(first_day["state"][field].alias(field) for field in TRACKED_COLUMNS),
            first_day["landing_date"].alias("valid_from"),
            F.get("days", end)["landing_date"].alias("valid_to"),
            (end - start).cast("bigint").alias("days_landed"),
        )

    with_starts = postings.withColumn(
        "starts", F.array_compact(F.transform("days", get_index_if_changed))
    )
    return with_starts.withColumn("versions", F.transform("starts", build_version))
