"""Bronze to Silver: one typed, keyed row per posting."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata import schemas
from jobstrata.functions.evaluation import pushdown_barrier
from jobstrata.functions.keys import POSTING_KEY, dedup_hash, has_id, job_id
from jobstrata.functions.times import parse_timestamp, run_timestamp
from jobstrata.layers.bronze import (
    RETENTION_DAYS,
    is_retained,
    retention_window,
    cast_postings,
)
from jobstrata.sources.scratch import materialize

# Tie-breakers for equally recent records, compared in order, ascending. Long text fields come last, so a
# caller that does not need them selects the same record without reading them.
_SHORT_FIELDS = ("board_token", "company", "title", "location", "is_remote")
_LONG_FIELDS = ("apply_url", "description")


def latest_per_job(bronze_df: DataFrame, long_fields: bool = True) -> DataFrame:
    """Return the latest record for each posting, with `job_id`, `dedup_hash` and ingestion statistics.

    Records are ranked by latest `posted_at`, then latest `landing_date`. `first_landed`, `last_landed` and
    `records` cover all of a posting's records. This is a single aggregation with a map-side combine, so hot
    keys do not cause skew, and it works on both streaming and batch DataFrames.
    """
    fields = _SHORT_FIELDS + _LONG_FIELDS if long_fields else _SHORT_FIELDS
    jobs_df = (
        cast_postings(bronze_df.filter(has_id()))
        .groupBy(*POSTING_KEY)
        .agg(
            F.min(_sortable_record(fields)).alias("record"),
            F.min("landing_date").alias("first_landed"),
            F.max("landing_date").alias("last_landed"),
            F.count("*").alias("records"),
        )
    )
    return _flatten_records(jobs_df, fields)


def latest_record_dates(hinted_df: DataFrame) -> DataFrame:
    """Return the `landing_date` of each posting's latest record, for `BronzeStore.read_screened`.

    A posting is re-ingested every day it is listed, and in a large lake those records rarely share a task.
    Finding the date avoids shuffling text fields, and that date's records produce the same Silver row as the full
    set. Each `id_hint` of a posting gets its own date, so an incorrect hint can only retain extra records.
    """
    latest_record_date = F.max(F.struct("posted_at", "landing_date"))[
        "landing_date"
    ].alias("landing_date")
    typed_df = hinted_df.filter(has_id()).withColumn(
        "posted_at", parse_timestamp("posted_at")
    )
    return typed_df.groupBy(*POSTING_KEY, "id_hint").agg(latest_record_date)


def build_silver(
    bronze_df: DataFrame, snapshot_date: date, run_time: datetime
) -> DataFrame:
    """Build a single Silver snapshot from all input records."""
    return _add_snapshot_columns(
        latest_per_job(bronze_df).withColumn("snapshot_date", F.lit(snapshot_date)),
        F.lit(run_time),
    )


def latest_per_day(bronze_df: DataFrame, long_fields: bool = True) -> DataFrame:
    """Return the latest `record` per posting and `landing_date`, as a struct that sorts by deduplication priority."""
    record = _sortable_record(
        _SHORT_FIELDS + _LONG_FIELDS if long_fields else _SHORT_FIELDS
    )
    return (
        cast_postings(bronze_df.filter(has_id()))
        .groupBy(*POSTING_KEY, "landing_date")
        .agg(F.min(record).alias("record"))
    )


def build_silver_history(
    bronze_df: DataFrame, dates: Sequence[date], days: int = RETENTION_DAYS
) -> DataFrame:
    """Build a Silver snapshot for each of `dates`, using only the records in that date's retention window.

    Bronze is read and shuffled once. Landing dates visible to the same snapshots form a period, and each posting
    is reduced to its latest record per period with a map-side combine. Each distinct selected version is then keyed
    and materialized once, along with the snapshots it belongs to. Each snapshot is a separate scan of that result,
    so no task mixes snapshot dates.
    """
    fields, dates = _SHORT_FIELDS + _LONG_FIELDS, sorted(set(dates))
    retained_df = retention_window(
        bronze_df, dates[-1], days + (dates[-1] - dates[0]).days
    )
    entry = F.struct(_sortable_record(fields).alias("record"), "landing_date").alias(
        "entry"
    )
    window_ends = {(day - dates[0]).days for day in dates}
    bounds = sorted(window_ends | {end - max(days, 1) for end in window_ends})
    periods = (
        F.date_diff("landing_date", F.lit(dates[0])).between(low + 1, high)
        for low, high in pairwise(bounds)
    )
    latest_per_period = F.array(
        *(F.min(F.when(in_period, F.col("entry"))) for in_period in periods)
    )

    def select_version(snapshot: Column) -> Column:
        indices = F.transform(
            "landed", lambda day, index: F.when(is_retained(day, snapshot, days), index)
        )
        return F.struct(
            snapshot.alias("snapshot"),
            F.get("first_alike", F.array_min(indices)).alias("winner"),
        )

    def extract_content(period_entry: Column) -> Column:
        return F.struct(
            *(
                period_entry["record"][field].alias(field)
                for field in (*fields, "posted_at")
            )
        )

    def attach_snapshots(record: Column, index: Column) -> Column:
        selections = F.filter(
            "picks", lambda selection: selection["winner"] == index + 1
        )
        return F.struct(
            record.alias("record"), selections["snapshot"].alias("snapshots")
        )

    versions_df = (
        cast_postings(retained_df.filter(has_id()))
        .select(*POSTING_KEY, "landing_date", entry)
        .groupBy(*POSTING_KEY)
        .agg(F.sort_array(F.array_compact(latest_per_period)).alias("best_first"))
        .withColumns(
            {
                "landed": F.col("best_first.landing_date"),
                "contents": F.transform("best_first", extract_content),
            }
        )
        .withColumn(
            "first_alike",
            pushdown_barrier(
                F.transform(
                    "contents", lambda record: F.array_position("contents", record)
                )
            ),
        )
        .withColumn("picks", F.transform(F.lit(dates), select_version))
        .select(*POSTING_KEY, F.inline_outer(F.transform("contents", attach_snapshots)))
        .filter(F.size("snapshots") > 0)
    )
    materialized_df = materialize(_flatten_records(versions_df, fields))
    snapshots_df = reduce(
        DataFrame.union,
        (materialized_df.withColumn("snapshot_date", F.lit(day)) for day in dates),
    )
    return _add_snapshot_columns(
        snapshots_df.filter(F.array_contains("snapshots", F.col("snapshot_date"))),
        run_timestamp("snapshot_date"),
    )


def _sortable_record(fields: Sequence[str]) -> Column:
    """Pack a record into a struct that sorts by deduplication priority, with nulls last for every sort key."""
    sort_keys = {
        "age": -F.unix_micros("posted_at"),
        "landing_age": -F.unix_date("landing_date"),
    }
    sort_keys |= {field: F.col(field) for field in fields}
    sort_cols = [
        col
        for name, key in sort_keys.items()
        for col in (key.isNull().alias(f"no_{name}"), key.alias(name))
    ]
    return F.struct(*sort_cols, "posted_at")


def _flatten_records(records_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    flat_df = records_df.select(
        "*", *(f"record.{field}" for field in (*fields, "posted_at"))
    ).drop("record")
    return flat_df.withColumns({"job_id": job_id(), "dedup_hash": dedup_hash()})


def _add_snapshot_columns(jobs_df: DataFrame, run_time: Column) -> DataFrame:
    snapshot_df = jobs_df.withColumns(
        {"first_seen_at": run_time, "last_seen_at": run_time, "is_active": F.lit(True)}
    )
    return snapshot_df.select(*schemas.column_names(schemas.SILVER))
