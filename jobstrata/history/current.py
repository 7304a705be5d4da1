"""An incrementally updated Silver table with each posting's current state and actual first and last seen times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.keys import POSTING_KEY, dedup_hash, job_id
from jobstrata.functions.times import run_timestamp
from jobstrata.history.timelines import merge_daily_states
from jobstrata.layers.silver import latest_per_day
from jobstrata.operators.ranking import latest, latest_snapshot
from jobstrata.sources.keyed_table import KeyedTable
from jobstrata.sources.lake import Lake

_STATE_FIELDS = ("company", "title", "location", "is_remote", "posted_at")
_SEED_FIELDS = (
    *_STATE_FIELDS,
    "dedup_hash",
    "first_seen_at",
    "last_seen_at",
    "snapshot_date",
)

_STATE_SCHEMA = "company string, title string, location string, is_remote boolean, posted_at timestamp"
_TRACKING_SCHEMA = "dedup_hash string, first_seen_at timestamp, last_seen_at timestamp"
_DAILY_STATES_TYPE = f"array<struct<landing_date date, state struct<{_STATE_SCHEMA}>>>"
_SCHEMA = f"""
    job_id string, action string, source string, source_job_id string, {_STATE_SCHEMA}, {_TRACKING_SCHEMA}, is_active boolean,
    seed struct<{_STATE_SCHEMA}, {_TRACKING_SCHEMA}, snapshot_date date>, days {_DAILY_STATES_TYPE}"""


def current_table(lake: Lake) -> KeyedTable:
    """Return the current-state table: one row per posting, with its snapshot `seed`, if any, and subsequent `days`."""
    return KeyedTable(
        lake.spark, lake.path("silver/current_postings"), _SCHEMA, ("job_id",)
    )


def read_postings(table: KeyedTable) -> DataFrame:
    """Read every posting ever seen, except those found only in partitions that were later reloaded without them."""
    return table.read().filter(F.col("action").isNotNull()).drop("seed", "days")


def seed_from_snapshot(table: KeyedTable, silver: DataFrame) -> None:
    """Initialize a new table from the latest Silver snapshot, which supersedes all landings up to its date."""
    initial_columns = {
        "action": F.lit("absent"),
        "seed": F.struct(*_SEED_FIELDS),
        "days": F.array().cast(_DAILY_STATES_TYPE),
    }
    table.upsert(latest_snapshot(silver).withColumns(initial_columns), commit=0)


def merge_landings(table: KeyedTable, bronze: DataFrame) -> None:
    """Merge complete Bronze partitions (new, late-arriving or reloaded), upserting only the postings that change.

    Each posting is 'inserted', 'updated' or 'absent' relative to the seed, and is active only if it is in the latest
    landing. The merge is idempotent, and merging partitions in any order is equivalent to merging them all at once.
    """
    existing = table.read()
    seed_date = existing.agg(F.max("seed.snapshot_date")).first()[0]
    if seed_date is not None:
        bronze = bronze.filter(F.col("landing_date") > seed_date)
    state = F.struct(*(F.col("record")[field].alias(field) for field in _STATE_FIELDS))
    daily_states = latest_per_day(bronze, long_fields=False).withColumns(
        {"job_id": job_id(), "state": state}
    )
    merged = merge_daily_states(
        existing, daily_states, bronze, ["job_id", *POSTING_KEY]
    )
    merged = merged.withColumn("last_landed", F.array_max("days.landing_date"))

    in_latest = F.coalesce(
        F.col("last_landed") == latest(merged, "last_landed"), F.lit(False)
    )
    updates = merged.filter(
        F.col("changed") | (F.col("is_active") != in_latest)
    ).withColumn("is_active", in_latest)
    table.upsert(_derive_current_state(updates))


def _derive_current_state(postings: DataFrame) -> DataFrame:
    """Select each posting's latest daily state by `posted_at`, then landing date, falling back to its seed."""
    candidates = F.transform(
        "days",
        lambda day: F.struct(
            day["state"]["posted_at"].alias("posted_at"), day.alias("day")
        ),
    )
    has_landed = F.col("last_landed").isNotNull()
    is_seeded = F.col("seed").isNotNull()
    seed = F.col("seed")
    state_columns = {
        field: F.when(has_landed, F.col("winner")[field]).otherwise(seed[field])
        for field in _STATE_FIELDS
    }
    tracking_columns = {
        "action": F.when(has_landed & is_seeded, "updated")
        .when(has_landed, "inserted")
        .when(is_seeded, "absent"),
        "dedup_hash": F.when(has_landed, dedup_hash()).otherwise(seed["dedup_hash"]),
        "first_seen_at": F.coalesce(
            seed["first_seen_at"], run_timestamp(F.array_min("days.landing_date"))
        ),
        "last_seen_at": F.coalesce(run_timestamp("last_landed"), seed["last_seen_at"]),
    }
    return (
        postings.withColumn("winner", F.array_max(candidates)["day"]["state"])
        .withColumns(state_columns)
        .withColumns(tracking_columns)
    )
