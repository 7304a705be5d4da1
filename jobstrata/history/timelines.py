"""Each posting's state per landing date, stored alongside the data derived from it.

Bronze partitions expire, and can arrive late or be reloaded. A table that stores each posting's `days`, an array
with at most one entry per date, can merge such a partition at any time and still match a full rebuild.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.operators.joins import lookup_join


def merge_daily_states(
    existing: DataFrame, states: DataFrame, bronze: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all existing and new postings with their date-sorted `days` (landing_date, state) and a `changed` flag.

    Each (source, landing date) partition in `bronze` is treated as complete and overwrites its stored states.
    `states` has one `state` per posting and `landing_date` in those partitions. `keys` must include the source.
    """
    partitions = bronze.groupBy("source").agg(
        F.collect_set("landing_date").alias("replaced")
    )
    incoming = states.groupBy(*keys).agg(
        F.collect_list(F.struct("landing_date", "state")).alias("landed")
    )
    target = lookup_join(existing, partitions, ["source"], spread_by=keys, how="left")
    retained_days = F.filter(
        "days",
        lambda day: ~F.array_contains("replaced", day["landing_date"]).eqNullSafe(True),
    )
    merged_days = F.sort_array(
        F.flatten(F.array_compact(F.array(retained_days, "landed")))
    )
    merged = target.join(incoming, list(keys), "full").withColumns(
        {"days": merged_days, "before": F.col("days")}
    )
    has_changed = ~F.col("days").eqNullSafe(F.col("before"))
    return merged.withColumn("changed", has_changed).drop(
        "before", "landed", "replaced"
    )
