"""Change data capture (CDC) from full snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstrata.operators.ranking import distinct_dates

COMPARED_COLUMNS = (
    "company",
    "title",
    "location",
    "is_remote",
    "apply_url",
    "posted_at",
    "is_active",
    "description",
)


def snapshot_diff(silver: DataFrame) -> DataFrame:
    """Return the postings 'added', 'removed' or 'changed' in each snapshot relative to the previous one.

    All snapshots are compared in a single shuffle on `job_id`, which must be unique within a snapshot.
    Descriptions are replaced by their SHA-256 digests before the shuffle.
    """
    job_window = Window.partitionBy("job_id").orderBy("snapshot_date")
    snapshot_date = F.col("snapshot_date")
    date_pos = F.array_position("dates", snapshot_date).cast("int")
    with_adjacent = (
        silver.withColumn("description", F.unhex(F.sha2("description", 256)))
        .select(
            "job_id",
            "snapshot_date",
            F.struct("snapshot_date", *COMPARED_COLUMNS).alias("now"),
        )
        .withColumns(
            {
                "before": F.lag("now").over(job_window),
                "next_listed": F.lead(snapshot_date).over(job_window),
            }
        )
        .withColumn("dates", distinct_dates(silver, "snapshot_date"))
        .withColumns(
            {
                "previous": F.get("dates", date_pos - 2),
                "following": F.get("dates", date_pos),
            }
        )
    )

    previous_date = F.col("previous")
    next_date = F.col("following")
    in_previous = F.col("before.snapshot_date") == previous_date
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.expr(f"now.{name} <=> before.{name}"), name)
            for name in COMPARED_COLUMNS
        ),
    )
    upsert_type = F.when(in_previous, F.when(changed_columns != "", "changed")).when(
        previous_date.isNotNull(), "added"
    )
    removal_type = F.when(~next_date.eqNullSafe(F.col("next_listed")), "removed")
    events = F.array(
        _change_struct(
            snapshot_date,
            previous_date,
            upsert_type,
            F.when(in_previous, changed_columns),
        ),
        _change_struct(
            next_date, snapshot_date, removal_type, F.lit(None).cast("string")
        ),
    )
    changes = with_adjacent.select("job_id", F.inline(events)).filter(
        F.col("change").isNotNull()
    )
    return changes.select(
        "snapshot_date", "job_id", "previous_date", "change", "changed_columns"
    )


def _change_struct(
    snapshot_date: Column,
    previous_date: Column,
    change_type: Column,
    changed_columns: Column,
) -> Column:
    return F.struct(
        snapshot_date.alias("snapshot_date"),
        previous_date.alias("previous_date"),
        change_type.alias("change"),
        changed_columns.alias("changed_columns"),
    )
