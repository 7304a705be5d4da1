"""Row counts and checksums computed from the lake's files, for post-run validation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.sources.lake import DEMAND_TABLE, FACT_TABLE, Lake


def bronze_inventory(lake: Lake) -> DataFrame:
    """Count records, distinct postings and remote records per source, landing date and board."""
    return (
        lake.bronze.read()
        .groupBy("source", "landing_date", "board_token")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("source_job_id").alias("postings"),
            F.count_if("remote").alias("remote_records"),
        )
    )


def snapshot_inventory(lake: Lake) -> DataFrame:
    """Return the `row_count` of every snapshot of Silver and both marts, including empty snapshots.

    `measure_total` is a checksum: the remote row count for Silver and the fact table, and the sum of
    `job_count` for the demand table.
    """
    datasets = (
        ("silver", lake.silver, "is_remote"),
        (FACT_TABLE, lake.fact, "is_remote"),
        (DEMAND_TABLE, lake.demand, "job_count"),
    )
    dfs = []
    for name, table, measure in datasets:
        snapshot_dates = F.explode(F.lit(table.dates()).cast("array<date>"))
        dfs.append(
            lake.spark.range(1, numPartitions=1).select(
                snapshot_dates, F.lit(name), F.lit(0), F.lit(0)
            )
        )
        dfs.append(
            table.read().select(
                "snapshot_date", F.lit(name), F.lit(1), F.col(measure).cast("bigint")
            )
        )
    combined = reduce(DataFrame.union, dfs).toDF(
        "snapshot_date", "dataset", "rows", "measure"
    )
    return combined.groupBy("snapshot_date", "dataset").agg(
        F.sum("rows").alias("row_count"), F.sum("measure").alias("measure_total")
    )
