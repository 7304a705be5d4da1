"""Bronze retention reporting, compaction, archiving and restore."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.keys import POSTING_KEY, has_id
from jobstrata.layers.bronze import RETENTION_DAYS, is_retained
from jobstrata.operators.ranking import latest
from jobstrata.schemas import RECORD, RECORD_FIELDS
from jobstrata.sources.lake import Lake

_COPIES_PER_BLOCK = 10_000


class ArchiveMismatch(RuntimeError):
    """Raised when the archived record count does not match the input record count."""


def retention_report(bronze: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Report each Bronze partition's record count, expiry status as of the latest landing, and postings lost.

    A posting is lost when the last partition containing it expires. See `retention_window` for the retained data.
    """
    partition_keys = ["source", "landing_date"]
    last_seen_counts = (
        bronze.filter(has_id())
        .groupBy(*POSTING_KEY)
        .agg(F.max("landing_date").alias("landing_date"))
        .groupBy(*partition_keys)
        .agg(F.count("*").alias("last_sightings"))
    )
    partitions = (
        bronze.groupBy(*partition_keys)
        .agg(F.count("*").alias("records"))
        .withColumn(
            "expired",
            ~is_retained(F.col("landing_date"), latest(bronze, "landing_date"), days),
        )
    )
    lost_count = F.coalesce(F.when(F.col("expired"), F.col("last_sightings")), F.lit(0))
    return partitions.join(last_seen_counts, partition_keys, "left").select(
        *partitions.columns, lost_count.alias("postings_lost")
    )


def compact_records(bronze: DataFrame) -> DataFrame:
    """Deduplicate records, adding `landings`: the number of copies per landing date, in ascending date order.

    Copies are first aggregated by month, with one counter per day. These fixed-size counters allow partial
    aggregation, so a record that spans many days or has millions of copies is shuffled as a single row.
    """
    counters = F.expr(
        f"array({', '.join(f'count_if(day = {day})' for day in range(1, 32))})"
    )
    monthly = (
        bronze.withColumns(
            {
                "month": F.trunc("landing_date", "month"),
                "day": F.dayofmonth("landing_date"),
            }
        )
        .groupBy(*RECORD_FIELDS, "month")
        .agg(counters.alias("per_day"))
    )
    daily_counts = F.transform(
        "per_day",
        lambda copies, offset: F.struct(
            F.date_add("month", offset).alias("landing_date"), copies.alias("copies")
        ),
    )
    landings = F.filter(daily_counts, lambda day: day["copies"] > 0)
    return monthly.groupBy(*RECORD_FIELDS).agg(
        F.sort_array(F.flatten(F.collect_list(landings))).alias("landings")
    )


def restore_records(archive: DataFrame) -> DataFrame:
    """Restore the original Bronze rows from the output of `compact_records`.

    Copies are exploded in blocks. Only the overflow blocks of heavily duplicated records are shuffled, to avoid skew.
    """
    landings = archive.select(*RECORD_FIELDS, F.inline("landings"))
    overflow_starts = F.sequence(
        F.lit(_COPIES_PER_BLOCK + 1), "copies", F.lit(_COPIES_PER_BLOCK)
    )
    overflow = landings.filter(F.col("copies") > _COPIES_PER_BLOCK).withColumn(
        "first", F.explode(overflow_starts)
    )
    num_partitions = archive.sparkSession.sparkContext.defaultParallelism
    blocks = landings.withColumn("first", F.lit(1)).union(
        overflow.repartition(num_partitions, "first")
    )
    copy_numbers = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_BLOCK - 1, "copies")
    )
    return blocks.withColumn("copy", F.explode(copy_numbers)).select(
        *RECORD_FIELDS, "landing_date"
    )


def archive_bronze(lake: Lake, bronze: DataFrame, name: str) -> DataFrame:
    """Write compacted records to `archive/<name>` partitioned by source, validate the count and return the stored data.

    An archive may be the only copy of expired records, so an existing one is never overwritten.
    """
    compact_records(bronze).write.partitionBy("source").parquet(
        lake.path(f"archive/{name}")
    )
    archive = read_archive(lake, name)
    archived_count = (
        archive.select(F.inline("landings")).agg(F.sum("copies")).first()[0] or 0
    )
    expected_count = bronze.count()
    if archived_count != expected_count:
        raise ArchiveMismatch(
            f"archive {name} accounts for {archived_count} records instead of {expected_count}"
        )
    return archive


def read_archive(lake: Lake, name: str) -> DataFrame:
    """Read the compacted records of a stored archive."""
    schema = f"{RECORD}, landings array<struct<landing_date: date, copies: bigint>>"
    return (
        lake.spark.read.schema(schema)
        .parquet(lake.path(f"archive/{name}"))
        .fillna({"source": ""})
    )


def archive_listing(archive: DataFrame) -> DataFrame:
    """Flatten an archive, listing each record with its number of copies and comma-separated landing dates."""
    date_strings = F.transform(
        "landings",
        lambda day: F.repeat(
            F.concat(F.lit(","), day["landing_date"]), day["copies"].cast("int")
        ),
    )
    return archive.select(
        *RECORD_FIELDS,
        F.aggregate(
            "landings.copies", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("copies"),
        F.array_min("landings.landing_date").alias("first_landed"),
        F.array_max("landings.landing_date").alias("last_landed"),
        F.substr(F.array_join(date_strings, ""), F.lit(2)).alias("landing_dates"),
    )
