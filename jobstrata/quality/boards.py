"""Freshness and volume checks for job boards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstrata.feeds.formats import board_token
from jobstrata.functions.keys import has_id
from jobstrata.operators.ranking import distinct_dates, latest

_BOARD_KEYS = ["source", "board_token"]


def board_coverage(registry: DataFrame, bronze: DataFrame) -> DataFrame:
    """Classify each registered or ingested board as 'current', 'stale', 'never_landed' or 'unregistered'."""
    valid_records = _filter_valid_records(bronze)
    board_stats = valid_records.groupBy(*_BOARD_KEYS).agg(
        F.max("landing_date").alias("last_landed"),
        F.count_distinct("source_job_id").alias("postings"),
    )
    registered = registry.select(
        "source",
        board_token("token").alias("board_token"),
        F.lit(True).alias("registered"),
    )
    status = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(F.col("last_landed").isNull(), "never_landed")
        .when(F.col("last_landed") == latest(valid_records, "landing_date"), "current")
        .otherwise("stale")
    )
    boards = board_stats.join(registered.distinct(), _BOARD_KEYS, "full").fillna(0)
    return boards.select(*board_stats.columns, status.alias("status"))


def detect_volume_drops(
    bronze: DataFrame, lookback: int = 5, min_baseline: int = 4, ratio: float = 0.5
) -> DataFrame:
    """Find landing dates on which a board's posting count is zero or below `ratio` times its baseline.

    The baseline (`usual`) is the median of the previous `lookback` runs, so one outage does not mask the next.
    Boards with a baseline below `min_baseline` are skipped as too small to assess.
    """
    valid_records = _filter_valid_records(bronze)
    boards = (
        valid_records.groupBy(*_BOARD_KEYS, "landing_date")
        .agg(F.count_distinct("source_job_id").alias("postings"))
        .groupBy(*_BOARD_KEYS)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("landing_date", "postings"))
            ).alias("volumes"),
            F.min("landing_date").alias("first_landed"),
        )
        .withColumn("run_dates", distinct_dates(valid_records, "landing_date"))
    )
    volume = F.coalesce(F.try_element_at("volumes", "landing_date"), F.lit(0))
    run_volumes = (
        boards.withColumn("landing_date", F.explode("run_dates"))
        .filter(F.col("landing_date") >= F.col("first_landed"))
        .select(*_BOARD_KEYS, "landing_date", volume.alias("postings"))
    )
    lookback_window = (
        Window.partitionBy(*_BOARD_KEYS)
        .orderBy("landing_date")
        .rowsBetween(-lookback, -1)
    )
    with_baseline = (
        run_volumes.withColumn(
            "preceding", F.collect_list("postings").over(lookback_window)
        )
        .filter(F.size("preceding") == lookback)
        .select(
            *run_volumes.columns,
            F.get(F.sort_array("preceding"), lookback // 2).alias("usual")
        )
    )
    return with_baseline.filter(
        (F.col("usual") >= min_baseline) & (F.col("postings") < ratio * F.col("usual"))
    )


def _filter_valid_records(bronze: DataFrame) -> DataFrame:
    return bronze.filter(has_id() & F.col("board_token").isNotNull())
