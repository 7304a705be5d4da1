"""Spark session defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state grows with the number of postings, so store it off-heap in RocksDB.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("jobstrata").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return prepare(builder.getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys, keeping the last value. This is the only setting that affects results."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


@contextmanager
def open_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Allow up to `count` concurrent file writers per task in partitioned writes, unless the session sets a limit.

    By default a task sorts all its rows by the partition columns, which can spill to disk. With concurrent writers
    it sorts only the rows remaining once the limit is reached. The files contain the same rows either way.

    On exit the limit is set to 1, which sorts like the default of 0. Resetting it to 0 would fail any write that
    another thread has already planned without a sort.
    """
    if spark.conf.get(_MAX_WRITERS_CONFIG_KEY, None) not in (None, "1"):
        yield
        return
    spark.conf.set(_MAX_WRITERS_CONFIG_KEY, str(count))
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONFIG_KEY, "1")
