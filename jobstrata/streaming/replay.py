"""Replay a stored table through a streaming job to bootstrap or test it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jobstrata.session import ROCKSDB_STATE_SETTINGS
from jobstrata.sources import files
from jobstrata.sources.scratch import scratch_folder

Writers = DataStreamWriter | Sequence[DataStreamWriter]


def run_available_now(writers: Writers) -> None:
    """Resume stream writers from their checkpoints, process all available data, and stop."""
    queries = []
    try:
        for writer in [writers] if isinstance(writers, DataStreamWriter) else writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def create_stream_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Create an isolated session with the caller's configuration and an off-heap RocksDB state store.

    `state_partitions` cannot change once a checkpoint exists, so size it for the expected state
    growth. It defaults to one partition per cluster core.
    """
    session = spark.newSession()
    parent_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if session.conf.get(key, None) != value
    }
    shuffle_conf = {
        "spark.sql.shuffle.partitions": state_partitions
        or spark.sparkContext.defaultParallelism
    }
    for key, value in (parent_conf | ROCKSDB_STATE_SETTINGS | shuffle_conf).items():
        session.conf.set(key, value)
    return session


def replay(
    df: DataFrame,
    job: Callable[[DataFrame], Writers],
    num_batches: int = 3,
    state_partitions: int | None = None,
) -> None:
    """Replay `df` unchanged through `job` as a file stream, using a session from `create_stream_session`.

    Rows are split into batches round-robin, regardless of event time. The job stops after each batch and
    resumes from its checkpoint for the next.
    """
    spark = create_stream_session(df.sparkSession, state_partitions)
    scratch_dir = scratch_folder(spark)
    batched_df = df.withColumn(
        "delivery", F.monotonically_increasing_id() % num_batches
    )
    batched_df.write.partitionBy("delivery").parquet(f"{scratch_dir}/pending")
    writers = job(
        spark.readStream.schema(df.schema).parquet(f"{scratch_dir}/arrived/*")
    )
    pending_batches = files.list_partition_values(
        spark, f"{scratch_dir}/pending", "delivery"
    )
    if not pending_batches:
        run_available_now(writers)
    for batch in pending_batches:
        files.move(
            spark,
            f"{scratch_dir}/pending/delivery={batch}",
            f"{scratch_dir}/arrived/{batch}",
        )
        run_available_now(writers)
