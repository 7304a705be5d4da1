"""Exactly-once sinks for micro-batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jobstrata.sources.keyed_table import KeyedTable


def upsert_into(
    table: KeyedTable,
    stream: DataFrame,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch into `table`, applying `transform` first if given.

    The batch ID is used as the commit ID, so replaying a batch after a crash is idempotent. The checkpoint
    is stored in the table directory to keep batch and commit IDs in sync.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_commit():
            table.upsert(
                transform(batch_df, batch_id) if transform else batch_df,
                commit=batch_id,
            )
        else:
            # The state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()

    return _foreach_batch_writer(stream, table.path, upsert_batch)


def append_to(path: str, stream: DataFrame) -> DataStreamWriter:
    """Return a writer that appends each micro-batch as Parquet partition `batch=N`, overwriting it on replay."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        writer = batch_df.withColumn("batch", F.lit(batch_id)).write.partitionBy(
            "batch"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )

    return _foreach_batch_writer(stream, path, write_batch)


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch by `keys`, without state or a shuffle.

    `dropDuplicates` does no partial aggregation before its shuffle. Running this first prevents
    a hot key from overloading a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            yield batch.take(
                indexed_keys.group_by(keys)
                .aggregate([("_row", "min")])["_row_min"]
                .to_numpy()
            )

    return stream.mapInArrow(deduplicate, stream.schema)


def _foreach_batch_writer(
    stream: DataFrame, path: str, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{path}/_checkpoint"
    )
    return writer.foreachBatch(batch_fn)
