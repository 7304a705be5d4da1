"""Read WARC archives in parallel splits, with verified record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so tasks only report
candidates, each with the offset of its successor. A candidate is valid if and only if the chain of successors from
the start of its file reaches it. Pointer jumping follows that chain, first within each split and then across splits,
in a number of steps that is logarithmic in its length. Only offsets are shuffled, never payloads.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.llm.arrays import find_sorted
from jobstrata.llm.batches import Columns, map_batches
from jobstrata.llm.warc_records import Split
from jobstrata.sources.scratch import materialize

UNREADABLE = "unreadable"
SPLITS_PER_TASK = 16
_CANDIDATE_SCHEMA = "file string, offset bigint, successor bigint, jump bigint"
_RECORD_SCHEMA = "file string, offset long, record_type string, headers map<string, string>, http_head string, payload binary"


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 8 * 2**20
) -> DataFrame:
    """Read the archives at `path` into one row per record. Archives may be uncompressed or compressed per record.

    The columns are `file`, `offset`, `record_type`, `headers` (keyed by lowercase name; duplicates keep the last
    value), `http_head` (null unless the block is an HTTP message) and the raw `payload`. Records embedded in payloads
    are ignored. A record may span splits. Nothing after a truncated or corrupt record can be verified, so a single
    row of type `unreadable` reports its offset. Empty files and directories produce no rows.

    Tasks read byte ranges through pyarrow, which supports local, HDFS, S3, GCS and Azure paths.
    """
    files_df = spark.read.format("binaryFile").load(path).filter("length > 0")
    files_df = materialize(
        files_df.select(F.col("_metadata.file_path").alias("file"), "length")
    )
    splits_per_file = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = (
        files_df.agg(F.sum(splits_per_file), F.max(splits_per_file)).fillna(1).first()
    )
    num_partitions = max(
        min(total_splits, 2 * spark.sparkContext.defaultParallelism),
        total_splits // SPLITS_PER_TASK,
    )

    def to_splits(offsets_df: DataFrame) -> DataFrame:
        stop = F.col("offset") - F.col("offset") % split_bytes + split_bytes
        return offsets_df.select("file", "offset", stop.alias("stop")).repartition(
            num_partitions, "file", "offset"
        )

    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    candidates_df = materialize(
        map_batches(
            to_splits(files_df.withColumn("offset", starts)), _scan, _CANDIDATE_SCHEMA
        )
    )
    file_starts_df = files_df.select("file", F.lit(0).cast("long").alias("offset"))
    return map_batches(
        to_splits(_find_first_records(file_starts_df, candidates_df, max_splits)),
        _read,
        _RECORD_SCHEMA,
    )


def _find_first_records(
    file_starts_df: DataFrame, candidates_df: DataFrame, max_splits: int
) -> DataFrame:
    """Return the offset of the first valid record in each split that has one. Each pass doubles the jump length."""
    edges_df = candidates_df.select("file", "offset", "jump").dropna()
    targets_df = (
        edges_df.select("file", F.col("jump").alias("offset"))
        .union(file_starts_df)
        .distinct()
    )
    jumps_df = edges_df.join(targets_df, ["file", "offset"], "left_semi")
    reached_df = file_starts_df
    for _ in range((max_splits - 1).bit_length()):
        jumps_df = materialize(jumps_df)
        reached_df = materialize(
            reached_df.union(
                jumps_df.join(reached_df, ["file", "offset"]).select("file", "jump")
            )
        )
        two_hop_df = jumps_df.toDF("file", "offset", "via").join(
            jumps_df.toDF("file", "via", "jump"), ["file", "via"]
        )
        jumps_df = two_hop_df.select("file", "offset", "jump")
    return reached_df


def _open_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Split, int]]:
    for batch in batches:
        for row in batch.to_pylist():
            filesystem, path = FileSystem.from_uri(
                row["file"].replace("s3a://", "s3://", 1)
            )
            with filesystem.open_input_file(path) as file:
                yield row["file"], Split(file, row["offset"], row["stop"]), file.size()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield candidates with `jump`, their chain's first offset past the split (null if it breaks or ends earlier)."""
    for uri, split, size in _open_splits(batches):
        offsets, successors = np.array(split.candidates(), np.int64).reshape(-1, 2).T
        chain_ends = np.arange(len(offsets))
        matched, successor_indices = find_sorted(offsets, successors)
        chain_ends[matched] = successor_indices
        while (chain_ends != chain_ends[chain_ends]).any():
            chain_ends = chain_ends[chain_ends]
        jumps = successors[chain_ends]
        yield [
            [uri] * len(offsets),
            offsets,
            successors,
            pa.array(jumps, mask=(jumps < split.stop) | (jumps >= size)),
        ]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for uri, split, _ in _open_splits(batches):
        rows = [
            (
                (uri, offset, record.headers.get("warc-type"), *record)
                if record
                else (uri, offset, UNREADABLE, None, None, None)
            )
            for offset, record in split.records()
        ]
        if rows:
            yield list(zip(*rows))
