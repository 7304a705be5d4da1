"""Parquet tables partitioned by `snapshot_date`, as used for Silver and the Gold marts."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobstrata.session import open_writers
from jobstrata.sources import files
from jobstrata.sources.tables import empty_dataframe

# Each open Parquet file buffers a row group in memory, so limit the open files per task.
_MAX_OPEN_FILES = 8


@dataclass(frozen=True)
class SnapshotTable:
    """A table whose snapshot partitions are written and overwritten independently."""

    spark: SparkSession
    path: str
    schema: str

    def dates(self) -> list[date]:
        """List the partition dates in ascending order without opening any files."""
        return files.list_partition_dates(self.spark, self.path, "snapshot_date")

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given snapshots (all by default), listing only their partitions. The snapshots must exist."""
        partition_paths = self._folders(self.dates() if dates is None else dates)
        if not partition_paths:
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )

    def latest(self) -> DataFrame:
        """Return the latest non-empty snapshot without scanning older ones."""
        for snapshot_date in reversed(self.dates()):
            snapshot = self.read([snapshot_date])
            if not snapshot.isEmpty():
                return snapshot
        raise LookupError(f"{self.path} holds no rows")

    def write(self, df: DataFrame, dates: Collection[date] = ()) -> None:
        """Overwrite the snapshot partitions present in `df`, leaving other partitions untouched.

        Any of `dates` with no rows in `df` is written as an empty partition, so a rerun leaves no stale rows.
        """
        partition_paths = self._folders(dates)
        old_files = [
            files.find_parquet_file(self.spark, partition_path)
            for partition_path in partition_paths
        ]
        writer = df.write.partitionBy("snapshot_date").option("compression", "zstd")
        with open_writers(df.sparkSession, _MAX_OPEN_FILES):
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)

        # File names are unique per write, so a partition that still has an old file received no rows.
        for partition_path, old_file in zip(partition_paths, old_files):
            is_stale = old_file is not None and files.exists(self.spark, old_file)
            if is_stale or not files.exists(self.spark, partition_path):
                df.drop("snapshot_date").limit(0).write.mode("overwrite").parquet(
                    partition_path
                )

    def _folders(self, dates: Collection[date]) -> list[str]:
        return [
            f"{self.path}/snapshot_date={snapshot_date}"
            for snapshot_date in sorted(set(dates))
        ]
