"""Data lake directory layout and table definitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobstrata import schemas
from jobstrata.sources.bronze import BronzeStore
from jobstrata.sources.scratch import scratch_folder
from jobstrata.sources.snapshots import SnapshotTable

FACT_TABLE = "fact_job_posting"
DEMAND_TABLE = "demand_by_role"


@dataclass(frozen=True)
class Lake:
    """The datasets under one root, which may be a local path or any URI that Spark can write to."""

    spark: SparkSession
    root: str
    compress_bronze: bool = False

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake with compressed Bronze in scratch storage. It is deleted on application exit."""
        return cls(spark, scratch_folder(spark), compress_bronze=True)

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the lake root."""
        return f"{self.root.rstrip('/')}/{relative_path}"

    @property
    def bronze(self) -> BronzeStore:
        """Raw postings from each ingestion run."""
        return BronzeStore(self.spark, self.path("bronze"), self.compress_bronze)

    @property
    def silver(self) -> SnapshotTable:
        """Typed and keyed postings, one row per ID and snapshot."""
        return SnapshotTable(self.spark, self.path("silver/jobs"), schemas.SILVER)

    @property
    def fact(self) -> SnapshotTable:
        """Active jobs, one row per content hash and snapshot."""
        return SnapshotTable(self.spark, self.path(f"gold/{FACT_TABLE}"), schemas.FACT)

    @property
    def demand(self) -> SnapshotTable:
        """Job counts per role and snapshot."""
        return SnapshotTable(
            self.spark, self.path(f"gold/{DEMAND_TABLE}"), schemas.DEMAND
        )

    def save(
        self, relative_path: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Write an auxiliary Parquet table and return a DataFrame that reads the full table.

        With `partition_by`, overwrite only the partitions present in `df`; otherwise overwrite the whole table.
        """
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(relative_path), partitionBy=list(partition_by) or None)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(relative_path))
            .select(*df.columns)
        )
