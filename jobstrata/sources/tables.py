"""Helpers for reading input tables stored as `NAME.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobstrata import schemas
from jobstrata.session import prepare


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return (
        prepare(spark)
        .read.schema(schemas.INPUT_TABLES[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelize expensive per-row work.

    An input that already has enough partitions is returned unchanged, avoiding a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
