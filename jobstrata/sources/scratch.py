"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from jobstrata.sources import files


def scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under `spark.checkpoint.dir`, kept until the application ends."""
    return files.make_temporary_folder(spark, _get_scratch_root(spark))


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates lineage in a way that survives executor loss. Downstream reads benefit from
    column pruning, and Spark chooses join strategies based on the table's actual size.
    """
    spark = frame.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"
