"""Directory listing and small-file I/O for any Hadoop-compatible filesystem."""

import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import date

from pyspark.sql import SparkSession

# Write `_SUCCESS` markers regardless of cluster defaults; `iter_completed_writes` depends on them.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its URI scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding hidden ones, or an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the partition values from the `column=value` subdirectories of `folder`."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_folder(spark, folder)
        if name.startswith(prefix)
    ]


def list_partition_dates(spark: SparkSession, folder: str, column: str) -> list[date]:
    """Return the partition dates in ascending order, skipping values that are not valid dates."""
    dates = []
    for value in list_partition_values(spark, folder, column):
        with suppress(ValueError):
            dates.append(date.fromisoformat(value))
    return dates


def iter_completed_writes(
    spark: SparkSession, folder: str, column: str, after: int = -1
) -> Iterator[int]:
    """Yield each N greater than `after` whose `column=N` partition has a `_SUCCESS` marker, newest first."""
    for write_id in sorted(
        map(int, list_partition_values(spark, folder, column)), reverse=True
    ):
        if write_id > after and exists(spark, f"{folder}/{column}={write_id}/_SUCCESS"):
            yield write_id


def find_parquet_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any Parquet file directly under `folder`, or None if there is none."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return None
    paths = (status.getPath().toString() for status in fs.listStatus(hadoop_path))
    return next((path for path in paths if path.endswith(".parquet")), None)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    create_file(spark, path, text.encode("utf-8"))


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique subdirectory of `parent`. Only that subdirectory is deleted on application exit."""
    path = f"{parent.rstrip('/')}/jobstrata-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
