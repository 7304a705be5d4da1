"""Write and read query results in a portable CSV format that supports round trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobstrata.sources import files

# Use RFC 4180 quoting, preserve surrounding whitespace, and write UTC timestamps with microsecond precision.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def export_result(df: DataFrame, folder: str) -> str:
    """Write `df` as CSV to the next `export=N` partition under `folder` and return its path.

    Earlier exports are retained for concurrent readers. CSV does not distinguish empty strings from nulls.
    """
    latest_export = max(
        map(int, files.list_partition_values(df.sparkSession, folder, "export")),
        default=0,
    )
    path = f"{folder}/export={latest_export + 1}"
    df.write.options(
        **_CSV_OPTIONS, **files.SUCCESS_MARKER_OPTIONS, quoteAll="true"
    ).csv(path)
    return path


def read_result(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the latest complete export under `folder`. Values may span lines, so the files are not splittable."""
    latest_export = next(files.iter_completed_writes(spark, folder, "export"), None)
    if latest_export is None:
        raise FileNotFoundError(f"{folder} holds no complete export")
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST"
    )
    return reader.csv(f"{folder}/export={latest_export}")
