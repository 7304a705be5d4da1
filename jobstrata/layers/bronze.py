"""Bronze layer preparation: type casting, retention filtering and detection of invalid lines."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.keys import has_id
from jobstrata.functions.text import strip_space
from jobstrata.functions.times import parse_timestamp
from jobstrata.sources.bronze import parse_record

RETENTION_DAYS = 30


def cast_postings(bronze_df: DataFrame) -> DataFrame:
    """Cast `remote` to a non-null boolean `is_remote`, parse `posted_at` as a timestamp and drop `raw_json`."""
    casts = {
        "remote": F.col("remote").try_cast("boolean").eqNullSafe(True),
        "posted_at": parse_timestamp("posted_at"),
    }
    return (
        bronze_df.withColumns(casts)
        .withColumnRenamed("remote", "is_remote")
        .drop("raw_json")
    )


def retention_window(
    bronze_df: DataFrame, as_of: date | Column, days: int = RETENTION_DAYS
) -> DataFrame:
    """Filter to records that landed in the retention window ending on `as_of`. No data is deleted."""
    return bronze_df.filter(is_retained(F.col("landing_date"), F.lit(as_of), days))


def is_retained(landing_date: Column, as_of: Column, days: int) -> Column:
    """Check whether `landing_date` falls within the `days` days up to and including `as_of`."""
    return (landing_date > F.date_sub(as_of, days)) & (landing_date <= as_of)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse raw Bronze lines into typed columns with a `status` of 'ok', 'missing_id' or 'malformed'.

    A line is malformed unless it is exactly one JSON object. `landing_date` is extracted from the file path.
    """
    parsed_df = lines_df.withColumn("record", parse_record("line")).select(
        "*", "record.*"
    )
    is_malformed = F.col("record").isNull()
    partition_date = F.regexp_extract("file_path", r"(?:^|/)date=(\d{4}-\d\d-\d\d)/", 1)
    return cast_postings(parsed_df.withColumn("remote", strip_space("remote"))).select(
        "file_path",
        "line_no",
        "line",
        F.when(is_malformed, "malformed")
        .when(has_id(), "ok")
        .otherwise("missing_id")
        .alias("status"),
        partition_date.try_cast("date").alias("landing_date"),
        "source",
        "board_token",
        "source_job_id",
        "company",
        "title",
        "location",
        F.when(~is_malformed, F.col("is_remote")).alias("is_remote"),
        "apply_url",
        "posted_at",
        "description",
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines from `parse_lines` that are excluded from Silver, with file path, line number and status."""
    return parsed_df.filter(F.col("status") != "ok").select(
        "file_path", "line_no", "status", "line"
    )
