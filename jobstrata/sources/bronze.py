"""Bronze storage: newline-delimited JSON under `source=<source>/date=<landing date>/`."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jobstrata import schemas
from jobstrata.functions.evaluation import pushdown_barrier
from jobstrata.functions.json_values import parse_json
from jobstrata.functions.text import null_to_empty, strip_space
from jobstrata.operators.joins import lookup_join, split_by_bloom_filter
from jobstrata.session import open_writers, prepare
from jobstrata.sources import files
from jobstrata.sources.scratch import materialize
from jobstrata.sources.tables import empty_dataframe

_PARTITION_COLUMNS = ("source", "date")
_STORAGE_SCHEMA = "value string, source string, date string"
# Spark includes the write job's UUID in the name of every file it produces.
_WRITE_ID_PATTERN = r"^part-\d+-([0-9a-f-]{36})"
_RAW_JOB_ID_PATTERN = r'"source_job_id"\s*:\s*("[^"]*|[^,}]*)'
_HINT_SCAN_LENGTH = 256
_SIGHTING_SCHEMA = "source_job_id string, posted_at string"
_MAX_OPEN_FILES = 256
# Gzip is not splittable, so cap the records per file to bound the work of each read task.
_GZIP_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "50000"}


@dataclass(frozen=True)
class BronzeStore:
    """Reader and writer for the Bronze partitions under one root path.

    A root is written either by batch jobs or by a single stream. Spark lists a stream's output from
    its commit log alone, so files from any other writer would be silently ignored.

    If `compressed` is set, files are written with gzip. Reads support any mix of gzip and uncompressed files.
    """

    spark: SparkSession
    path: str
    compressed: bool = False

    def read(self) -> DataFrame:
        """Read all records with their `landing_date`. Filters on that column prune partitions.

        A malformed line becomes a record without an id, and an unparseable `remote` becomes null.
        """
        return _parse_stored_lines(self._stored())

    def read_screened(self, select_keys: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read only the records selected by `select_keys`, plus any Bloom filter false positives.

        `select_keys` receives each record's `source`, `landing_date`, `source_job_id`, `posted_at` and `id_hint`.
        The hint is a best-effort id extracted from the start of the raw line and may be empty or wrong. The callback
        returns the `source`, `landing_date` and `id_hint` of the records to read. A second scan of the same files
        then filters out the other lines before parsing.
        """
        keys = ["source", "landing_date", "id_hint"]
        hint = pushdown_barrier(
            F.regexp_extract(
                F.substring("value", 1, _HINT_SCAN_LENGTH), _RAW_JOB_ID_PATTERN, 1
            )
        )
        lines = (
            self._stored().withColumns(_partition_fields()).withColumn("id_hint", hint)
        )
        candidates = lines.withColumn(
            "record", parse_record("value", _SIGHTING_SCHEMA)
        ).select(*keys, "record.*")
        matched_lines, _ = split_by_bloom_filter(lines, select_keys(candidates), keys)
        return _parse_stored_lines(matched_lines)

    def read_stream(self, batch_files: int) -> DataFrame:
        """Like `read`, but stream the records as new files arrive.

        An overwritten partition is emitted again with a new write id in `landing`, so downstream aggregations can
        replace its earlier counts. Append-only files, such as streaming output, have an empty `landing`.
        """
        reader = self.spark.readStream.schema(_STORAGE_SCHEMA).options(
            maxFilesPerTrigger=batch_files, ignoreMissingFiles=True
        )
        write_id = (
            F.lit("")
            if self._is_streamed()
            else F.regexp_extract("_metadata.file_name", _WRITE_ID_PATTERN, 1)
        )
        return _parse_stored_lines(
            reader.text(self.path).withColumn("landing", write_id), "landing"
        )

    def read_lines(self) -> DataFrame:
        """Read each raw `line` with its `file_path` and 1-based `line_no`.

        A task reads its blocks sequentially, so a monotonically increasing id orders the lines within each block.
        Offsetting by the line counts of earlier blocks numbers a file of any size without shuffling its text.
        """
        keys = ["file_path", "file_block_start"]
        scan = self.spark.read.text(self.path).select(
            F.col("value").alias("line"), *(f"_metadata.{c}" for c in keys)
        )
        lines = materialize(
            scan.select(*keys, "line", F.monotonically_increasing_id().alias("id"))
        )
        block_stats = lines.groupBy(*keys).agg(
            F.count("*").alias("lines"), F.max("id").alias("last_id")
        )
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("file_path").orderBy("file_block_start")
        )
        offsets = block_stats.select(
            *keys, (cumulative_lines - F.col("last_id")).alias("shift")
        )
        with_offsets = lookup_join(lines, offsets, keys, spread_by=["id"])
        return with_offsets.select(
            "file_path", (F.col("id") + F.col("shift")).alias("line_no"), "line"
        )

    def write(self, records: DataFrame) -> None:
        """Overwrite only the (source, landing date) partitions present in `records`."""
        if self._is_streamed():
            raise ValueError(
                f"{self.path} is filled by a stream and cannot take batch landings"
            )
        writer = (
            _serialize_records(records)
            .write.partitionBy(*_PARTITION_COLUMNS)
            .options(**self._file_options())
        )
        with open_writers(records.sparkSession, _MAX_OPEN_FILES):
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(
                self.path
            )

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends records with exactly-once semantics."""
        if files.list_folder(self.spark, self.path) and not self._is_streamed():
            raise ValueError(
                f"{self.path} is filled by batch landings and cannot take a stream"
            )
        writer = (
            _serialize_records(records)
            .writeStream.partitionBy(*_PARTITION_COLUMNS)
            .options(**self._file_options())
        )
        return writer.format("text").option("path", self.path)

    def landing_dates(self) -> list[date]:
        """List the partition dates in ascending order without opening any files."""
        dates = {
            landing_date
            for source in files.list_folder(self.spark, self.path)
            for landing_date in files.list_partition_dates(
                self.spark, f"{self.path}/{source}", "date"
            )
        }
        return sorted(dates)

    def _stored(self) -> DataFrame:
        lines = self.spark.read.schema(_STORAGE_SCHEMA).text(self.path)
        # With no files, no partition columns are discovered, and a text scan cannot supply them.
        return (
            empty_dataframe(self.spark, _STORAGE_SCHEMA)
            if lines.select("value").isEmpty()
            else lines
        )

    def _file_options(self) -> dict[str, str]:
        return _GZIP_WRITE_OPTIONS if self.compressed else {}

    def _is_streamed(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_spark_metadata")


def parse_record(line_col: str, schema: str = schemas.RECORD_AS_TEXT) -> Column:
    """Parse a line into a struct of strings, or null if it is not exactly one JSON object. Use with `withColumn`.

    Record reads and the quarantine share this parser, so each line is either valid or quarantined, never both.
    """
    return pushdown_barrier(
        F.try_variant_get(parse_json(line_col), "$", f"struct<{schema}>")
    )


def _partition_fields() -> dict[str, Column]:
    return {
        "source": null_to_empty("source"),
        "landing_date": F.col("date").try_cast("date"),
    }


def _parse_stored_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    fields = {
        field: F.col("record")[field] for field in schemas.RECORD_FIELDS
    } | _partition_fields()
    fields["remote"] = strip_space("record.remote").try_cast("boolean")
    prepare(lines.sparkSession)
    return (
        lines.withColumn("record", parse_record("value"))
        .withColumns(fields)
        .select(*fields, *passthrough_cols)
    )


def _serialize_records(records: DataFrame) -> DataFrame:
    """Serialize records to JSON lines. The JSON sink would omit `source`, a partition column, from each line."""
    line = F.to_json(F.struct(*schemas.RECORD_FIELDS), {"ignoreNullFields": "false"})
    return records.select(
        line.alias("value"), "source", F.col("landing_date").alias("date")
    )
