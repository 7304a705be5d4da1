"""Helpers for building small test DataFrames and collecting results."""

import hashlib
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobstrata import crosscheck, schemas

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def day(number):
    """Return the date for a day number, where day 1 is 1 March 2025."""
    return date(2025, 3, 1) + timedelta(number - 1)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_arrow_table(schema, records):
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def make_dataframe(spark, schema, records):
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    column_names = schemas.column_names(schema)
    records = (
        record if isinstance(record, dict) else dict(zip(column_names, record))
        for record in records
    )
    return spark.createDataFrame(make_arrow_table(schema, records))


def bronze(spark, *records):
    defaults = {
        "source": "lever",
        "board_token": "acme",
        "company": "Acme",
        "landing_date": day(1),
    }
    return make_dataframe(
        spark, schemas.BRONZE, (defaults | record for record in records)
    )


def silver(spark, *records):
    defaults = {
        "source": "lever",
        "is_active": True,
        "is_remote": False,
        "snapshot_date": day(1),
    }
    defaults |= {"first_seen_at": NOON, "last_seen_at": NOON}
    keyed_records = (
        dict.fromkeys(["dedup_hash", "source_job_id"], record["job_id"]) | record
        for record in records
    )
    return make_dataframe(
        spark, schemas.SILVER, (defaults | record for record in keyed_records)
    )


def feed_pages(spark, *records):
    defaults = {"page": 1, "source": "lever", "token": "acme", "fetched_at": NOON}
    return make_dataframe(
        spark,
        schemas.FEED_PAGES,
        ({"fetch_id": n} | defaults | record for n, record in enumerate(records)),
    )


def boards(spark, *entries):
    return make_dataframe(
        spark, schemas.BOARDS, ((pos, *entry) for pos, entry in enumerate(entries))
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def rows(df, *columns):
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [
        tuple(record.values())
        for record in collect_dicts(df.select(*columns) if columns else df)
    ]


def bag(df, *columns):
    """Collect rows as tuples, sorted with nulls last, for order-independent comparisons."""
    return sorted(
        rows(df, *columns), key=lambda row: [(value is None, value) for value in row]
    )


def apply(spark, column_fn, values, sql_type="string"):
    """Evaluate a column function on each value. The shuffle prevents constant folding at planning time."""
    df = make_dataframe(
        spark, f"n int, value {sql_type}", enumerate(values)
    ).repartition(1)
    return [
        result for _, result in sorted(rows(df.select("n", column_fn(df["value"]))))
    ]


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings inside a `with` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_file_mtimes(directory):
    """Map each file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_statement(name, data_dir):
    """Run the named statement in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in schemas.INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(crosscheck.statement(name))
        return [column[0] for column in cursor.description], cursor.fetchall()


def expected_live_jobs(data_dir):
    """Return the deduplicated active jobs in the latest snapshot, computed without Spark."""
    active_jobs = [
        row for row in read_table(data_dir, "silver_jobs") if row["is_active"]
    ]
    latest_date = max(row["snapshot_date"] for row in active_jobs)
    jobs_by_id_desc = sorted(active_jobs, key=lambda row: row["job_id"], reverse=True)
    return list(
        {
            row["dedup_hash"]: row
            for row in jobs_by_id_desc
            if row["snapshot_date"] == latest_date
        }.values()
    )
