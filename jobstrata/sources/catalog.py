"""Register the Gold marts as external tables in the Spark catalog."""

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from jobstrata import schemas
from jobstrata.sources import files
from jobstrata.sources.lake import DEMAND_TABLE, FACT_TABLE, Lake

log = logging.getLogger(__name__)

_MART_SCHEMAS = {FACT_TABLE: schemas.FACT, DEMAND_TABLE: schemas.DEMAND}


@dataclass
class CatalogChanges:
    """Changes detected during a catalog refresh."""

    new_tables: list[str] = field(default_factory=list)
    new_columns: list[str] = field(default_factory=list)
    new_snapshots: list[str] = field(default_factory=list)
    vanished: list[str] = field(default_factory=list)


def register_marts(lake: Lake, database: str) -> CatalogChanges:
    """Create or update an external table in `database` for each Gold folder.

    No data is copied. New snapshot partitions and columns are added. Tables and partitions missing from
    storage are reported but not dropped, since a storage failure must not erase table definitions.
    """
    spark = lake.spark
    database_path = files.qualify_path(spark, lake.path(f"catalog/{database}"))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {{home}}",
        home=database_path,
    )
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}").collect()
    registered = {table.tableName for table in tables if not table.isTemporary}
    folders = files.list_folder(spark, lake.path("gold"))

    changes = CatalogChanges(vanished=sorted(registered - set(folders)))
    for name in folders:
        mart = _Mart(
            spark, database, name, files.qualify_path(spark, lake.path(f"gold/{name}"))
        )
        mart.register(changes, is_new=name not in registered)
    for folder in changes.vanished:
        log.warning("gold/%s has vanished; it stays in the catalog", folder)
    return changes


@dataclass(frozen=True)
class _Mart:
    spark: SparkSession
    database: str
    name: str
    path: str

    @property
    def table(self) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.name)}"

    def register(self, changes: CatalogChanges, is_new: bool) -> None:
        snapshots = files.list_partition_dates(self.spark, self.path, "snapshot_date")
        file_schema = self._stored_columns(snapshots)
        if is_new:
            if self.name in _MART_SCHEMAS:
                self._create(_MART_SCHEMAS[self.name], "PARTITIONED BY (snapshot_date)")
            elif file_schema:
                self._create(
                    file_schema.toDDL(),
                    "PARTITIONED BY (snapshot_date date)" if snapshots else "",
                )
            else:
                return
            changes.new_tables.append(self.name)
        else:
            self._check_location()

        table_columns = {
            column.lower() for column in self.spark.table(self.table).columns
        }
        new_columns = StructType(
            [
                column
                for column in file_schema
                if column.name.lower() not in table_columns
            ]
        )
        if new_columns:
            self.spark.sql(
                f"ALTER TABLE {self.table} ADD COLUMNS ({new_columns.toDDL()})"
            )
            changes.new_columns += [
                f"{self.name}.{column}" for column in new_columns.names
            ]
        if "snapshot_date" in table_columns - set(file_schema.names):
            self._add_snapshots(snapshots, changes)
        self.spark.catalog.refreshTable(self.table)

    def _stored_columns(self, snapshots: list[date]) -> StructType:
        """Return the merged Parquet schema. Each snapshot is a single write, so one file per snapshot is enough."""
        folders = [f"{self.path}/snapshot_date={day}" for day in snapshots] or [
            self.path
        ]
        samples = [
            sample
            for folder in folders
            if (sample := files.find_parquet_file(self.spark, folder))
        ]
        return (
            self.spark.read.parquet(*samples, mergeSchema=True).schema
            if samples
            else StructType()
        )

    def _check_location(self) -> None:
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.table}").collect()
        }
        if files.qualify_path(self.spark, details["Location"]) != self.path:
            raise ValueError(
                f"{self.table} already points to {details['Location']}, not to {self.path}"
            )

    def _create(self, schema: str, partition_clause: str) -> None:
        statement = f"CREATE TABLE {self.table} ({schema}) USING parquet {partition_clause} LOCATION {{path}}"
        self.spark.sql(statement, path=self.path)

    def _add_snapshots(self, snapshots: list[date], changes: CatalogChanges) -> None:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.table}").collect()
        registered_dates = {
            date.fromisoformat(row.partition.removeprefix("snapshot_date="))
            for row in partition_rows
        }
        new_dates = sorted(set(snapshots) - registered_dates)
        if new_dates:
            partition_specs = " ".join(
                f"PARTITION (snapshot_date = '{day}')" for day in new_dates
            )
            self.spark.sql(
                f"ALTER TABLE {self.table} ADD IF NOT EXISTS {partition_specs}"
            )
        changes.new_snapshots += [
            f"{self.name}/snapshot_date={day}" for day in new_dates
        ]
        changes.vanished += [
            f"{self.name}/snapshot_date={day}"
            for day in sorted(registered_dates - set(snapshots))
        ]


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
