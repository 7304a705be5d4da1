"""Upsert support for plain Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobstrata.operators.ranking import first_per_key
from jobstrata.schemas import column_names
from jobstrata.sources import files
from jobstrata.sources.tables import empty_dataframe


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key. Keys must not be null.

    An upsert writes only the changed rows to a new `changes/commit=N` directory, which becomes visible
    once it has a `_SUCCESS` marker. Nothing is rewritten in place, so an interrupted write leaves
    the previous state readable. Every `compact_every` commits the table is compacted into a new
    `base/commit=N`; older directories are no longer read and can be removed by storage lifecycle rules.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    compact_every: int = 20

    def last_commit(self) -> int:
        """Return the latest completed commit ID, or -1 for a new table."""
        base_commit, change_commits = self._live_commits()
        return max([base_commit, *change_commits])

    def read(self) -> DataFrame:
        """Return the latest row for each key. The base is not shuffled as long as the changes are small."""
        base_commit, change_commits = self._live_commits()
        if base_commit < 0:
            return empty_dataframe(self.spark, self.schema)
        df = self._scan("base", [base_commit])
        if change_commits:
            changes = self._scan("changes", change_commits)
            latest = (
                first_per_key(changes, self.keys, [changes["commit"].desc()])
                if change_commits[1:]
                else changes
            )
            df = df.join(
                changes.select(*self.keys), list(self.keys), "left_anti"
            ).unionByName(latest)
        return df.select(*column_names(self.schema))

    def upsert(self, df: DataFrame, commit: int | None = None) -> None:
        """Upsert `df`, which must be unique by key. `commit` defaults to the next commit ID."""
        base_commit, change_commits = self._live_commits()
        last_commit = max([base_commit, *change_commits])
        commit = last_commit + 1 if commit is None else commit
        if commit <= last_commit:
            raise ValueError(
                f"commit {commit} does not come after commit {last_commit} of {self.path}"
            )
        self._write("changes" if base_commit >= 0 else "base", commit, df)
        if base_commit >= 0 and len(change_commits) + 1 >= self.compact_every:
            self._write("base", commit, self.read())

    def _live_commits(self) -> tuple[int, list[int]]:
        """Return the latest completed base commit (-1 if none) and the completed change commits after it."""
        base = next(
            files.iter_completed_writes(self.spark, f"{self.path}/base", "commit"), -1
        )
        return base, list(
            files.iter_completed_writes(
                self.spark, f"{self.path}/changes", "commit", after=base
            )
        )

    def _folder(self, kind: str, commit: int) -> str:
        return f"{self.path}/{kind}/commit={commit}"

    def _scan(self, kind: str, commits: list[int]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, commit bigint").option(
            "basePath", f"{self.path}/{kind}"
        )
        return reader.parquet(*(self._folder(kind, commit) for commit in commits))

    def _write(self, kind: str, commit: int, df: DataFrame) -> None:
        writer = df.select(*column_names(self.schema)).write.mode("overwrite")
        writer = writer.options(
            **files.SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
        )
        writer.parquet(
            self._folder(kind, commit), partitionBy=list(self.partition_by) or None
        )
