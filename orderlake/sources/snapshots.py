"""Snapshot tables that are fully overwritten on each write: dimensions, extracts and control tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.catalog import Database
from orderlake.sources.commits import Commit, CommitMetadata, VersionedTable
from orderlake.sources.parquet import read_with_schema

_SNAPSHOT = "snapshot"


class SnapshotTable(VersionedTable):
    """A table with one Parquet folder per version. The current version is registered in `database`, if given."""

    def __init__(
        self, spark: SparkSession, path: str, database: Database | None = None
    ):
        super().__init__(spark, path)
        self.database = database

    def read(self) -> DataFrame:
        """Read the current snapshot. The result stays pinned to this version after the table is overwritten."""
        commit = self._require_current()
        return read_with_schema(self.spark, commit.schema, commit.folders[_SNAPSHOT])

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from the table itself, and return the new snapshot."""
        previous = self.current()
        with self._new_folder() as folder:
            df.write.parquet(folder)
        self._register(self._publish(previous, df.schema, {_SNAPSHOT: folder}, notes))
        return read_with_schema(self.spark, df.schema, folder)

    def register(self) -> None:
        """Register the current snapshot in the catalog."""
        self._register(self._require_current())

    def _register(self, commit: Commit) -> None:
        if self.database:
            self.database.register_folder(
                self.name, commit.folders[_SNAPSHOT], commit.schema
            )


def data_folder(spark: SparkSession, path: str) -> str:
    """Return the current snapshot folder of the table at `path`, or `path` itself if it has no snapshot."""
    commit = SnapshotTable(spark, path).current()
    return commit.folders[_SNAPSHOT] if commit else path
