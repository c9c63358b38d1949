"""A data lake: a root folder that stores tables and a catalog database that registers them."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import CONTROL_TABLES, SOURCE_CONFIG, TableSpec
from orderlake.session import scratch_root
from orderlake.sources import files
from orderlake.sources.catalog import Database
from orderlake.sources.commits import find_superseded_paths
from orderlake.sources.keyed import KeyedTable
from orderlake.sources.parquet import read_validated, table_path
from orderlake.sources.partitioned import Layout, PartitionedTable
from orderlake.sources.snapshots import SnapshotTable, data_folder

CONTROL = "control"


class Lake:
    """A data lake that persists all state under `root`, so a new session can resume where another stopped."""

    def __init__(self, spark: SparkSession, root: str, database: str = "orderlake"):
        self.spark = spark
        self.root = files.qualified(spark, root)
        self.database = Database(spark, database, self.path("catalog"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty, temporary lake in the shared scratch folder, for jobs that are run without one.

        It is removed when the application ends.
        """
        with files.new_folder(
            spark, scratch_root(spark), "lake", transient=True
        ) as root:
            files.make_folder(spark, root)
        return cls(spark, root, root.rpartition("/")[2])

    @classmethod
    def found_at(cls, spark: SparkSession, folder: str) -> Lake | None:
        """Return the lake at `folder`, or None if the folder has no source config table."""
        return (
            cls(spark, folder)
            if files.exists(spark, files.join(folder, CONTROL, SOURCE_CONFIG.name))
            else None
        )

    def path(self, relative_path: str) -> str:
        """Resolve a path against the lake root. Paths come from config rows, so path traversal is rejected."""
        parts = PurePosixPath(relative_path.lstrip("/")).parts
        if not parts or ".." in parts:
            raise ValueError(f"{relative_path!r} is not a folder inside the lake")
        return files.join(self.root, *parts)

    def snapshot_table(self, layer: str, table: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(f"{layer}/{table}"), self.database)

    def partitioned_table(
        self, layer: str, table: str, layout: Layout
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path(f"{layer}/{table}"), self.database, layout
        )

    def keyed_table(
        self, layer: str, table: str, *key_columns: str, range_width: int | None = None
    ) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.path(f"{layer}/{table}"),
            key_columns,
            range_width=range_width,
        )

    def superseded_folders(self, keep: int = 2) -> Iterator[str]:
        """List folders for a retention job: those replaced, or used only by versions before a table's last `keep`."""
        return find_superseded_paths(self.spark, self.root, keep)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`. Control tables are read from the lake if `data_dir` is a lake root."""
    lake = Lake.found_at(spark, data_dir) if spec in CONTROL_TABLES else None
    path = (
        data_folder(spark, lake.path(f"{CONTROL}/{spec.name}"))
        if lake
        else table_path(data_dir, spec.name)
    )
    return read_validated(spark, spec.schema, path)
