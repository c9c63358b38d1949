"""Full overwrites of plain Parquet directories, for tables that other engines read directly by path.

Overwriting a directory deletes it first, so new data is written to a staging path and swapped in when complete.
Replaced files from earlier runs are never deleted: they are kept as backups in `_replaced`, next to the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.errors import MissingInputError
from orderlake.sources import files
from orderlake.sources.catalog import Database
from orderlake.sources.parquet import InputState, read_with_schema

REPLACED_DIR = "_replaced"
_WHOLE = "_WHOLE"


def hidden_sibling_path(folder: str, hidden_dir: str) -> str:
    """Return the path for `folder` under a hidden sibling directory, which readers of `folder` do not scan."""
    parent, _, name = folder.rstrip("/").rpartition("/")
    return files.join(parent, hidden_dir, name)


def move_to_replaced(spark: SparkSession, path: str, table_path: str) -> str:
    """Move all or part of a table's directory into `_replaced` and return the backup path."""
    backup_path = files.join(
        hidden_sibling_path(table_path, REPLACED_DIR),
        files.unique_name(path.rpartition("/")[2]),
    )
    files.move(spark, path, backup_path)
    return backup_path


def _swap_in(spark: SparkSession, folder: str) -> None:
    backup_path = (
        move_to_replaced(spark, folder, folder) if files.exists(spark, folder) else None
    )
    try:
        files.move(spark, hidden_sibling_path(folder, "_next"), folder)
    except Exception:
        if backup_path:
            files.move(spark, backup_path, folder)
        raise
    if backup_path:
        files.remove_if_written_by_run(spark, backup_path)


def recover_interrupted_swap(spark: SparkSession, folder: str) -> None:
    """Complete a swap interrupted by a writer crash. Only the table's single writer may call this."""
    if files.exists(spark, hidden_sibling_path(folder, "_next")):
        _swap_in(spark, folder)


@contextmanager
def replacing_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces `folder` if the block succeeds.

    The swap uses two renames, which are metadata operations on a file system but copy data on an object store.
    """
    recover_interrupted_swap(spark, folder)
    with files.new_folder(
        spark, hidden_sibling_path(folder, "_drafts"), "data"
    ) as staging_path:
        yield staging_path
        files.claim(spark, staging_path)
        files.move(spark, staging_path, hidden_sibling_path(folder, "_next"))
    _swap_in(spark, folder)


def is_folder_table(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `FolderTable` marker file."""
    return files.exists(spark, files.join(folder, _WHOLE))


@dataclass(frozen=True)
class FolderTable:
    """A table stored as plain Parquet files at `path` and registered in `database`, if one is given."""

    spark: SparkSession
    path: str
    schema: StructType
    database: Database | None = None

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return is_folder_table(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table. The returned DataFrame becomes invalid once the table is replaced."""
        self._require()
        return read_with_schema(self.spark, self.schema, self.path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read it back. `df` may be derived from the table itself."""
        with replacing_folder(self.spark, self.path) as staging_path:
            df.write.parquet(staging_path)
            files.create_atomically(self.spark, staging_path, _WHOLE, b"")
        self.register()
        return self.read()

    def register(self) -> None:
        """Register the table in the catalog, or update its entry to reflect the current files."""
        self._require()
        if self.database:
            self.database.register_folder(self.name, self.path, self.schema)

    def _require(self) -> None:
        if not self.exists():
            raise MissingInputError({self.path: InputState.MISSING})
