"""Merge-on-read tables for large datasets with frequent small updates: stream state and operational tables.

Updates to a few scattered rows touch nearly every file, so copy-on-write would cost as much as a full
rewrite. A keyed table instead appends the changed rows, which override the base rows at read time.
The base is rewritten only once the changes reach a significant fraction of its size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit
from pyspark.sql.types import StructType

from orderlake.operators.keys import KeyFilter
from orderlake.operators.merge import combine_sources, merge_upsert
from orderlake.operators.versions import latest_per_key
from orderlake.session import collect_at_most
from orderlake.sources import files
from orderlake.sources.commits import Check, Commit, CommitMetadata, VersionedTable
from orderlake.sources.parquet import read_with_schema

MAX_PENDING_CHANGES = 32
_MAX_CHANGED_SHARE = 0.25
_BASE = "base"
_COMMIT = "_commit"
_DELETED = "_deleted"
_RANGE = "key_range"
_MAX_RANGES = 1_000_000


class KeyedTable(VersionedTable):
    """A table with one row per primary key. The `key` columns must be non-null.

    If `range_width` is set, files are range-partitioned on the first key column so `lookup` can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_pending: int = MAX_PENDING_CHANGES,
        range_width: int | None = None,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.max_pending = max_pending
        self.range_width = range_width

    def read(self) -> DataFrame:
        return self._resolve(self._require_current())

    def lookup(self, key_filter: KeyFilter) -> DataFrame:
        """Return the current rows that match `key_filter`, which is applied at scan time."""
        return self._resolve(self._require_current(), key_filter)

    def replace(
        self,
        df: DataFrame,
        check: Check | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the table with `df`. `check` receives the written rows and can raise to abort the commit."""
        with self.replacing(df, notes) as written_df:
            if check:
                check(written_df)

    @contextmanager
    def replacing(
        self, df: DataFrame, notes: CommitMetadata | None = None
    ) -> Iterator[DataFrame]:
        """Write `df`, yield the written rows, and commit them as a full overwrite if the block succeeds."""
        previous = self.current()
        with self._writing(df) as folder:
            yield read_with_schema(self.spark, df.schema, folder)
        self._publish(previous, df.schema, {_BASE: folder}, notes)

    def upsert(
        self,
        df: DataFrame,
        delete: Column | None = None,
        check: Check | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Upsert `df` by key. Rows that match the `delete` condition delete their key instead.

        `check` receives the full resulting table and can raise to abort the commit.
        """
        is_deleted = lit(False) if delete is None else delete.eqNullSafe(True)
        previous = self.current()
        if previous is None:
            self.replace(df.where(~is_deleted), check, notes)
            return
        version = previous.number + 1
        changes_df = df.withColumns({_COMMIT: lit(version), _DELETED: is_deleted}).to(
            _change_schema(previous)
        )
        with self._writing(
            changes_df if self.range_width else changes_df.hint("rebalance", *self.key)
        ) as folder:
            folders = {**previous.folders, str(version): folder}
            if check:
                check(self._resolve(replace(previous, folders=folders)))
        commit = self._publish(previous, previous.schema, folders, notes)
        if len(_pending_change_folders(commit)) > self.max_pending:
            self._compact(commit)

    def _compact(self, commit: Commit) -> None:
        """Compact pending changes into one folder, or rewrite the base if they are large relative to it."""
        base_folder = commit.folders[_BASE]
        change_folders = _pending_change_folders(commit)
        if (
            files.size(self.spark, *change_folders)
            > files.size(self.spark, base_folder) * _MAX_CHANGED_SHARE
        ):
            self.replace(self.read())
            return
        compacted_df = self._fold(
            read_with_schema(self.spark, _change_schema(commit), *change_folders)
        )
        with self._writing(compacted_df) as folder:
            folders = {_BASE: base_folder, str(commit.number): folder}
        self._publish(commit, commit.schema, folders, None)

    @contextmanager
    def _writing(self, df: DataFrame) -> Iterator[str]:
        """Write `df` to a new folder and yield its path. Files are sorted by key so lookups can skip Parquet pages."""
        with self._new_folder() as folder:
            if self.range_width:
                partitioned_df = df.withColumn(_RANGE, self._range()).hint(
                    "rebalance", _RANGE
                )
                partitioned_df.sortWithinPartitions(
                    _RANGE, *self.key
                ).write.partitionBy(_RANGE).parquet(folder)
            else:
                df.sortWithinPartitions(*self.key).write.parquet(folder)
            yield folder

    def _range(self) -> Column:
        return call_function("div", col(self.key[0]), lit(self.range_width))

    def _resolve(
        self, commit: Commit, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        partitions_to_scan = None
        if key_filter and self.range_width:
            ranges = collect_at_most(
                key_filter.keys.select(self._range()).distinct(),
                _MAX_RANGES,
                "ranges of keys",
            )
            partitions_to_scan = {f"{_RANGE}={row[0]}" for row in ranges}

        def read_folders(schema: StructType, folders: Sequence[str]) -> DataFrame:
            if partitions_to_scan is not None:
                folders = [
                    files.join(folder, name)
                    for folder in folders
                    for name in files.list_visible_names(self.spark, folder)
                    if name in partitions_to_scan or not name.startswith(_RANGE)
                ]
            df = read_with_schema(self.spark, schema, *folders)
            return key_filter.narrow(df) if key_filter else df

        base_df = read_folders(commit.schema, [commit.folders[_BASE]])
        change_folders = _pending_change_folders(commit)
        if not change_folders:
            return base_df
        return self._apply(
            base_df, read_folders(_change_schema(commit), change_folders)
        ).select(*commit.schema.names)

    def _fold(self, changes_df: DataFrame) -> DataFrame:
        """Reduce the changes to one net change per key, in commit order."""
        return latest_per_key(changes_df, self.key, _COMMIT)

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        upserts_df = (
            self._fold(changes_df).where(~col(_DELETED)).drop(_COMMIT, _DELETED)
        )
        return base_df.join(
            changes_df.select(*self.key), self.key, "left_anti"
        ).unionByName(upserts_df)


class MergedTable(KeyedTable):
    """A keyed table with partial updates: only the `update` columns change, and rows are never deleted.

    The merge happens on read or during compaction, so an upsert never has to scan existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        update: Sequence[str],
        max_pending: int = MAX_PENDING_CHANGES,
    ):
        super().__init__(spark, path, [key], max_pending)
        self.update = update

    def _fold(self, changes_df: DataFrame) -> DataFrame:
        return combine_sources(
            changes_df, *self.key, [*self.update, _COMMIT], turn=_COMMIT
        )

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return merge_upsert(base_df, self._fold(changes_df), *self.key, self.update)


def _pending_change_folders(commit: Commit) -> list[str]:
    return [folder for label, folder in commit.folders.items() if label != _BASE]


def _change_schema(commit: Commit) -> StructType:
    return (
        StructType(list(commit.schema.toNullable()))
        .add(_COMMIT, "long")
        .add(_DELETED, "boolean")
    )
