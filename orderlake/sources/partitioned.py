"""Large serving tables: partitioned, bucketed, and rewritten one partition at a time.

Late-arriving updates touch most partitions every day, so changed rows are buffered in one small folder
and merged on read. A partition is rewritten only once a significant fraction of it has changed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod

from orderlake import settings
from orderlake.functions.quoting import identifier
from orderlake.operators.keys import broadcast_if_small
from orderlake.sources import files
from orderlake.sources.catalog import Database, column_list, location
from orderlake.sources.commits import Check, Commit, CommitMetadata, VersionedTable
from orderlake.sources.parquet import read_with_schema

_BUCKETS = "buckets"
_CHANGES = "changes"
_CHANGED_ROWS = "changed_rows"
_REWRITE_SHARE = 0.1


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: partitioned by the integer expression `partition_sql`, bucketed by `bucket_column`.

    `key` is the primary key. A row's partition value must never change.
    """

    partition_column: str
    partition_sql: str
    bucket_column: str
    key: str

    @property
    def partition_value(self) -> Column:
        return expr(self.partition_sql)


def bucket_of(column: str, buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to a row."""
    return pmod(F.hash(column), lit(buckets))


class PartitionedTable(VersionedTable):
    """A table made of base partitions, each in the folder of its latest write, and pending changes.

    It is registered as a view over both. The view is replaced atomically, so it can always be queried.
    """

    def __init__(
        self, spark: SparkSession, path: str, database: Database, layout: Layout
    ):
        super().__init__(spark, path)
        self.database = database
        self.layout = layout

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default.

        This reads the files directly, bypassing the catalog. A bucketed scan runs one task per bucket,
        which causes skew on hot keys; a plain scan splits the files by size.
        """
        return self._rows(self._require_current(), partitions)

    def replace(
        self, df: DataFrame, buckets: int, notes: CommitMetadata | None = None
    ) -> None:
        """Overwrite the table with `df`."""
        previous = self.current()
        with self._new_folder() as folder:
            folders = self._write(df, folder, buckets)
        self._name(
            self._publish(
                previous, df.schema, folders, {**(notes or {}), _BUCKETS: buckets}
            ),
            previous,
        )

    def upsert(
        self,
        df: DataFrame,
        check: Check | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Upsert `df` by key, without rewriting any partition.

        `check` receives the full resulting table and can raise to abort the commit.
        """
        previous = self._require_current()
        if df.isEmpty():
            if check:
                check(self._rows(previous))
            self._name(
                self._publish(previous, previous.schema, previous.folders, notes)
            )
        else:
            retained_changes_df = self._changes(previous).join(
                df, self.layout.key, "left_anti"
            )
            self._commit(
                previous, {}, df.unionByName(retained_changes_df), check, notes
            )

    def rewrite_changed_partitions(self) -> list[int]:
        """Compact and return the partitions whose pending changes reach the minimum row count and 10% of the base."""
        previous = self._require_current()
        partition_expr = self.layout.partition_value
        min_rows = settings.rewrite_min_rows(self.spark)
        if _CHANGES not in previous.folders or previous.notes[_CHANGED_ROWS] < min_rows:
            return []
        change_counts = (
            self._changes(previous)
            .groupBy(partition_expr)
            .count()
            .where(col("count") >= min_rows)
            .collect()
        )
        to_rewrite = [
            part
            for part, n in change_counts
            if n >= _REWRITE_SHARE * self._base(previous, [part]).count()
        ]
        if to_rewrite:
            with self._new_folder() as folder:
                rewritten = self._write(
                    self._rows(previous, to_rewrite), folder, previous.notes[_BUCKETS]
                )
            self._commit(
                previous,
                rewritten,
                self._changes(previous).where(~partition_expr.isin(to_rewrite)),
                None,
                None,
            )
        return to_rewrite

    def register(self) -> None:
        """Sync the catalog with the current version, regardless of its previous state."""
        self._name(self._require_current())

    def _base(self, commit: Commit, partitions: Sequence[int] | None) -> DataFrame:
        folders = _partitions(commit)
        selected = (
            folders.keys()
            if partitions is None
            else folders.keys() & map(str, partitions)
        )
        return read_with_schema(
            self.spark, commit.schema, *(folders[value] for value in sorted(selected))
        )

    def _changes(self, commit: Commit) -> DataFrame:
        return read_with_schema(
            self.spark, commit.schema, *filter(None, [commit.folders.get(_CHANGES)])
        )

    def _rows(
        self, commit: Commit, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        base_df = self._base(commit, partitions)
        if _CHANGES not in commit.folders:
            return base_df
        changes_df = self._changes(commit)
        if partitions is not None:
            changes_df = changes_df.where(self.layout.partition_value.isin(partitions))
        changed_keys_df = broadcast_if_small(
            changes_df.select(self.layout.key), commit.notes[_CHANGED_ROWS]
        )
        return changes_df.unionByName(
            base_df.join(changed_keys_df, self.layout.key, "left_anti")
        )

    def _commit(
        self,
        previous: Commit,
        rewritten: Mapping[str, str],
        changes_df: DataFrame,
        check: Check | None,
        notes: CommitMetadata | None,
    ) -> None:
        with self._new_folder() as folder:
            observation = Observation()
            changes_df.hint("rebalance").observe(
                observation, count("*").alias(_CHANGED_ROWS)
            ).write.parquet(folder)
            pending = {_CHANGES: folder} if observation.get[_CHANGED_ROWS] else {}
            folders, notes = {**_partitions(previous), **rewritten, **pending}, {
                **(notes or {}),
                **observation.get,
            }
            if check:
                check(self._rows(replace(previous, folders=folders, notes=notes)))
        self._name(self._publish(previous, previous.schema, folders, notes), previous)

    def _write(self, df: DataFrame, folder: str, buckets: int) -> dict[str, str]:
        """Write bucketed files and return the path of each partition.

        Spark only writes buckets to a named table, so this uses a staging table. The rebalance sends each
        (partition, bucket) pair to one task and lets adaptive query execution split skewed pairs.
        """
        partition_col = self.layout.partition_column
        bucket_col = self.layout.bucket_column
        output_df = df.withColumns(
            {
                partition_col: self.layout.partition_value,
                "_bucket": bucket_of(bucket_col, buckets),
            }
        )
        writer = (
            output_df.hint("rebalance", partition_col, "_bucket").drop("_bucket").write
        )
        with self.database.draft_table() as staging:
            writer.partitionBy(partition_col).bucketBy(buckets, bucket_col).saveAsTable(
                staging, format="parquet", path=folder
            )
            partition_dirs = [
                row[0] for row in self.spark.sql(f"SHOW PARTITIONS {staging}").collect()
            ]
        return {
            subfolder.partition("=")[2]: files.join(folder, subfolder)
            for subfolder in partition_dirs
        }

    def _base_name(self, commit: Commit) -> str:
        """Return a bucketed table name unique to the commit's partition folders, so no table is altered in use."""
        hash_input = repr([self.path, *_partitions(commit).values()])
        return f"{self.name}_{hashlib.sha256(hash_input.encode()).hexdigest()[:12]}"

    def _name(self, commit: Commit, previous: Commit | None = None) -> None:
        partition_col = identifier(self.layout.partition_column)
        key = identifier(self.layout.key)
        base_table = self.database.qualified(self._base_name(commit))
        self.database.create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {base_table} ({column_list(commit.schema)}, {partition_col} int) USING parquet"
            f" PARTITIONED BY ({partition_col}) CLUSTERED BY ({identifier(self.layout.bucket_column)})"
            f" INTO {commit.notes[_BUCKETS]} BUCKETS {location(self.spark, self.path)}"
        )
        partition_clauses = " ".join(
            f"PARTITION ({partition_col} = {value}) {location(self.spark, folder)}"
            for value, folder in _partitions(commit).items()
        )
        if partition_clauses:
            self.spark.sql(
                f"ALTER TABLE {base_table} ADD IF NOT EXISTS {partition_clauses}"
            )
        query = f"SELECT * FROM {base_table} stored"
        if _CHANGES in commit.folders:
            changes_table = identifier("parquet", commit.folders[_CHANGES])
            query += f" LEFT ANTI JOIN {changes_table} changed ON stored.{key} = changed.{key}"
            query += (
                f" UNION ALL SELECT {', '.join(map(identifier, commit.schema.names))},"
            )
            query += f" {self.layout.partition_sql} FROM {changes_table}"
        self.database.register_view(self.name, query)
        if previous and self._base_name(previous) != self._base_name(commit):
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self.database.qualified(self._base_name(previous))}"
            )


def _partitions(commit: Commit) -> dict[str, str]:
    return {
        value: folder
        for value, folder in sorted(commit.folders.items())
        if value != _CHANGES
    }
