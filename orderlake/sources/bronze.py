"""Bronze layer: the five raw source tables, including all versions, duplicates and invalid records."""

from __future__ import annotations

import zlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.functions.dates import time_literal
from orderlake.schemas import SOURCE_CONFIG, SOURCE_TABLES, VERSIONED_TABLES, TableSpec
from orderlake.session import collect_at_most
from orderlake.sources import files
from orderlake.sources.lake import CONTROL, Lake
from orderlake.sources.landing import folders_since
from orderlake.sources.parquet import (
    list_file_metadata,
    has_many_files,
    read_with_schema,
    require_inputs,
    require_listed_schemas,
    require_schema,
    table_path,
)
from orderlake.sources.snapshots import data_folder


def default_folder(spec: TableSpec) -> str:
    """Return a table's default landing path within the lake. The source config can override it."""
    return f"bronze/{spec.name}"


def external_table_name(spec: TableSpec) -> str:
    """Return the name of a Bronze table in the lake's database."""
    return f"ext_{spec.bronze_name}"


def versions_as_of(versions_df: DataFrame, moment: datetime) -> DataFrame:
    """Return the record versions with `updated_at` at or before `moment`."""
    return versions_df.where(col("updated_at") <= time_literal(moment))


@dataclass(frozen=True)
class Bronze:
    """Reader for the Bronze tables in `paths`, keyed by table name, optionally as of the timestamp `moment`.

    `loaded_by_time` lists the tables whose watermark column is `updated_at`. `ledger` is a directory that
    tracks which files have passed schema validation, so a large table's Parquet footers are read only once.
    """

    spark: SparkSession
    paths: Mapping[str, str]
    moment: datetime | None = None
    loaded_by_time: Collection[str] = ()
    ledger: str | None = None
    _checked: set[TableSpec] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Bronze:
        """Create a reader for the lake at `data_dir`, falling back to its `bronze_<name>.parquet` tables."""
        if lake := Lake.found_at(spark, data_dir):
            return cls.landed_in(lake)
        return cls(
            spark,
            {
                spec.name: table_path(data_dir, spec.bronze_name)
                for spec in SOURCE_TABLES
            },
        )

    @classmethod
    def landed_in(cls, lake: Lake) -> Bronze:
        """Create a reader for the tables ingested into `lake`, resolving paths from its source config."""
        folders = {spec.name: default_folder(spec) for spec in SOURCE_TABLES}
        config_table, sources = lake.snapshot_table(CONTROL, SOURCE_CONFIG.name), []
        if config_table.exists():
            config_df = config_table.read().where(col("object_name").isin(*folders))
            sources = collect_at_most(
                config_df, len(folders), "config rows for the shop's tables"
            )
        folders.update((source.object_name, source.target_path) for source in sources)
        paths = {
            name: data_folder(lake.spark, lake.path(folder))
            for name, folder in folders.items()
        }
        watermarked_tables = [
            source.object_name
            for source in sources
            if source.watermark_column == "updated_at"
        ]
        return cls(
            lake.spark,
            paths,
            loaded_by_time=watermarked_tables,
            ledger=lake.path(f"{CONTROL}/checked_files"),
        )

    def as_of(self, moment: datetime) -> Bronze:
        """Return a reader that excludes versions updated after `moment`. Snapshot tables are not filtered."""
        return replace(self, moment=moment)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, validating its files the first time this instance reads it."""
        return self._read(spec, [self.paths[spec.name]])

    def changed_since(self, spec: TableSpec, since: datetime) -> DataFrame:
        """Return rows updated at or after `since`, skipping batches with an earlier `updated_at` high watermark."""
        path = self.paths[spec.name]
        folders = (
            folders_since(self.spark, path, since)
            if spec.name in self.loaded_by_time
            else [path]
        )
        return self._read(spec, folders).where(col("updated_at") >= time_literal(since))

    def _read(self, spec: TableSpec, folders: Sequence[str]) -> DataFrame:
        if spec not in self._checked:
            self.check([spec])
        df = read_with_schema(self.spark, spec.schema, *folders)
        return (
            versions_as_of(df, self.moment)
            if self.moment and spec in VERSIONED_TABLES
            else df
        )

    def check(self, specs: Sequence[TableSpec], record: bool = False) -> None:
        """Raise if any table is missing, has no data files, or does not match its declared schema.

        Jobs that already write to the lake set `record` to add validated files to the ledger; others only read it.
        """
        require_inputs(self.spark, [self.paths[spec.name] for spec in specs])
        for spec in specs:
            if self.ledger and has_many_files(self.spark, self.paths[spec.name]):
                self._check_new_files(spec, record)
            else:
                require_schema(self.spark, self.paths[spec.name], spec.schema)
        self._checked.update(specs)

    def _check_new_files(self, spec: TableSpec, record: bool) -> None:
        """Validate files not in the ledger, matched by path, size and mtime. Each schema has its own ledger."""
        ledger_path = files.join(
            self.ledger, f"{spec.name}_{zlib.crc32(spec.schema.json().encode()):08x}"
        )
        new_df = list_file_metadata(self.spark, self.paths[spec.name])
        if files.exists(self.spark, ledger_path):
            new_df = new_df.join(
                read_with_schema(self.spark, new_df.schema, ledger_path),
                new_df.columns,
                "left_anti",
            )
        if not new_df.isEmpty():
            require_listed_schemas(new_df, spec.schema)
            if record:
                with files.new_folder(self.spark, ledger_path, "files") as entry_path:
                    new_df.hint("rebalance").write.parquet(entry_path)
