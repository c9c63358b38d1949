"""Updatable operational tables that hold the latest raw row of each record and can serve as a load source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, xxhash64

from orderlake.errors import DuplicateKeyError
from orderlake.operators.keys import KeyFilter
from orderlake.operators.versions import latest_per_key
from orderlake.schemas import TableSpec
from orderlake.session import materialize_with_metric
from orderlake.sources.bronze import Bronze
from orderlake.sources.extract import ChangeWindow, Source
from orderlake.sources.keyed import KeyedTable
from orderlake.sources.lake import Lake


def stored_table(lake: Lake, spec: TableSpec) -> KeyedTable:
    return lake.keyed_table("operations", spec.name, spec.key)


def _require_no_id_collision(
    untracked: DataFrame, incoming: DataFrame, key: str
) -> None:
    """Raise if an untracked stored row is not in Bronze. Rows that are may be left by an interrupted sync."""
    if collision := untracked.subtract(incoming).first():
        raise DuplicateKeyError(
            f"{key} {collision[key]} was given out here and by the source"
        )


def operational_table(lake: Lake, spec: TableSpec, bronze: Bronze) -> KeyedTable:
    """Sync the lake's updatable copy of a source table with Bronze and return it.

    A record's latest version is upserted if it is new since the last sync, unless the stored row has a later
    `updated_at`. Hashes of the synced versions are tracked in a separate table, because local updates modify
    the stored rows. Raises `DuplicateKeyError` if Bronze contains an id that was first issued locally.
    An interrupted sync is safe to retry.
    """
    table = stored_table(lake, spec)
    sync_state = lake.keyed_table("operations", f"{spec.name}_versions_taken", spec.key)
    versions = bronze.read(spec)
    latest = latest_per_key(versions, [spec.key])
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*spec.columns, *map(isnull, spec.columns))
    if not sync_state.exists():
        if not table.exists():
            table.replace(latest)
        sync_state.replace(table.read().select(spec.key, row_hash.alias("taken")))
        return table

    changes = latest.join(sync_state.read(), spec.key, "left").where(
        ~row_hash.eqNullSafe(col("taken"))
    )
    changes, change_count = materialize_with_metric(changes, "gained", count("*"))
    if change_count:
        key_filter = KeyFilter.of(changes.select(spec.key))
        stored = table.lookup(key_filter)
        untracked = stored.join(changes.where(isnull("taken")), spec.key, "left_semi")
        _require_no_id_collision(
            untracked.select(*spec.columns), key_filter.narrow(versions), spec.key
        )
        joined = changes.join(
            stored.select(spec.key, col("updated_at").alias("stored_at")),
            spec.key,
            "left",
        )
        table.upsert(
            joined.where("stored_at IS NULL OR updated_at >= stored_at").select(
                *spec.columns
            )
        )
        sync_state.upsert(changes.select(spec.key, row_hash.alias("taken")))
    return table


@dataclass(frozen=True)
class OperationalSource:
    """A source that reads from the lake's operational tables and falls back to `others` for all other tables."""

    lake: Lake
    others: Source

    def extract(
        self, table: str, spec: TableSpec | None, window: ChangeWindow | None
    ) -> DataFrame:
        if spec is None or not stored_table(self.lake, spec).exists():
            return self.others.extract(table, spec, window)
        df = stored_table(self.lake, spec).read()
        return window.of(df) if window else df
