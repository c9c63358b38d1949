"""MERGE (upsert) for tables without native support for it.

A matched row takes the `update` columns from the source, including nulls, and keeps its other columns. An
unmatched source row is inserted with all its columns, and nothing is deleted. Both sides must be unique on `key`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, max_by, min_by, struct


def _join_target_and_source(
    target: DataFrame, source: DataFrame, key: str, how: str
) -> DataFrame:
    """Join each key's target (`stored`) and source (`staged`) row. Structs distinguish missing from all-null rows."""
    row = struct(*(name for name in target.columns if name != key))
    return source.select(key, row.alias("staged")).join(
        target.select(key, row.alias("stored")), key, how
    )


def _merged_columns(
    columns: Sequence[str], key: str, update: Sequence[str]
) -> dict[str, Column]:
    prefer_source = coalesce("staged", "stored")
    prefer_target = coalesce("stored", "staged")
    return {
        name: (prefer_source if name in update else prefer_target)[name]
        for name in columns
        if name != key
    }


def merge_upsert(
    target: DataFrame, source: DataFrame, key: str, update: Sequence[str]
) -> DataFrame:
    """Return all rows of `target` after upserting `source` into it."""
    merged = _join_target_and_source(target, source, key, "full").withColumns(
        _merged_columns(target.columns, key, update)
    )
    return merged.select(*target.columns)


def combine_sources(
    sources: DataFrame, key: str, update: Sequence[str], turn: str
) -> DataFrame:
    """Collapse unioned sources into one that is equivalent to merging them in order of the sequence column `turn`."""
    row = struct(*sources.columns)
    first_and_last = sources.groupBy(key).agg(
        min_by(row, turn).alias("stored"), max_by(row, turn).alias("staged")
    )
    return first_and_last.withColumns(
        _merged_columns(sources.columns, key, update)
    ).select(*sources.columns)


def merge_changes(
    target: DataFrame, source: DataFrame, key: str, update: Sequence[str]
) -> DataFrame:
    """Return only the rows that the merge inserts or changes. Merging the same source again returns no rows."""
    values = _merged_columns(target.columns, key, update)
    merged = _join_target_and_source(target, source, key, "left").withColumns(values)
    return merged.where(~struct(*values).eqNullSafe(col("stored"))).select(
        *target.columns
    )
