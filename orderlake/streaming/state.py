"""Incremental maintenance of stored aggregates.

Merging a micro-batch into a keyed state table yields before and after images for each changed key.
Downstream aggregates retract the before image and add the after image, so superseded versions no longer count.

A stream commits its tables from downstream to upstream. If it fails between commits, only upstream
tables are missing the batch, so a replay recomputes exactly the same changes from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import DataType

from orderlake.operators.keys import KeyFilter
from orderlake.operators.reshape import union_with_label
from orderlake.session import staged
from orderlake.sources.keyed import KeyedTable
from orderlake.sources.snapshots import SnapshotTable
from orderlake.streaming.base import MicroBatch

# Ids per range partition of a state table. A micro-batch reads only the partitions it affects.
IDS_PER_RANGE = 1_000_000

MergeFunctions = Mapping[str, Callable[[str], Column]]


def _merged(merges: MergeFunctions) -> list[Column]:
    return [merge_fn(name).alias(name) for name, merge_fn in merges.items()]


def _compute_changes(
    table: KeyedTable, incoming: DataFrame, merges: MergeFunctions
) -> DataFrame:
    existing = table.lookup(KeyFilter.of(incoming.select(*table.key))).select(
        *incoming.columns
    )
    grouped = union_with_label({True: existing, False: incoming}, "is_stored").groupBy(
        *table.key
    )
    before = F.max(when(col("is_stored"), struct(*merges)))
    changes = grouped.agg(
        before.alias("before"), struct(*_merged(merges)).alias("after")
    )
    return changes.where(~col("before").eqNullSafe(col("after")))


@contextmanager
def folding(
    table: KeyedTable, batch: MicroBatch, rows: DataFrame, merges: MergeFunctions
) -> Iterator[DataFrame]:
    """Yield the changes from merging `rows` into `table`, and commit them when the block exits successfully.

    Each change has the key, `before` (null for a new key) and `after`. `merges` maps each column to
    an aggregate function that can be reapplied to its own partial results, such as max or sum.
    """
    incoming = rows.groupBy(*table.key).agg(*_merged(merges))
    if table.exists():
        with staged(incoming), staged(
            _compute_changes(table, incoming, merges)
        ) as changes:
            yield changes
            if not batch.is_in(table):
                table.upsert(changes.select(*table.key, "after.*"), notes=batch.note)
    else:
        # The first batch may contain the full history, so read it back from the written files instead of caching it.
        with table.replacing(incoming, batch.note) as written:
            values = struct(*merges)
            yield written.select(
                *table.key,
                when(lit(False), values).alias("before"),
                values.alias("after"),
            )


def fold(
    table: KeyedTable, batch: MicroBatch, rows: DataFrame, merges: MergeFunctions
) -> None:
    """Merge `rows` into a state table that has no downstream consumers. See `folding`."""
    with folding(table, batch, rows, merges):
        pass


def to_signed_rows(changes: DataFrame) -> DataFrame:
    """Explode each change into a retraction of the old row, if any (`sign` -1), and the new row (`sign` 1)."""
    images = (
        struct(lit(sign).alias("sign"), col(name).alias("state"))
        for sign, name in ((-1, "before"), (1, "after"))
    )
    return (
        changes.select(inline(array(*images)))
        .where(col("state").isNotNull())
        .select("sign", "state.*")
    )


def add_to_totals(
    table: SnapshotTable,
    batch: MicroBatch,
    rows: DataFrame,
    keys: Sequence[str],
    sum_types: Mapping[str, DataType],
    derived_columns: Mapping[str, Column] | None = None,
) -> None:
    """Apply signed rows to a small table of sums grouped by `keys`, skipping batches already committed.

    The table tracks a non-null value count for each sum, so a sum reverts to null when its last value
    is retracted. A group is dropped when its last row is retracted.
    """
    if batch.is_in(table):
        return
    sign = col("sign").cast("long")
    count_cols = {name: f"_{name}_terms" for name in sum_types}
    deltas = rows.select(
        *keys,
        *(
            (sign * col(name)).cast(dtype).alias(name)
            for name, dtype in sum_types.items()
        ),
        *(
            when(col(name).isNotNull(), sign).alias(count_cols[name])
            for name in sum_types
        ),
        sign.alias("_rows"),
    )
    if table.exists():
        deltas = deltas.unionByName(table.read().select(*deltas.columns))
    totals = deltas.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in deltas.columns if name not in keys)
    )
    sums = {
        name: when(col(count_cols[name]) > 0, col(name).cast(dtype))
        for name, dtype in sum_types.items()
    }
    table.replace(
        totals.where(col("_rows") > 0)
        .withColumns(sums)
        .withColumns(derived_columns or {}),
        batch.note,
    )


def read_totals(table: SnapshotTable) -> DataFrame:
    """Read a table maintained by `add_to_totals`, excluding its internal columns."""
    totals = table.read()
    return totals.select(*(name for name in totals.columns if not name.startswith("_")))
