"""Deduplicate records to the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orderlake.functions.quoting import identifier


def version_order_columns(
    columns: Sequence[str],
    keys: Sequence[str],
    time_column: str = "updated_at",
    needed: Sequence[str] | None = None,
) -> list[str]:
    """Return the sort columns for a key's versions: `time_column`, then the other non-key columns in table order.

    Breaking ties on row content makes the result independent of row order and partitioning. Columns after
    the last `needed` one are omitted, since they only order rows that match on every needed column.
    """
    sort_columns = [
        name for name in dict.fromkeys([time_column, *columns]) if name not in keys
    ]
    while needed is not None and sort_columns and sort_columns[-1] not in needed:
        sort_columns.pop()
    return sort_columns


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str = "updated_at",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest row per key by `version_order_columns` (nulls lowest), selecting `columns` (default: all).

    Uses an aggregate rather than a window, so each task reduces a key to one row before the shuffle.
    """
    columns = columns or df.columns
    version_fields = ", ".join(
        map(identifier, version_order_columns(df.columns, keys, time_column, columns))
    )
    latest = df.groupBy(*keys).agg(expr(f"max(struct({version_fields})) AS _latest"))
    return latest.selectExpr(
        *(
            identifier(name) if name in keys else identifier("_latest", name)
            for name in columns
        )
    )
