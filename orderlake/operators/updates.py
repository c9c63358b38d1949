"""UPDATE and INSERT as DataFrame transformations that return the rows to write."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from orderlake.functions.dates import time_literal
from orderlake.operators.sampling import top_rows
from orderlake.schemas import Field, TableSpec

Assignments = Mapping[str, Column]


def stamped(run_time: datetime, **assignments: Column) -> Assignments:
    """Add `updated_at` to the assignments so that incremental loads pick up the change."""
    return {**assignments, "updated_at": time_literal(run_time)}


def update_where(
    df: DataFrame, condition: Column, assignments: Assignments
) -> DataFrame:
    """Return the matching rows, updated. All assignments are evaluated against the original values."""
    return df.where(condition).withColumns(dict(assignments))


def update_first(
    df: DataFrame,
    condition: Column,
    order_by: Sequence[str],
    batches: Sequence[tuple[int, Assignments]],
) -> DataFrame:
    """Update a limited number of matching rows, applying each `(n, assignments)` batch to the next `n` in order."""
    end_ranks = list(accumulate(count for count, _ in batches))

    def build_update_expr(name: str) -> Column:
        value = col(name)
        for end_rank, (_, assignments) in reversed(list(zip(end_ranks, batches))):
            value = when(
                col("_turn") <= end_rank, assignments.get(name, col(name))
            ).otherwise(value)
        return value.alias(name)

    return top_rows(df.where(condition), end_ranks[-1], order_by, "_turn").select(
        *map(build_update_expr, df.columns)
    )


def with_defaults(
    df: DataFrame, spec: TableSpec, run_time: datetime | None = None
) -> DataFrame:
    """Conform `df` to the table schema, filling missing columns with their declared defaults."""

    def resolve_column(field: Field) -> Column:
        if field.name in df.columns:
            return col(field.name)
        if field.stamped and run_time:
            return time_literal(run_time)
        if field.default is None and field.required:
            raise ValueError(f"{spec.name}.{field.name} is required and has no default")
        return lit(field.default)

    return df.select(
        *(
            resolve_column(field).cast(field.type).alias(field.name)
            for field in spec.fields
        )
    )
