"""Running aggregates over ordered groups of any size.

A window function processes each group in one task, which does not scale to a whole table or a hot key with
a third of its rows. This module range-partitions such groups into slices at quantiles of their sort order.
Windows run within each slice, and a small table with one row per slice carries the running aggregate across
slice boundaries. Results are exact for any boundaries, and groups that are not hot need only one plain window.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from orderlake import settings
from orderlake.functions.dates import epoch_seconds
from orderlake.operators.keys import broadcast_if_small
from orderlake.operators.skew import find_hot_keys, null_safe_isin
from orderlake.operators.versions import latest_per_key

_SLICE = "_slice"
_SLICES_PER_PARTITION = 4
_MAX_UNSAMPLED_SLICES = 1024
_SAMPLES_PER_SLICE = 50
_LOWEST = -sys.float_info.max


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding the current row, or over those following it if `backward`.

    `fold` is the window aggregate. `total` aggregates a whole slice given the value and the sort order, and
    `combine` merges the result within a slice with the one carried over from other slices.
    """

    value: Column
    fold: Callable[[Column], Column]
    total: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def _nearest_non_null(
    value: Column, agg_fn: Callable[[Column, Column], Column], backward: bool
) -> RunningAggregate:
    return RunningAggregate(
        value,
        fold=lambda values: last(values, ignorenulls=True),
        total=lambda values, order_by: agg_fn(
            values, when(values.isNotNull(), order_by)
        ),
        combine=coalesce,
        backward=backward,
    )


def previous_non_null(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value in the preceding rows."""
    return _nearest_non_null(value, max_by, backward=False)


def next_non_null(value: Column) -> RunningAggregate:
    """Return an aggregate for the first non-null value in the following rows."""
    return _nearest_non_null(value, min_by, backward=True)


def max_before(value: Column) -> RunningAggregate:
    """Return the running maximum over the preceding rows."""
    return RunningAggregate(value, F.max, lambda values, _: F.max(values), greatest)


def sum_before(value: Column) -> RunningAggregate:
    """Return the running sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        value,
        fold=F.sum,
        total=lambda values, _: F.sum(values),
        combine=lambda slice_sum, offset: coalesce(slice_sum, lit(0))
        + coalesce(offset, lit(0)),
    )


def _sort_position(df: DataFrame, column: str) -> Column:
    """Map a numeric or timestamp column monotonically to a double, with nulls first."""
    is_timestamp = isinstance(df.schema[column].dataType, TimestampNTZType)
    return coalesce(
        (epoch_seconds(col(column)) if is_timestamp else col(column)).cast("double"),
        lit(_LOWEST),
    )


def _quantiles(df: DataFrame, position: Column, num_slices: int) -> list[float]:
    """Estimate boundaries for equal-sized slices. Many slices use a sample, as per-task summaries would be large."""
    positions = df.select(position.alias("position"))
    if num_slices > _MAX_UNSAMPLED_SLICES:
        positions = positions.sample(
            min(_SAMPLES_PER_SLICE * num_slices / max(positions.count(), 1), 1.0),
            seed=0,
        )
    return positions.approxQuantile(
        "position", [n / num_slices for n in range(1, num_slices)], 0.5 / num_slices
    )


def _with_slices(
    df: DataFrame, reference: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add slice ids that follow the sort order and would split `reference` evenly; also return the slice count.

    If one value of the first sort column spans several slices, its rows are subdivided by the next column.
    """
    position = _sort_position(df, order_by[0])
    target_slices = _SLICES_PER_PARTITION * settings.shuffle_partitions(df.sparkSession)
    bounds = Counter(_quantiles(reference, position, target_slices))
    hot_values = [bound for bound, occurrences in bounds.items() if occurrences > 1]
    fields = [col("_bucket")]
    num_slices = len(bounds) + 1
    if hot_values and order_by[1:] and order_by[1] in reference.columns:
        is_hot_value = position.isin(hot_values)
        df, num_subslices = _with_slices(
            df, reference.where(is_hot_value), order_by[1:]
        )
        # A bucket starts at its lower bound, so the hot value sorts before the bucket's other rows.
        fields += [~is_hot_value, when(is_hot_value, struct(order_by[0], _SLICE))]
        num_slices += len(hot_values) * num_subslices
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(bounds or [0.0]), math.inf],
        inputCol="_at",
        outputCol="_bucket",
    )
    bucketed = bucketizer.transform(df.withColumn("_at", position))
    return (
        bucketed.withColumn(_SLICE, struct(*fields) if fields[1:] else fields[0]).drop(
            "_at", "_bucket"
        ),
        num_slices,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a key, or all in one group, and ordered by columns that are unique within a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: Column
    slices: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str | None,
        order_by: Sequence[str],
        like: DataFrame | None = None,
        hot: Collection | None = None,
    ) -> OrderedGroups:
        """Range-partition the hot groups into slices by `order_by`, whose columns must be numeric or timestamps.

        Slice boundaries, and the `hot` keys unless provided, are estimated from `like` if it is given: a table
        that is cheaper to scan than `df` and has the same distribution of the key and the first sort column.
        """
        reference = df if like is None else like
        if hot is None:
            hot = find_hot_keys(reference, key) if key else [None]
        keys = [key] if key else []
        if not hot:
            return cls(df.withColumn(_SLICE, lit(0)), keys, order_by, lit(False), 0)
        is_hot = null_safe_isin(key, hot) if key else lit(True)
        sliced, num_slices = _with_slices(df, reference.where(is_hot), order_by)
        return cls(
            sliced.withColumn(_SLICE, when(is_hot, col(_SLICE))),
            keys,
            order_by,
            is_hot,
            len(hot) * num_slices,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. They stay in their slices, so further running aggregates need no extra shuffle."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, columns: Mapping[str, Column]) -> OrderedGroups:
        """Add or replace columns other than the key and sort columns."""
        return replace(self, sliced=self.sliced.withColumns(dict(columns)))

    def with_running(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add running aggregates as new columns."""
        within_slice = {
            name: agg.fold(agg.value).over(
                _preceding_rows_window([*self.keys, _SLICE], self.order, agg)
            )
            for name, agg in columns.items()
        }
        df = self.sliced.withColumns(within_slice)
        if self.slices:
            same_slice = [
                col(name).eqNullSafe(col("_carried")[name])
                for name in [*self.keys, _SLICE]
            ]
            df = df.join(
                broadcast_if_small(self._carried(columns), self.slices),
                same_slice,
                "left",
            )
        combined = {
            name: agg.combine(
                col(name), col("_carried")[name] if self.slices else lit(None)
            )
            for name, agg in columns.items()
        }
        return replace(self, sliced=df.withColumns(combined).drop("_carried"))

    def _carried(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """Return one row per slice of a hot group, with the running aggregates carried over into that slice."""
        sort_key = struct(*self.order)
        totals = (
            self.sliced.where(self.is_cut)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    agg.total(agg.value, sort_key).alias(name)
                    for name, agg in columns.items()
                )
            )
        )
        carry_over = [
            agg.fold(col(name))
            .over(_preceding_rows_window(self.keys, [_SLICE], agg))
            .alias(name)
            for name, agg in columns.items()
        ]
        return totals.select(struct(*self.keys, _SLICE, *carry_over).alias("_carried"))


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str], agg: RunningAggregate
) -> WindowSpec:
    direction = desc if agg.backward else asc
    window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def version_timeline(
    versions: DataFrame, key: str, columns: Sequence[str], ts_col: str = "updated_at"
) -> OrderedGroups:
    """Return each key's versions in time order, keeping `columns` from the latest row for each timestamp.

    Without hot keys, one shuffle by key serves both deduplication and ordering. With hot keys, duplicates
    are reduced map-side before any shuffle.
    """
    hot_keys = find_hot_keys(versions, key)
    deduped = latest_per_key(
        versions if hot_keys else versions.repartition(key),
        [key, ts_col],
        ts_col,
        [key, ts_col, *columns],
    )
    return OrderedGroups.of(deduped, key, [ts_col], like=versions, hot=hot_keys)


def number_rows(
    df: DataFrame, order_by: str, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start` across the whole table, ordered by the unique column `order_by`."""
    numbered = OrderedGroups.of(df, None, [order_by]).with_running(
        **{output_col: sum_before(lit(1))}
    )
    return numbered.rows.withColumn(output_col, col(output_col) + start)


def rank_descending(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank within its `key`, as in SQL RANK. `value_col` must not contain nulls.

    Ties are aggregated before sorting, so that many equal values do not skew a single slice.
    """
    join_key = struct(key, value_col)
    counts = df.groupBy(key, value_col).count().withColumn("_reversed", -col(value_col))
    reference = df.select(key, (-col(value_col)).alias("_reversed"))
    cumulative = OrderedGroups.of(counts, key, ["_reversed"], reference).with_running(
        _ahead=sum_before(col("count"))
    )
    ranks = cumulative.rows.select(
        join_key.alias("_place"), (col("_ahead") + 1).cast("int").alias(output_col)
    )
    return (
        df.withColumn("_place", join_key).join(ranks, "_place", "left").drop("_place")
    )
