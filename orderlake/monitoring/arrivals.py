"""Freshness and reconciliation checks of incrementally loaded tables against the loader's recorded state."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hour,
    lag,
    lit,
    stack,
    struct,
)

from orderlake.functions.dates import seconds_between, time_literal
from orderlake.ingestion.control import mark_of
from orderlake.jobs import job
from orderlake.monitoring.audit import extraction_windows
from orderlake.operators.keys import materialize_lookup
from orderlake.operators.ordered import OrderedGroups, sum_before
from orderlake.operators.reshape import row_counts, union_with_label
from orderlake.schemas import LOAD_AUDIT, TIME, VERSIONED_TABLES, WATERMARKS, TableSpec
from orderlake.session import run_concurrently
from orderlake.settings import DEFAULT_RUN_TIME
from orderlake.sources.bronze import Bronze
from orderlake.sources.extract import ChangeWindow, ParquetSource, Source
from orderlake.sources.lake import Lake, read_table


@job
def recent_change_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    lookback: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Count the records in each incrementally loaded table that changed since the start of the lookback window."""
    bronze = Bronze.in_folder(spark, data_dir)
    since = run_time - lookback
    changed_keys = {
        spec.name: bronze.changed_since(spec, since).select(spec.key).distinct()
        for spec in VERSIONED_TABLES
    }
    return row_counts(changed_keys, "changed")


def waiting_changes(
    source: Source, table: str, spec: TableSpec, marks: DataFrame, run_time: datetime
) -> DataFrame:
    """Return a one-row summary of a source table's pending changes and watermark lag as of `run_time`."""
    watermark = mark_of(marks, spec.name)
    return source.extract(
        table, spec, ChangeWindow("updated_at", watermark, run_time)
    ).agg(
        time_literal(watermark).alias("last_watermark"),
        (
            seconds_between(time_literal(watermark), time_literal(run_time)).cast(
                "double"
            )
            / 3600
        ).alias("hours_behind"),
        count("*").alias("waiting_rows"),
        F.min("updated_at").alias("oldest_change"),
    )


@job
def extraction_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Report each incremental source's backlog since its watermark, without loading any data.

    Source tables are read from `data_dir`. Watermarks are read from `lake` if given, otherwise from `data_dir`.
    """
    source = ParquetSource(spark, data_dir)
    watermarks = read_table(spark, lake.root if lake else data_dir, WATERMARKS)
    checks = {
        spec.name: partial(
            waiting_changes, source, spec.bronze_name, spec, watermarks, run_time
        )
        for spec in VERSIONED_TABLES
    }
    return union_with_label(
        dict(zip(checks, run_concurrently(spark, checks.values()))), "object_name"
    )


def _count_by_boundary(timestamps: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Count timestamps by the first boundary at or after them in the same hour, falling back to the hour's end.

    This bucketing never moves a timestamp across a boundary, and yields about one row per boundary plus one per hour.
    """
    span, time = col("span"), col("time")
    hour_end = time.cast("date").cast(TIME) + (hour(time) + 1) * lit(timedelta(hours=1))
    hour_keys = ["object_name", "hour_end"]
    previous_boundary = lag(time).over(Window.partitionBy(*hour_keys).orderBy(time))
    span_ends = boundaries.select(
        "object_name", time, hour_end.alias("hour_end")
    ).distinct()
    spans = materialize_lookup(
        span_ends.select(
            struct(*hour_keys, previous_boundary.alias("after"), time).alias("span")
        ),
        "window_spans",
    )
    join_condition = [
        *(col(name) == span[name] for name in hour_keys),
        span["after"].isNull() | (time > span["after"]),
        time <= span["time"],
    ]
    joined = timestamps.withColumn("hour_end", hour_end).join(
        spans, join_condition, "left"
    )
    return joined.groupBy(
        "object_name", coalesce(span["time"], "hour_end").alias("time")
    ).count()


def count_in_windows(windows: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Add `landed_rows`, the number of `timestamps` (`object_name`, `time`) within each audit window.

    It is computed as the running count at the window's end minus the running count at its start, so each
    timestamp is processed only once even when windows overlap.
    """
    endpoints = stack(lit(2), "watermark_from", lit(-1), "watermark_to", lit(1)).alias(
        "time", "sign"
    )
    boundaries = windows.select("audit_id", "object_name", endpoints)
    counts = _count_by_boundary(timestamps, boundaries)
    # Count rows have a null audit id, so they sort before boundaries at the same time and are included in their totals.
    timeline = OrderedGroups.of(
        boundaries.unionByName(counts, allowMissingColumns=True),
        "object_name",
        ["time", "audit_id", "sign"],
        like=boundaries,
    ).with_running(so_far=sum_before(col("count")))
    landed_rows = greatest(F.sum(col("sign") * col("so_far")), lit(0))
    return windows.join(
        timeline.rows.groupBy("audit_id").agg(landed_rows.alias("landed_rows")),
        "audit_id",
    )


def unreconciled_windows(audit: DataFrame, bronze: Bronze) -> DataFrame:
    """Return incremental loads whose reported row count differs from the distinct Bronze row count in their window."""
    timestamps_by_table = {
        spec.name: bronze.read(spec).distinct().select(col("updated_at").alias("time"))
        for spec in VERSIONED_TABLES
    }
    windows = extraction_windows(audit).where(
        col("object_name").isin(*timestamps_by_table)
    )
    window_counts = count_in_windows(
        windows, union_with_label(timestamps_by_table, "object_name")
    )
    return window_counts.where(
        ~col("rows_written").eqNullSafe(col("landed_rows"))
    ).select(
        "audit_id",
        "object_name",
        "watermark_from",
        "watermark_to",
        "rows_written",
        "landed_rows",
    )


@job
def audit_window_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each incremental load's reported row count with the Bronze rows in its window.

    Only mismatches are returned. Bronze rows are deduplicated first, so retries do not inflate the count.
    """
    return unreconciled_windows(
        read_table(spark, data_dir, LOAD_AUDIT), Bronze.in_folder(spark, data_dir)
    )
