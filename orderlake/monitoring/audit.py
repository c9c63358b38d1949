"""Reports on the load audit table, which is passed in as a DataFrame, e.g. from `ControlStore.audit.read()`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, struct, when

from orderlake.functions.text import is_one_of, normalize_code
from orderlake.jobs import job
from orderlake.operators.ordered import OrderedGroups, max_before, sum_before
from orderlake.schemas import LOAD_AUDIT
from orderlake.sources.lake import read_table

_LOAD_ORDER = ("start_time", "audit_id")


def succeeded() -> Column:
    return is_one_of("status", "SUCCESS")


def extraction_windows(audit: DataFrame) -> DataFrame:
    """Return the successful loads that have both watermark bounds set."""
    return audit.where(succeeded()).dropna(subset=["watermark_from", "watermark_to"])


def summarize_loads(audit: DataFrame) -> DataFrame:
    """Return load counts, row totals of successful loads and the latest status for each source object."""

    def if_succeeded(column: str) -> Column:
        return when(succeeded(), col(column))

    return audit.groupBy("object_name").agg(
        count("*").alias("loads"),
        count_if(succeeded()).alias("succeeded"),
        count_if(is_one_of("status", "FAILED")).alias("failed"),
        F.sum(if_succeeded("rows_read")).alias("rows_read"),
        F.sum(if_succeeded("rows_written")).alias("rows_written"),
        F.max(if_succeeded("watermark_to")).alias("last_watermark"),
        count_if(succeeded() & (col("rows_read") != col("rows_written"))).alias(
            "uneven_loads"
        ),
        max_by(normalize_code("status"), struct(*_LOAD_ORDER)).alias("last_status"),
    )


def find_outages(audit: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive unsuccessful loads.

    Uses gaps-and-islands grouping: a streak and the successful load that ends it share the same count of
    prior successes.
    """
    is_unsuccessful = ~succeeded()
    sort_key = struct(*_LOAD_ORDER)
    prior_successes = sum_before(succeeded().cast("int"))
    loads = OrderedGroups.of(audit, "object_name", _LOAD_ORDER).with_running(
        stretch=prior_successes
    )
    streaks = loads.rows.groupBy("object_name", "stretch").agg(
        min_by("audit_id", sort_key).alias("first_audit_id"),
        F.min("start_time").alias("started_at"),
        count_if(is_unsuccessful).alias("bad_loads"),
        max_by(
            "error_message",
            when(is_unsuccessful & col("error_message").isNotNull(), sort_key),
        ).alias("last_error"),
        F.max(when(succeeded(), col("start_time"))).alias("recovered_at"),
    )
    return streaks.where(col("bad_loads") > 0).select(
        "first_audit_id",
        "object_name",
        "started_at",
        "bad_loads",
        "last_error",
        "recovered_at",
    )


def find_chain_breaks(audit: DataFrame) -> DataFrame:
    """Return the windows that start after (GAP) or before (OVERLAP) the high watermark of earlier loads."""
    window_start = col("watermark_from")
    high_watermark = col("covered_to")
    breaks = (
        OrderedGroups.of(extraction_windows(audit), "object_name", _LOAD_ORDER)
        .with_running(covered_to=max_before(col("watermark_to")))
        .where(window_start != high_watermark)
    )
    kind = when(window_start > high_watermark, "GAP").otherwise("OVERLAP")
    return breaks.rows.select(
        "audit_id", "object_name", kind.alias("kind"), high_watermark, window_start
    )


@job
def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the load audit per source object.

    A successful run does not guarantee that the data arrived. Watch for `uneven_loads` (loads whose read and
    written row counts differ) and a stale `last_watermark`.
    """
    return summarize_loads(read_table(spark, data_dir, LOAD_AUDIT))


@job
def load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each streak of failed or unfinished loads per source object, with its recovery time."""
    return find_outages(read_table(spark, data_dir, LOAD_AUDIT))


@job
def watermark_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps between watermark windows, which can cause missed or duplicated changes."""
    return find_chain_breaks(read_table(spark, data_dir, LOAD_AUDIT))
