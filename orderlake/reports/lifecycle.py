"""Order lifecycle reports, derived from the version history in Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    sequence,
    when,
)

from orderlake.functions.dates import seconds_between
from orderlake.functions.measures import is_open, coalesce_zero
from orderlake.functions.text import normalize_code
from orderlake.jobs import job
from orderlake.operators.ordered import previous_non_null, version_timeline
from orderlake.schemas import ORDERS
from orderlake.sources.bronze import Bronze


def status_changes(versions: DataFrame) -> DataFrame:
    """Return each order status transition, with the `seconds` spent in the previous status."""
    to_status = col("to_status")
    updated_at = col("updated_at")
    transitions = (
        version_timeline(versions, "order_id", ["status"])
        .with_columns({"to_status": normalize_code("status")})
        .where(to_status.isNotNull())
        .with_running(from_status=previous_non_null(to_status))
        .where(~to_status.eqNullSafe(col("from_status")))
        .with_running(since=previous_non_null(updated_at))
        .where(col("from_status").isNotNull())
    )
    seconds = seconds_between(col("since"), updated_at)
    return transitions.rows.select(
        "order_id", updated_at, "from_status", to_status, seconds.alias("seconds")
    )


@job
def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between order statuses, with the average hours spent in the previous status."""
    transitions = status_changes(Bronze.in_folder(spark, data_dir).read(ORDERS))
    # Averaging a decimal column rounds the result, so divide the exact sum instead.
    avg_hours = F.sum("seconds").cast("double") / count("*") / 3600
    return transitions.groupBy("from_status", "to_status").agg(
        count("*").alias("transitions"), avg_hours.alias("avg_hours")
    )


@job
def daily_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders opened and closed on each calendar day, and those still open at end of day.

    Dates range from the first to the last version with a status; versions with a null status are ignored.
    Open orders are a running sum of per-version deltas, which avoids exploding each order into one row per day.
    """
    open_flag = col("is_open")
    open_delta = col("is_open") - coalesce_zero("was_open")
    versions = (
        version_timeline(
            Bronze.in_folder(spark, data_dir).read(ORDERS), "order_id", ["status"]
        )
        .where(col("status").isNotNull())
        .with_columns({"is_open": is_open("status").cast("int")})
        .with_running(was_open=previous_non_null(open_flag))
    )
    daily_changes = versions.rows.groupBy(
        col("updated_at").cast("date").alias("full_date")
    ).agg(
        count_if(open_delta > 0).alias("opened"),
        count_if(open_delta < 0).alias("closed"),
    )
    # An unpartitioned window is safe here: the input has one row per day, regardless of order volume.
    date_window = Window.orderBy("full_date")
    day = col("full_date")
    open_count = F.sum(col("opened") - col("closed")).over(date_window)
    date_ranges = daily_changes.withColumns(
        {
            "open_orders": open_count,
            "until": coalesce(lead(day).over(date_window) - 1, day),
        }
    )
    return date_ranges.withColumn("each_day", explode(sequence(day, "until"))).select(
        col("each_day").alias("full_date"),
        *(
            when(col("each_day") == day, col(name)).otherwise(0).alias(name)
            for name in ("opened", "closed")
        ),
        "open_orders",
    )
