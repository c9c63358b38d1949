"""Business defaults and tuning options read from the Spark session configuration."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

# Jobs take the run time as an argument instead of reading the system clock, so reruns are deterministic.
# This is the default reporting date when the caller does not provide one.
DEFAULT_RUN_TIME = datetime(2026, 7, 1)
DEFAULT_LOOKBACK = timedelta(days=1)
DEFAULT_SEED = 42
CALENDAR_YEARS = range(2025, 2027)

FACT_BUCKETS = "spark.orderlake.factBuckets"
HOT_KEY_MIN_ROWS = "spark.orderlake.hotKeyMinRows"
BROADCAST_MAX_ROWS = "spark.orderlake.broadcastMaxRows"
REWRITE_MIN_ROWS = "spark.orderlake.rewriteMinRows"
GROUPED_ROWS_PER_TASK = "spark.orderlake.groupedRowsPerTask"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def fact_buckets(spark: SparkSession) -> int:
    """Return the bucket count for a new fact table. 0 means derive it from the table size."""
    return int(spark.conf.get(FACT_BUCKETS, "0"))


def hot_key_min_rows(spark: SparkSession) -> int:
    """Return the minimum row count for a hot key. Fewer rows fit in one task, regardless of skew."""
    return int(spark.conf.get(HOT_KEY_MIN_ROWS, "50000"))


def broadcast_max_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow DataFrame, such as a set of keys."""
    return int(spark.conf.get(BROADCAST_MAX_ROWS, "2000000"))


def rewrite_min_rows(spark: SparkSession) -> int:
    """Return the minimum changed row count for a partition rewrite. Fewer changes add negligible read overhead."""
    return int(spark.conf.get(REWRITE_MIN_ROWS, "50000"))


def grouped_rows_per_task(spark: SparkSession) -> int:
    """Return the target rows per task for aggregations that hold nearly all input rows in memory."""
    return int(spark.conf.get(GROUPED_ROWS_PER_TASK, "500000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
