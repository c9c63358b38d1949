"""Salted row numbering for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

SALT_BUCKETS = 4096


def number_rows_within_group(
    df: DataFrame, group_column: str, key_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add `output_column` with consecutive zero-based row numbers within each non-null group.

    Rows are salted by a hash of `key_columns`. Each salt bucket is numbered independently, so only a group's
    bucket counts are shuffled to a single task. The order is arbitrary but independent of partitioning.
    `df` is scanned twice.
    """
    salted = df.withColumn("_lane", pmod(xxhash64(*key_columns), lit(SALT_BUCKETS)))
    running_total = F.sum("count").over(
        Window.partitionBy(group_column).orderBy("_lane")
    )
    bucket_counts = salted.groupBy(group_column, "_lane").count()
    bucket_offsets = bucket_counts.select(
        group_column, "_lane", (running_total - col("count")).alias("_start")
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy(group_column, "_lane").orderBy(*key_columns)
        )
        - 1
    )
    return salted.join(bucket_offsets, [group_column, "_lane"]).select(
        *df.columns, (col("_start") + index_in_bucket).alias(output_column)
    )
