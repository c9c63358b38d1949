"""Judging by which column the sales fact is best distributed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from orderlake.jobs import job
from orderlake.sources.partitioned import bucket_of
from orderlake.warehouse.star import Star

CANDIDATE_COLUMNS = ("customer_id", "order_id", "date_key")


def measure_bucket_skew(
    df: DataFrame, columns: Sequence[str], buckets: int
) -> DataFrame:
    """Measure how evenly each column would distribute rows across hash buckets, in a single pass.

    `skew` is the ratio of the largest bucket to the mean bucket size, which estimates its task's relative runtime.
    """
    structs = (
        struct(lit(name).alias("key_column"), bucket_of(name, buckets).alias("bucket"))
        for name in columns
    )
    bucket_sizes = (
        df.select(inline(array(*structs))).groupBy("key_column", "bucket").count()
    )
    return bucket_sizes.groupBy("key_column").agg(
        F.sum("count").alias("row_count"),
        (buckets - count("*")).alias("empty_buckets"),
        F.max("count").alias("fullest_bucket_rows"),
        (F.max("count") * buckets / F.sum("count")).alias("skew"),
    )


@job
def fact_distribution_skew(
    spark: SparkSession, data_dir: str, *, buckets: int = 64
) -> DataFrame:
    """Compare how evenly the sales fact would fill hash buckets by customer, by order and by day."""
    return measure_bucket_skew(
        Star.over(spark, data_dir).sales(), CANDIDATE_COLUMNS, buckets
    )
