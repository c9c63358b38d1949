"""Merge and aggregate the spans to remove from each document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from orderlake.operators.keys import broadcast_if_small
from orderlake.session import materialize_with_metric


def merged(spans_df: DataFrame, key_column: str) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `stop`) spans within each `key_column` group."""
    window = Window.partitionBy(key_column).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = when(col("start") > coalesce(prev_max_stop, lit(-1)), col("start"))
    runs_df = spans_df.withColumn("opens", run_start).select(
        key_column, F.max("opens").over(window).alias("start"), "stop"
    )
    return runs_df.groupBy(key_column, "start").agg(F.max("stop").alias("stop"))


def build_removal_lookup(spans_df: DataFrame, min_length: int = 1) -> DataFrame:
    """Materialize one row per `node`, with its sorted, merged spans of at least `min_length` in `removed`.

    The result gets a broadcast hint if the total span count is small.
    """
    by_node = (
        merged(spans_df, "node")
        .where(col("stop") - col("start") >= min_length)
        .groupBy("node")
    )
    removals_df = by_node.agg(
        sort_array(collect_list(struct("start", "stop"))).alias("removed")
    )
    return broadcast_if_small(
        *materialize_with_metric(
            removals_df, "spans", coalesce(F.sum(size("removed")), lit(0))
        )
    )
