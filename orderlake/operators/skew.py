"""Skew handling: detect hot keys, and join or aggregate on them without straggler tasks."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from orderlake import settings

# A sketch that tracks n values has an error of at most 3.5 / n of the row count. Tracking
# _TRACKED_PER_RESULT / min_share values keeps the error below a quarter of min_share.
_TRACKED_PER_RESULT = 16
_SKETCH_MERGE_PARTITIONS = 256
_HOT_SHARE_RANGE = (0.0001, 0.01)
_SALTS_PER_TASK = 8

# Maps each hot key value to its fraction of the rows.
HotKeys = Mapping[Hashable, float]


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return `value`, `est_rows` and `table_rows` for values with an estimated row share of at least `min_share`.

    Only fixed-size sketches are shuffled. They are merged in two stages, so no single task receives them all.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = lit(math.ceil(_TRACKED_PER_RESULT / min_share))
    sketches = df.groupBy(
        pmod(spark_partition_id(), lit(_SKETCH_MERGE_PARTITIONS)).alias("merger")
    ).agg(
        call_function("approx_top_k_accumulate", col(column), max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("table_rows"),
    )
    # Group by a constant so an empty table yields no rows; combining zero sketches would fail.
    merged = sketches.groupBy(lit(column).alias("column")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("table_rows").alias("table_rows"),
    )
    top_values = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    estimates = merged.select(
        inline(top_values).alias("value", "est_rows"), "table_rows"
    )
    return estimates.where(col("est_rows") >= col("table_rows") * min_share)


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Return the values of `key` that would overload a shuffle task. The sketch bounds the result size."""
    spark = df.sparkSession
    lower_bound, upper_bound = _HOT_SHARE_RANGE
    min_share = min(
        max(1 / settings.shuffle_partitions(spark), lower_bound), upper_bound
    )
    hot_df = frequent_values(df, key, min_share).where(
        col("est_rows") >= settings.hot_key_min_rows(spark)
    )
    return {row.value: row.est_rows / row.table_rows for row in hot_df.collect()}


def null_safe_isin(key: str, values: Collection) -> Column:
    """Like `isin`, but a null among the values matches null keys."""
    in_values = col(key).isin([value for value in values if value is not None])
    return in_values | col(key).isNull() if None in values else in_values


def split_for_grouping(df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Split a materialized `df` with mostly unique keys into key-disjoint DataFrames to aggregate separately.

    Spark sizes shuffle partitions by compressed bytes, which can put ten million groups in one task, so
    this repartitions by key based on the row count. Hot-key rows are returned as a second DataFrame without
    repartitioning, leaving the aggregation to reduce or redistribute them in its own shuffle.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    min_partitions = math.ceil(df.count() / settings.grouped_rows_per_task(spark))
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    hot = (
        find_hot_keys(df.select(key_hash.alias("key_hash")), "key_hash")
        if min_partitions > 1
        else {}
    )
    if not hot:
        return [df.repartition(num_partitions, *keys)]
    is_hot = key_hash.isin(*hot)
    return [df.where(~is_hot).repartition(num_partitions, *keys), df.where(is_hot)]


def group_keys_by_salt_count(spark: SparkSession, hot: HotKeys) -> dict[int, list]:
    """Group hot keys by the salt count needed to keep each salt bucket well below the average partition size.

    Salt counts scale with each key's row share, so their total is a small multiple of the partition count.
    """
    groups = defaultdict(list)
    num_partitions = settings.shuffle_partitions(spark)
    for value, share in hot.items():
        min_salts = math.ceil(_SALTS_PER_TASK * share * num_partitions)
        groups[1 << (min_salts - 1).bit_length()].append(value)
    return dict(groups)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str, hot: HotKeys
) -> DataFrame:
    """Join a large `df` to a `lookup` that is unique on `key`, salting the `hot` keys to spread them across tasks.

    Hot-key rows are salted and the matching lookup row is replicated once per salt. The salt hashes the row
    and its partition id, so exact duplicates are also distributed and a recomputed task gets the same salts.
    `how` must be inner, left, left_semi or left_anti.
    """
    if not hot:
        return df.join(lookup, key, how)
    groups = group_keys_by_salt_count(df.sparkSession, hot)
    num_salts = coalesce(
        *(when(null_safe_isin(key, values), count) for count, values in groups.items()),
        lit(1),
    )
    salted = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def lookup_join(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join a large `df` to a narrow, materialized `lookup` that is unique on `key`.

    Counts the lookup and broadcasts it if it is small enough, to avoid shuffling `df`. Otherwise falls back
    to a salted join.
    """
    if lookup.count() <= settings.broadcast_max_rows(df.sparkSession):
        return df.join(broadcast(lookup), key, how)
    return salted_join(df, lookup, key, how, find_hot_keys(df, key))


def adaptive_skew_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Join a large `df` to a `lookup` so that adaptive query execution (AQE) can split skewed partitions.

    AQE only does so when both sides read directly from a shuffle, which Spark skips for a lookup that was just
    aggregated by `key`. Null-safe equality hashes the join key differently, which forces that shuffle.
    """
    non_key_columns = [name for name in df.columns if name != key]
    non_null_lookup = lookup.where(col(key).isNotNull()).withColumnRenamed(key, "_key")
    return (
        df.select(key, *non_key_columns)
        .join(non_null_lookup, col(key).eqNullSafe(col("_key")), how)
        .drop("_key")
    )
