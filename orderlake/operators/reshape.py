"""Operators that explode, union or count rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from orderlake import settings

_COPIES_PER_BLOCK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames that have the same columns, with each one's name in a leading `label_col` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_counts(
    tables: Mapping[str, DataFrame], output_col: str = "row_count"
) -> DataFrame:
    """Return one row count per table, with the table name in `tbl`. Empty tables have a count of 0."""
    return union_with_label(
        {table: df.agg(count("*").alias(output_col)) for table, df in tables.items()},
        "tbl",
    )


def dense_grid(df: DataFrame, **axes: Iterable) -> DataFrame:
    """Return the Cartesian product of `df` and the axes, which are short lists of constants."""
    for name, values in axes.items():
        df = df.withColumn(name, explode(lit(list(values))))
    return df


def repeat_rows(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1. Rows with a count below 1 are dropped.

    Rows with a large count are first split into blocks and repartitioned across the cluster, since their
    copies would not fit in a single array or task.
    """
    copies, first = col(count_col), col("_first")
    single_block = df.where(copies.between(1, _COPIES_PER_BLOCK)).withColumn(
        "_first", lit(1)
    )
    multi_block = (
        df.where(copies > _COPIES_PER_BLOCK)
        .withColumn("_first", explode(sequence(lit(1), copies, lit(_COPIES_PER_BLOCK))))
        .repartition(
            settings.shuffle_partitions(df.sparkSession), *df.columns, "_first"
        )
    )
    last = first + least(copies - first, lit(_COPIES_PER_BLOCK - 1))
    return (
        single_block.unionByName(multi_block)
        .withColumn(output_col, explode(sequence(first, last)))
        .drop("_first")
    )
