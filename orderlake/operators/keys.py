"""Helpers for filtering table scans by key and validating key uniqueness."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct

from orderlake import settings
from orderlake.errors import DuplicateKeyError
from orderlake.operators.reshape import union_all
from orderlake.operators.skew import split_for_grouping
from orderlake.session import materialize_with_metric


def broadcast_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    """Broadcast a narrow `df` of at most `max_row_count` rows if that is within the limit; otherwise it is shuffled."""
    return (
        broadcast(df)
        if max_row_count <= settings.broadcast_max_rows(df.sparkSession)
        else df
    )


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize the narrow lookup side of a join, and broadcast it if it is small enough."""
    return broadcast_if_small(*materialize_with_metric(df, label, count("*")))


def find_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the keys with multiple rows. `distinct_rows` is 1 for exact duplicates, and higher if rows conflict.

    `derive` transforms the stored `df` into the table to check, within the same shuffle. It must leave the
    keys unchanged and process each key's rows independently.
    """

    def count_duplicates(part: DataFrame) -> DataFrame:
        copies = part.groupBy(*part.columns).agg(count("*").alias("_copies"))
        counts = copies.groupBy(*keys).agg(
            F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
        )
        return counts.where(col("row_count") > 1)

    return union_all(
        count_duplicates(derive(part)) for part in split_for_grouping(df, keys)
    )


def require_unique(df: DataFrame, key: str, description: str) -> None:
    """Raise `DuplicateKeyError`, with an example value, if `key` is not unique."""
    duplicates = df.groupBy(key).count().where("count > 1")
    duplicate_count, example = duplicates.agg(count("*"), F.min(key)).first()
    if duplicate_count:
        raise DuplicateKeyError(
            f"{description} repeats {duplicate_count} of its keys, such as {key} {example}"
        )


def _key_stats(keys: DataFrame) -> Column:
    leading_col = keys.columns[0]
    return struct(
        count("*").alias("size"),
        F.min(leading_col).alias("low"),
        F.max(leading_col).alias("high"),
    )


@dataclass(frozen=True)
class KeyFilter:
    """Filters the scan of a much larger table to a set of keys, ahead of a join or an aggregation.

    Adaptive query execution would shuffle the large table before discovering that the key set is small.
    The keys are therefore counted first and broadcast if few. Larger sets use a shuffle join, with the same result.

    The first key column must be numeric. Its range, `low` to `high`, enables data skipping in the scan.
    """

    keys: DataFrame
    size: int
    low: int | None
    high: int | None

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        """Build a filter from keys that are cheap to recompute."""
        return cls(keys, *keys.agg(_key_stats(keys)).first()[0])

    @classmethod
    def storing(cls, keys: DataFrame) -> KeyFilter:
        """Build a filter from keys that are expensive to compute, materializing them in the scratch folder."""
        materialized, stats = materialize_with_metric(keys, "keys", _key_stats(keys))
        return cls(materialized, *stats)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the filter."""
        in_range = df.where(col(self.keys.columns[0]).between(self.low, self.high))
        lookup = broadcast_if_small(self.keys, self.size)
        return in_range.join(lookup, self.keys.columns, "left_semi").select(*df.columns)
