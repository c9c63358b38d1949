"""Top-N selection and random sampling. Samples use a seeded hash of the key, so they never depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, row_number, xxhash64

from orderlake.operators.keys import broadcast_if_small
from orderlake.operators.ordered import number_rows
from orderlake.session import materialize


def top_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Return the first `n` rows in a total order, numbered from 1. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
    )


def _seeded_hash(key: str, seed: int) -> Column:
    return xxhash64(lit(seed), key)


def sample_rows(
    df: DataFrame, n: int, key: str, seed: int, output_col: str
) -> DataFrame:
    """Sample exactly `n` rows, or all if there are fewer, numbered in sample order. `key` must be unique."""
    return top_rows(df, n, [_seeded_hash(key, seed), key], output_col)


def random_lookup(
    df: DataFrame, key: str, choices: DataFrame, choice_key: str, seed: int
) -> DataFrame:
    """Join each row to a uniformly sampled row of the narrow `choices` table, or to nulls if it is empty."""
    choices = materialize(choices, "choices")
    num_choices = choices.count()
    choice_index = pmod(_seeded_hash(key, seed), lit(max(num_choices, 1)))
    numbered = broadcast_if_small(
        number_rows(choices, choice_key, "_choice", start=0), num_choices
    )
    return (
        df.withColumn("_choice", choice_index)
        .join(numbered, "_choice", "left")
        .drop("_choice")
    )
