"""Read Silver tables from a lake or derive them from Bronze on the fly."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.functions.dates import time_literal
from orderlake.operators.keys import KeyFilter
from orderlake.schemas import TableSpec
from orderlake.silver import rules
from orderlake.silver.rules import SilverRule
from orderlake.sources.bronze import Bronze
from orderlake.sources.folders import FolderTable
from orderlake.sources.lake import Lake


def silver_table(lake: Lake, rule: SilverRule) -> FolderTable:
    """Return a rule's Silver table, stored as plain Parquet at a fixed path so any engine can read it."""
    return FolderTable(
        lake.spark, lake.path(f"silver/{rule.name}"), rule.schema, lake.database
    )


@dataclass(frozen=True)
class Silver:
    """Reader for the five Silver tables. Accessors return the key plus the requested columns, or all by default.

    `source` returns a table's underlying DataFrame: Bronze versions if `is_raw`, otherwise the stored Silver table.
    `origin`, if set, returns the upstream Bronze reader.
    """

    source: Callable[[SilverRule], DataFrame]
    is_raw: bool
    origin: Callable[[], Bronze] | None = None

    @classmethod
    def derived_from(cls, bronze: Bronze) -> Silver:
        return cls(
            lambda rule: bronze.read(rule.source), is_raw=True, origin=lambda: bronze
        )

    @classmethod
    def of(cls, bronze_dfs: Mapping[TableSpec, DataFrame]) -> Silver:
        """Derive Silver tables from the given Bronze DataFrames."""
        return cls(lambda rule: bronze_dfs[rule.source], is_raw=True)

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> Silver:
        """Use the Silver tables of the lake at `data_dir` if they all exist, otherwise derive them from Bronze."""
        lake = Lake.found_at(spark, data_dir)
        if lake and all(silver_table(lake, rule).exists() for rule in rules.ALL):
            return cls.stored_in(lake, cache(lambda: Bronze.landed_in(lake)))
        return cls.derived_from(Bronze.in_folder(spark, data_dir))

    @classmethod
    def stored_in(
        cls, lake: Lake, origin: Callable[[], Bronze] | None = None
    ) -> Silver:
        return cls(
            lambda rule: silver_table(lake, rule).read(), is_raw=False, origin=origin
        )

    def rows(self, rule: SilverRule, columns: Sequence[str] = ()) -> DataFrame:
        projection = (
            [rule.key or rule.source.key, *columns] if columns else rule.columns
        )
        return (
            rule.apply(self.source(rule), projection)
            if self.is_raw
            else self.source(rule).select(*projection)
        )

    def changed_since(self, rule: SilverRule, since: datetime) -> DataFrame:
        """Return keys updated at or after `since`, including duplicates. Older landed Bronze batches are skipped."""
        if self.origin:
            return self.origin().changed_since(rule.source, since).select(rule.key)
        return (
            self.source(rule)
            .where(col("updated_at") >= time_literal(since))
            .select(rule.key)
        )

    def ids(self, rule: SilverRule) -> DataFrame:
        """Return the distinct keys of a keyed table without resolving the latest version of each row."""
        keys_df = self.source(rule).select(rule.key)
        return keys_df.distinct() if self.is_raw else keys_df

    def customers(self, *columns: str) -> DataFrame:
        return self.rows(rules.CUSTOMERS, columns)

    def products(self, *columns: str) -> DataFrame:
        return self.rows(rules.PRODUCTS, columns)

    def orders(self, *columns: str) -> DataFrame:
        return self.rows(rules.ORDERS, columns)

    def order_items(self, *columns: str) -> DataFrame:
        return self.rows(rules.ORDER_ITEMS, columns)

    def payments(self, *columns: str) -> DataFrame:
        return self.rows(rules.PAYMENTS, columns)

    def placed_by(self, column: str) -> Silver:
        """Repartition the source by `column` so deduplication and a join on that column share one shuffle."""
        return replace(self, source=lambda rule: self.source(rule).repartition(column))

    def narrowed_to(self, order_filter: KeyFilter) -> Silver:
        """Filter orders, order items and payments by `order_filter` at scan time."""

        def read_filtered(rule: SilverRule) -> DataFrame:
            df = self.source(rule)
            return order_filter.narrow(df) if "order_id" in rule.columns else df

        return replace(self, source=read_filtered)
