"""Full build of the star schema, and read access to it for reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from orderlake.jobs import job
from orderlake.operators.skew import HotKeys, find_hot_keys, salted_join
from orderlake.session import run_concurrently
from orderlake.silver import rules
from orderlake.silver.publish import publish_silver
from orderlake.silver.tables import Silver
from orderlake.sources.bronze import Bronze
from orderlake.sources.commits import CommitMetadata
from orderlake.sources.lake import Lake
from orderlake.warehouse.calendar import (
    calendar_days,
    calendar_table,
    get_or_create_calendar,
)
from orderlake.warehouse.dimensions import (
    customer_table,
    product_table,
    store_customers,
    store_products,
)
from orderlake.warehouse.facts import FACT_COLUMNS, fact_table, sales, store_sales_facts

STAR_SOURCES = (rules.CUSTOMERS, rules.PRODUCTS, rules.ORDERS, rules.PAYMENTS)
STAR_TABLES = (customer_table, product_table, calendar_table, fact_table)


def has_star(lake: Lake) -> bool:
    """Return whether all star schema tables exist, meaning a build has completed."""
    return all(get_table(lake).exists() for get_table in STAR_TABLES)


@dataclass(frozen=True)
class Star:
    """Facts and dimensions for reports, read from `lake` if set and otherwise derived from `silver`."""

    spark: SparkSession
    silver: Silver
    lake: Lake | None = None

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> Star:
        """Open the star schema stored in the lake at `data_dir`, or derive it from the Bronze tables there."""
        lake = Lake.found_at(spark, data_dir)
        return cls(
            spark,
            Silver.over(spark, data_dir),
            lake if lake and has_star(lake) else None,
        )

    def sales(self, *payment_columns: str) -> DataFrame:
        """Return each order's id, customer, date key and status, with the given payment columns."""
        facts = (
            fact_table(self.lake).read()
            if self.lake
            else sales(self.silver, *payment_columns)
        )
        return facts.selectExpr(
            "order_id", "customer_id", "date_key", "order_status", *payment_columns
        )

    def customers(self, *columns: str) -> DataFrame:
        if self.lake:
            return customer_table(self.lake).read().select("customer_id", *columns)
        return self.silver.customers(*columns)

    def calendar(self) -> DataFrame:
        return (
            calendar_table(self.lake).read() if self.lake else calendar_days(self.spark)
        )

    def hot_customers(self) -> HotKeys:
        """Find skewed customer keys (too many orders for one task) without computing the facts."""
        return find_hot_keys(self.silver.source(rules.ORDERS), "customer_id")


def build_star(
    silver: Silver, lake: Lake, metadata: CommitMetadata | None = None
) -> None:
    """Store the three dimensions and the sales fact. Of earlier tables only the calendar is kept."""
    writes = [
        lambda: store_sales_facts(silver, lake, metadata),
        lambda: store_customers(silver, lake),
        lambda: store_products(silver, lake),
        lambda: get_or_create_calendar(lake),
    ]
    run_concurrently(lake.spark, writes)


def with_calendar(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join facts to the date dimension, which is always broadcast as it has at most 366 rows per year."""
    return facts.join(broadcast(calendar), "date_key", "left")


def star_view(lake: Lake) -> DataFrame:
    """Left join the stored facts to the customer and date dimensions, leaving nulls where there is no match."""
    facts = fact_table(lake).read()
    hot_customers = find_hot_keys(facts, "customer_id")
    joined = salted_join(
        facts, customer_table(lake).read(), "customer_id", "left", hot_customers
    )
    return with_calendar(joined, calendar_table(lake).read())


@job
def build_star_schema(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Publish Silver, build the star schema from it, and return the facts with customer and month attributes."""
    lake = lake or Lake.scratch(spark)
    build_star(
        publish_silver(Bronze.in_folder(spark, data_dir), lake, STAR_SOURCES), lake
    )
    return star_view(lake).select(
        *FACT_COLUMNS, "full_name", "country", "segment", "year", "month", "month_name"
    )
