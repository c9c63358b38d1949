"""Jobs that write Silver tables and register them in the catalog."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import job
from orderlake.operators.reshape import row_counts
from orderlake.session import run_concurrently
from orderlake.silver import rules
from orderlake.silver.rules import SilverRule
from orderlake.silver.tables import Silver, silver_table
from orderlake.sources.bronze import Bronze
from orderlake.sources.lake import Lake


def publish_silver(
    bronze: Bronze, lake: Lake, tables: Sequence[SilverRule] = rules.ALL
) -> Silver:
    """Rebuild Silver tables from Bronze. Nothing is written unless all inputs pass validation."""
    bronze.check([rule.source for rule in tables], record=True)
    writes = [
        partial(silver_table(lake, rule).replace, rule.apply(bronze.read(rule.source)))
        for rule in tables
    ]
    run_concurrently(lake.spark, writes)
    return Silver.stored_in(lake, lambda: bronze)


def _publish_table(
    spark: SparkSession, data_dir: str, lake: Lake | None, rule: SilverRule
) -> DataFrame:
    return publish_silver(
        Bronze.in_folder(spark, data_dir), lake or Lake.scratch(spark), [rule]
    ).rows(rule)


@job
def silver_customers(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write the latest record per customer, trimming name and email and normalizing email and country case."""
    return _publish_table(spark, data_dir, lake, rules.CUSTOMERS)


@job
def silver_products(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write the latest record per product, with the name trimmed."""
    return _publish_table(spark, data_dir, lake, rules.PRODUCTS)


@job
def silver_orders(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write the latest record per order, with the status uppercased."""
    return _publish_table(spark, data_dir, lake, rules.ORDERS)


@job
def silver_order_items(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write order items, dropping exact duplicates from re-ingested snapshots."""
    return _publish_table(spark, data_dir, lake, rules.ORDER_ITEMS)


@job
def silver_payments(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write the latest payment record per order, with the status uppercased."""
    return _publish_table(spark, data_dir, lake, rules.PAYMENTS)


@job
def bronze_to_silver(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write all five Silver tables and return the input and output row counts for each."""
    bronze = Bronze.in_folder(spark, data_dir)
    silver = publish_silver(bronze, lake or Lake.scratch(spark))
    bronze_counts = row_counts(
        {rule.source.name: bronze.read(rule.source) for rule in rules.ALL},
        "bronze_rows",
    )
    silver_counts = row_counts(
        {rule.source.name: silver.rows(rule) for rule in rules.ALL}, "silver_rows"
    )
    return bronze_counts.join(silver_counts, "tbl")
