"""Customer and product dimensions (SCD Type 1) and customer history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from orderlake.jobs import job
from orderlake.operators.ordered import (
    next_non_null,
    previous_non_null,
    sum_before,
    version_timeline,
)
from orderlake.schemas import CUSTOMERS
from orderlake.silver import rules
from orderlake.silver.tables import Silver
from orderlake.sources.bronze import Bronze
from orderlake.sources.lake import Lake
from orderlake.sources.snapshots import SnapshotTable

CUSTOMER_ATTRIBUTES = ("full_name", "email", "country", "segment")


def customer_table(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table("star", "dim_customer")


def product_table(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table("star", "dim_product")


def store_customers(silver: Silver, lake: Lake) -> DataFrame:
    """Overwrite the customer dimension with the current customers, and return it."""
    return customer_table(lake).replace(silver.customers(*CUSTOMER_ATTRIBUTES))


def store_products(silver: Silver, lake: Lake) -> DataFrame:
    """Overwrite the product dimension with the current products, and return it."""
    return product_table(lake).replace(silver.products())


def reload_customers(silver: Silver, lake: Lake) -> DataFrame:
    """Overwrite the customer dimension, and return it with a `change_type` of NEW, CHANGED or SAME."""
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    previous = (
        customer_table(lake).read().select("customer_id", attributes.alias("before"))
    )
    change_type = (
        when(col("before").isNull(), "NEW")
        .when(col("before") == attributes, "SAME")
        .otherwise("CHANGED")
    )
    joined = store_customers(silver, lake).join(previous, "customer_id", "left")
    return joined.withColumn("change_type", change_type).drop("before")


def customer_validity_periods(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows from Bronze customers, skipping versions whose cleaned attributes are unchanged."""
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    updated_at = col("updated_at")
    periods = (
        version_timeline(versions, "customer_id", CUSTOMER_ATTRIBUTES)
        .with_columns(rules.CUSTOMERS.clean_values(CUSTOMER_ATTRIBUTES))
        .with_running(before=previous_non_null(attributes))
        .where(~attributes.eqNullSafe(col("before")))
        .with_running(
            earlier_periods=sum_before(lit(1)), valid_to=next_non_null(updated_at)
        )
    )
    return periods.rows.select(
        "customer_id",
        (col("earlier_periods") + 1).cast("int").alias("version_no"),
        *CUSTOMER_ATTRIBUTES,
        updated_at.alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


@job
def dim_customer(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write the customer dimension with current values only (SCD Type 1)."""
    return store_customers(Silver.over(spark, data_dir), lake or Lake.scratch(spark))


@job
def dim_product(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write the product dimension with current values only (SCD Type 1)."""
    return store_products(Silver.over(spark, data_dir), lake or Lake.scratch(spark))


@job
def dim_customer_history(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write each customer's attribute history with validity periods (SCD Type 2).

    The customer dimension overwrites old values, so use this table for point-in-time queries.
    """
    table = (lake or Lake.scratch(spark)).snapshot_table("star", "dim_customer_history")
    return table.replace(
        customer_validity_periods(Bronze.in_folder(spark, data_dir).read(CUSTOMERS))
    )
