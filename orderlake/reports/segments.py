"""Revenue by customer segment.

Facts are always pre-aggregated per customer before joining the customer dimension. This avoids join skew:
a customer with a large share of all orders, such as the walk-in account, contributes one row like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    max_by,
    min_by,
    month,
    struct,
    year,
)

from orderlake.functions.dates import date_of_key
from orderlake.functions.measures import is_active, money_sum, coalesce_zero
from orderlake.jobs import job
from orderlake.operators.ordered import OrderedGroups, previous_non_null
from orderlake.operators.reshape import dense_grid
from orderlake.operators.versions import latest_per_key
from orderlake.schemas import CUSTOMERS, ORDERS
from orderlake.settings import CALENDAR_YEARS
from orderlake.silver.tables import Silver
from orderlake.sources.bronze import Bronze
from orderlake.warehouse.facts import sales
from orderlake.warehouse.star import Star


def active_order_totals(facts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate active orders into `orders` and `revenue` per group."""
    return (
        facts.where(is_active())
        .groupBy(*group_cols)
        .agg(count("*").alias("orders"), money_sum("amount").alias("revenue"))
    )


def roll_up_totals(totals: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Roll up the output of `active_order_totals` to a coarser grain."""
    return totals.groupBy(*group_cols).agg(
        F.sum("orders").alias("orders"), money_sum("revenue").alias("revenue")
    )


def segment_totals(
    customer_totals: DataFrame, customers: DataFrame, *group_cols: str
) -> DataFrame:
    """Roll up per-customer totals by segment, excluding unknown customers."""
    return roll_up_totals(
        customer_totals.join(customers, "customer_id"), *group_cols, "segment"
    )


def sort_by_revenue(report: DataFrame) -> DataFrame:
    return report.orderBy(desc_nulls_last("revenue"), "segment")


def segment_revenue(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return active order counts and revenue per segment for known customers, highest revenue first."""
    return sort_by_revenue(
        segment_totals(active_order_totals(facts, "customer_id"), customers)
    )


@job
def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders and revenue per customer segment, excluding cancelled orders.

    This is the warehouse's primary metric. It uses each customer's current segment and excludes
    orders from unknown customers; `sales_by_segment` includes them.
    """
    star = Star.over(spark, data_dir)
    return segment_revenue(star.sales("amount"), star.customers("segment"))


@job
def month_segment_grid(
    spark: SparkSession, data_dir: str, *, years: range = CALENDAR_YEARS
) -> DataFrame:
    """Report orders and revenue for every month and segment, zero-filling combinations with no sales."""
    star = Star.over(spark, data_dir)
    order_date = date_of_key("date_key")
    customers = star.customers("segment").where(col("segment").isNotNull())
    customer_totals = active_order_totals(
        star.sales("amount"),
        "customer_id",
        year(order_date).alias("year"),
        month(order_date).alias("month"),
    )
    grid = dense_grid(
        customers.select("segment").distinct(), year=years, month=range(1, 13)
    )
    grid_totals = grid.join(
        segment_totals(customer_totals, customers, "year", "month"),
        ["year", "month", "segment"],
        "left",
    )
    return grid_totals.withColumns(
        {name: coalesce_zero(name) for name in ("orders", "revenue")}
    )


@job
def revenue_by_segment_as_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by segment at order time and current segment, to show the effect of overwriting segments.

    This is an as-of join: sales and customer versions are unioned into one timeline, and each sale is matched
    to the latest version at or before it. Sales that predate all of a customer's versions use the earliest one.
    """
    bronze = Bronze.in_folder(spark, data_dir)
    raw_customers = bronze.read(CUSTOMERS)
    version_key = ["customer_id", "updated_at"]
    versions = latest_per_key(
        raw_customers, version_key, columns=[*version_key, "segment"]
    ).select(
        "customer_id",
        col("updated_at").alias("time"),
        struct("segment").alias("version"),
    )
    sale_time = col("order_date").alias("time")
    sales_totals = active_order_totals(
        sales(Silver.derived_from(bronze), "amount"), "customer_id", sale_time
    )
    timeline = versions.withColumn("is_sale", lit(False)).unionByName(
        sales_totals.withColumn("is_sale", lit(True)), allowMissingColumns=True
    )
    raw_timeline = (
        bronze.read(ORDERS)
        .select("customer_id", sale_time)
        .union(raw_customers.select(*version_key))
    )
    versioned_sales = (
        OrderedGroups.of(
            timeline, "customer_id", ["time", "is_sale"], like=raw_timeline
        )
        .with_running(at_sale=previous_non_null(col("version")))
        .where(col("is_sale"))
    )
    first_and_current = versions.groupBy("customer_id").agg(
        min_by("version", "time").alias("first"),
        max_by("version", "time").alias("current"),
    )
    return roll_up_totals(
        roll_up_totals(versioned_sales.rows, "customer_id", "at_sale").join(
            first_and_current, "customer_id"
        ),
        coalesce("at_sale", "first")["segment"].alias("ordered_segment"),
        col("current")["segment"].alias("current_segment"),
    )
