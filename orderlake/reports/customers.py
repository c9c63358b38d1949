"""Customer revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, trunc, try_divide, year

from orderlake.functions.dates import date_of_key
from orderlake.functions.measures import money_sum
from orderlake.jobs import job
from orderlake.operators.sampling import top_rows
from orderlake.reports.segments import active_order_totals
from orderlake.warehouse.star import Star


@job
def top_customers(spark: SparkSession, data_dir: str, *, n: int = 100) -> DataFrame:
    """Return the top `n` known customers by revenue, breaking ties by ascending customer id."""
    star = Star.over(spark, data_dir)
    totals = active_order_totals(star.sales("amount"), "customer_id")
    customer_totals = star.customers("full_name", "segment").join(totals, "customer_id")
    ranked = top_rows(
        customer_totals, n, [desc("revenue"), "customer_id"], "revenue_rank"
    )
    return ranked.select("revenue_rank", *customer_totals.columns)


@job
def customer_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's share of total revenue."""
    totals = active_order_totals(
        Star.over(spark, data_dir).sales("amount"), "customer_id"
    ).drop("orders")
    share = try_divide(
        col("revenue").cast("double"), col("total_revenue").cast("double")
    )
    return totals.withColumn(
        "total_revenue", totals.agg(money_sum("revenue")).scalar()
    ).withColumn("share", share)


@job
def customer_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer counts, orders and revenue for each acquisition cohort.

    A customer's cohort is the month of their first active order; `months_since` is the offset from that month.
    """
    month = trunc(date_of_key("date_key"), "month").alias("month")
    monthly = active_order_totals(
        Star.over(spark, data_dir).sales("amount"), "customer_id", month
    )
    # Already aggregated to one row per customer per month, so the window partitions are small.
    cohorts = monthly.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        12 * (year("month") - year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    return cohorts.groupBy("cohort_month", months_since.alias("months_since")).agg(
        count("*").alias("customers"),
        F.sum("orders").alias("orders"),
        money_sum("revenue").alias("revenue"),
    )
