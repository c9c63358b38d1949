"""Approximate metrics computed with sketches at a fraction of the cost of exact aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    percentile_approx,
    year,
)

from orderlake.functions.dates import date_of_key
from orderlake.functions.measures import is_active, coalesce_zero
from orderlake.jobs import job
from orderlake.operators.skew import salted_join
from orderlake.warehouse.star import Star

# 2 ** 14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 5000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


@job
def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers with active orders per month, per year and overall.

    HLL sketches are built once per month, then merged for the yearly and overall estimates.
    """
    active_orders = Star.over(spark, data_dir).sales().where(is_active())
    order_date = date_of_key("date_key")
    monthly_sketches = active_orders.groupBy(
        year(order_date).alias("year"), month(order_date).alias("month")
    ).agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_id", _HLL_PRECISION).alias("sketch"),
    )
    agg_exprs = (
        coalesce_zero(F.sum("orders")).alias("orders"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )
    period_estimates = monthly_sketches.groupingSets(
        [["year", "month"], ["year"]], "year", "month"
    ).agg(*agg_exprs)
    # A global aggregate returns the grand total row even when there are no orders; a rollup would not.
    return period_estimates.unionByName(
        monthly_sketches.agg(*agg_exprs), allowMissingColumns=True
    )


@job
def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of active order amounts per customer segment."""
    star = Star.over(spark, data_dir)
    order_amounts = (
        star.sales("amount")
        .where(is_active() & col("amount").isNotNull())
        .select("customer_id", "amount")
    )
    with_segment = salted_join(
        order_amounts,
        star.customers("segment"),
        "customer_id",
        "left",
        star.hot_customers(),
    )
    estimates = with_segment.groupBy("segment").agg(
        count("*").alias("orders"),
        percentile_approx(
            "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_cols = (
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return estimates.select("segment", "orders", *quantile_cols)
