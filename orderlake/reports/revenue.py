"""Revenue reports: daily trends, currency breakdown, unpaid revenue aging and restatements."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, when

from orderlake.functions.dates import date_of_key, month_of_key, time_literal
from orderlake.functions.measures import is_active, is_paid, coalesce_zero
from orderlake.functions.text import normalize_code
from orderlake.jobs import job
from orderlake.reports.dashboard import sales_measures
from orderlake.reports.segments import active_order_totals
from orderlake.schemas import MONEY_SUM
from orderlake.settings import DEFAULT_RUN_TIME
from orderlake.silver.tables import Silver
from orderlake.sources.bronze import Bronze
from orderlake.warehouse.facts import PAYMENT_COLUMNS, sales
from orderlake.warehouse.star import Star


def revenue_trend(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute revenue for every calendar day, with rolling seven-day, year-to-date and prior-year values."""
    daily_revenue = calendar.join(
        active_order_totals(facts, "date_key"), "date_key", "left"
    ).withColumn("revenue", coalesce_zero("revenue"))
    # These windows process one row per calendar day, regardless of the fact table's size.
    rolling_7d_window = Window.orderBy("full_date").rowsBetween(-6, 0)
    ytd_window = Window.partitionBy("year").orderBy("full_date")
    prior_year_window = (
        Window.partitionBy("month", "day").orderBy("year").rangeBetween(-1, -1)
    )
    metric_windows = {
        "revenue_7d": rolling_7d_window,
        "revenue_ytd": ytd_window,
        "revenue_prior_year": prior_year_window,
    }
    return daily_revenue.select(
        "full_date",
        "revenue",
        *(
            F.sum("revenue").over(window).cast(MONEY_SUM).alias(name)
            for name, window in metric_windows.items()
        ),
    )


@job
def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue for every calendar day, with rolling seven-day, year-to-date and prior-year values."""
    star = Star.over(spark, data_dir)
    return revenue_trend(star.sales("amount"), star.calendar())


@job
def unpaid_revenue_aging(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Break down unpaid revenue (total minus paid) by payment status, currency and age in days."""
    unpaid_orders = (
        Star.over(spark, data_dir)
        .sales(*PAYMENT_COLUMNS)
        .where(~is_paid().eqNullSafe(True))
    )
    age_days = date_diff(time_literal(run_time), date_of_key("date_key"))
    age_bucket = (
        when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
        .otherwise("91+")
    )
    normalized_cols = (
        normalize_code(name).alias(name) for name in ("payment_status", "currency")
    )
    return active_order_totals(
        unpaid_orders, *normalized_cols, age_bucket.alias("age_bucket")
    ).withColumnRenamed("revenue", "amount")


@job
def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue by currency, since the measures sum amounts without currency conversion."""
    priced_orders = (
        Star.over(spark, data_dir)
        .sales(*PAYMENT_COLUMNS)
        .where(is_active() & col("amount").isNotNull())
    )
    group_exprs = {
        "year_month": month_of_key("date_key"),
        "currency": normalize_code("currency"),
    }
    return sales_measures(
        priced_orders.withColumns(group_exprs),
        list(group_exprs),
        ["order_count", "total_revenue", "paid_revenue"],
    )


@job
def revenue_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """Show how late-arriving orders, payments and cancellations changed previously reported monthly revenue.

    Bronze retains every version, so the earlier report is recomputed as of the start of the lookback
    period. Only months that had ended by then are included.
    """
    bronze = Bronze.in_folder(spark, data_dir)
    reported_at = run_time - lookback

    def compute_monthly_revenue(as_of: datetime, revenue_col: str) -> DataFrame:
        facts = sales(Silver.derived_from(bronze.as_of(as_of)), "amount")
        monthly_totals = active_order_totals(
            facts, month_of_key("date_key").alias("year_month")
        )
        return monthly_totals.select("year_month", col("revenue").alias(revenue_col))

    comparison = compute_monthly_revenue(reported_at, "reported").join(
        compute_monthly_revenue(run_time, "restated"), "year_month", "full"
    )
    reported = coalesce_zero("reported")
    restated = coalesce_zero("restated")
    return comparison.where(
        col("year_month") < reported_at.year * 100 + reported_at.month
    ).select(
        "year_month",
        reported.alias("reported_revenue"),
        restated.alias("restated_revenue"),
        (restated - reported).cast(MONEY_SUM).alias("difference"),
    )
