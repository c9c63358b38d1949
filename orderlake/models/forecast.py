"""Forecast daily revenue per segment."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    greatest,
    lit,
    stddev_pop,
    try_divide,
    weekday,
    when,
)

from orderlake.functions.dates import date_of_key
from orderlake.functions.measures import coalesce_zero
from orderlake.functions.text import to_canonical_value
from orderlake.jobs import job
from orderlake.operators.reshape import dense_grid
from orderlake.reports.segments import active_order_totals, segment_totals
from orderlake.schemas import SEGMENTS
from orderlake.session import materialize_with_metric
from orderlake.warehouse.calendar import calendar_days
from orderlake.warehouse.star import Star

# Half-life of the exponential decay that down-weights older days in the fit.
HALF_LIFE = timedelta(weeks=26)
_PEAK_DEVIATIONS = 2.5


def daily_segment_revenue(
    facts: DataFrame, customers: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the `revenue` of both segments for every `full_date`, filling days without sales with 0.

    The range begins at the earlier of `start` and the first sale, and runs through `end`.
    """
    day = col("full_date")
    sales = active_order_totals(
        facts, "customer_id", date_of_key("date_key").alias("full_date")
    ).where(day <= end.isoformat())
    totals = segment_totals(
        sales,
        customers.withColumn("segment", to_canonical_value("segment", *SEGMENTS)),
        "full_date",
    )
    totals, first_sale = materialize_with_metric(
        totals, "daily_revenue", F.min(day).cast("string")
    )
    start = min(start, date.fromisoformat(first_sale)) if first_sale else start
    in_period = day.between(start.isoformat(), end.isoformat())
    days = calendar_days(facts.sparkSession, range(start.year, end.year + 1)).where(
        in_period
    )
    return (
        dense_grid(days, segment=SEGMENTS)
        .join(totals, ["segment", "full_date"], "left")
        .select("segment", "full_date", coalesce_zero("revenue").alias("revenue"))
    )


def _fit_trend_and_seasonality(days: DataFrame, day_offset: Column) -> DataFrame:
    """Set `fitted` to a linear trend times a weekday factor, both fitted to `known` and weighted by `weight`."""
    segment_window = Window.partitionBy("segment")
    weekday_window = Window.partitionBy("segment", weekday("full_date"))
    observed, weight = col("known"), col("weight")

    def weighted_mean(value: Column) -> Column:
        return try_divide(
            F.sum(weight * value).over(segment_window),
            F.sum(weight).over(segment_window),
        )

    variance = weighted_mean(F.pow(day_offset, 2)) - F.pow(weighted_mean(day_offset), 2)
    slope = when(
        variance > 1e-6,
        try_divide(
            weighted_mean(day_offset * observed)
            - weighted_mean(day_offset) * weighted_mean(observed),
            variance,
        ),
    ).otherwise(0)
    weekday_factor = try_divide(
        F.sum(weight * observed).over(weekday_window),
        F.sum(weight * col("trend")).over(weekday_window),
    )
    with_trend = days.withColumn(
        "trend",
        weighted_mean(observed) + slope * (day_offset - weighted_mean(day_offset)),
    )
    return with_trend.withColumn(
        "fitted", col("trend") * coalesce(weekday_factor, lit(1.0))
    )


def forecast_from(
    days: DataFrame, start: date, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Forecast from `start` onward using each segment's recency-weighted history since its first sale.

    A promotion or bulk order would bias the trend and weekday factors, so outliers far above an initial fit
    are capped before refitting. Window partitions hold one row per day regardless of the fact table's size.
    """
    segment_window = Window.partitionBy("segment")
    day_offset = date_diff("full_date", lit(start.isoformat()))
    first_sale_offset = F.min(when(col("revenue") != 0, day_offset)).over(
        segment_window
    )
    history = days.withColumn(
        "known",
        when(day_offset.between(first_sale_offset, -1), col("revenue").cast("double")),
    )
    recency_weight = F.pow(2.0, day_offset / (half_life / timedelta(days=1)))
    history = history.withColumn(
        "weight", when(col("known").isNotNull(), recency_weight)
    )
    cap = col("fitted") + _PEAK_DEVIATIONS * stddev_pop(
        col("known") - col("fitted")
    ).over(segment_window)
    capped = _fit_trend_and_seasonality(history, day_offset).withColumn(
        "known", when(col("known") > cap, cap).otherwise(col("known"))
    )
    return (
        _fit_trend_and_seasonality(capped, day_offset)
        .where(day_offset >= 0)
        .select(
            "segment",
            "full_date",
            greatest("fitted", lit(0.0)).alias("forecast_revenue"),
            col("revenue").alias("actual_revenue"),
        )
    )


@job
def daily_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2026, 5, 1),
    days: int = 28,
    half_life: timedelta = HALF_LIFE,
) -> DataFrame:
    """Forecast each segment's daily revenue from `start` onward, alongside the actual revenue."""
    star = Star.over(spark, data_dir)
    revenue = daily_segment_revenue(
        star.sales("amount"),
        star.customers("segment"),
        start,
        start + timedelta(days - 1),
    )
    return forecast_from(revenue, start, half_life)
