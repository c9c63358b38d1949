"""Sales measures for any grouping of the star schema, and the dashboard datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, grouping_id, when

from orderlake.functions.dates import month_of_key
from orderlake.functions.measures import (
    MEASURES,
    additive_components,
    measure_contribution,
    final_value,
    is_active,
)
from orderlake.jobs import job
from orderlake.sources.lake import Lake
from orderlake.warehouse.star import Star, with_calendar

_FILTERED_COLUMNS = {"order_status", "payment_status"}


def _distinct_additive_parts(measures: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(
            part for measure in measures for part in additive_components(measure)
        )
    )


def _sum_parts(parts: Sequence[str]) -> list[Column]:
    return [F.sum(part).alias(part) for part in parts]


def sales_measures(
    facts: DataFrame,
    group_cols: Sequence[str] = (),
    measures: Sequence[str] = MEASURES,
    customers: DataFrame | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Compute measures per group. `group_cols` may come from the facts or the supplied dimensions.

    Facts with no matching dimension row are grouped under null, so any grouping adds up to the total.
    The measures apply their own status filters, so grouping by a status would be misleading and raises ValueError.
    """
    if invalid_cols := _FILTERED_COLUMNS.intersection(group_cols):
        raise ValueError(
            f"the measures filter on {', '.join(sorted(invalid_cols))} and cannot be grouped by it"
        )
    if calendar is not None:
        facts = with_calendar(facts, calendar)
    parts = _distinct_additive_parts(measures)
    agg_exprs = [F.sum(measure_contribution(part)).alias(part) for part in parts]
    if customers is None:
        totals = facts.groupBy(*group_cols).agg(*agg_exprs)
    else:
        grain = dict.fromkeys(
            ["customer_id", *(name for name in group_cols if name in facts.columns)]
        )
        customer_totals = (
            facts.groupBy(*grain).agg(*agg_exprs).join(customers, "customer_id", "left")
        )
        totals = customer_totals.groupBy(*group_cols).agg(*_sum_parts(parts))
    return totals.select(*group_cols, *map(final_value, measures))


@job
def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: total revenue and cancellation rate."""
    facts = Star.over(spark, data_dir).sales("amount")
    return sales_measures(facts, measures=["total_revenue", "cancellation_rate"])


@job
def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month. Sales outside the calendar are grouped in a final row with null keys."""
    star = Star.over(spark, data_dir)
    group_cols = ["year", "month", "month_name"]
    monthly_revenue = sales_measures(
        star.sales("amount"), group_cols, ["total_revenue"], calendar=star.calendar()
    )
    return monthly_revenue.orderBy(asc_nulls_last("year"), "month")


@job
def sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer segment, grouping sales to unknown customers under null."""
    star = Star.over(spark, data_dir)
    return sales_measures(
        star.sales("amount"), ["segment"], ["total_revenue"], star.customers("segment")
    )


@job
def customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five sales measures for every customer with at least one order."""
    return sales_measures(
        Star.over(spark, data_dir).sales("amount", "payment_status"), ["customer_id"]
    )


@job
def order_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status, alongside the order-count measure, which is the same on every row.

    The measure applies its own status filter, so a chart that splits it by status shows the same value for each.
    """
    status_counts = (
        Star.over(spark, data_dir)
        .sales()
        .groupBy("order_status")
        .agg(count("*").alias("orders"))
    )
    active_order_count = status_counts.agg(F.sum(when(is_active(), col("orders"))))
    return status_counts.withColumn("order_count_measure", active_order_count.scalar())


@job
def sales_measures_cube(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write a cube of the five measures by month, country and segment as a dashboard extract.

    `rolled_up` is the grouping ID bitmask (month = 4, country = 2, segment = 1), which distinguishes
    rolled-up dimensions from actual nulls.
    """
    star = Star.over(spark, data_dir)
    group_cols = ["year_month", "country", "segment"]
    calendar = star.calendar().select(
        "date_key", month_of_key("date_key").alias("year_month")
    )
    facts = star.sales("amount", "payment_status")
    customers = star.customers("country", "segment")
    totals = sales_measures(facts, group_cols, customers=customers, calendar=calendar)
    cube = totals.cube(*group_cols).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *_sum_parts(_distinct_additive_parts(MEASURES)),
    )
    table = (lake or Lake.scratch(spark)).snapshot_table(
        "extracts", "sales_measures_cube"
    )
    return table.replace(
        cube.select("rolled_up", *group_cols, *map(final_value, MEASURES))
    )
