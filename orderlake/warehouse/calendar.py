"""The date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    year,
)

from orderlake.functions.dates import date_key
from orderlake.jobs import job
from orderlake.schemas import ORDERS
from orderlake.settings import CALENDAR_YEARS
from orderlake.sources.bronze import Bronze
from orderlake.sources.lake import Lake
from orderlake.sources.snapshots import SnapshotTable


def calendar_table(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table("star", "dim_date")


def calendar_days(spark: SparkSession, years: range = CALENDAR_YEARS) -> DataFrame:
    """Generate one row per day in `years`, with date parts and English month and weekday names."""
    start_date = date(years[0], 1, 1)
    end_date = date(years[-1], 12, 31)
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    full_date = col("full_date")
    return days.select(
        date_add(lit(start_date.isoformat()), col("id").cast("int")).alias("full_date")
    ).select(
        date_key("full_date").alias("date_key"),
        full_date,
        year(full_date).alias("year"),
        month(full_date).alias("month"),
        date_format(full_date, "MMMM").alias("month_name"),
        dayofmonth(full_date).alias("day"),
        date_format(full_date, "EEEE").alias("day_of_week"),
        quarter(full_date).alias("quarter"),
    )


def get_or_create_calendar(lake: Lake) -> SnapshotTable:
    """Return the date dimension, registered in the catalog. If missing, create it for the default years."""
    table = calendar_table(lake)
    if table.exists():
        table.register()
    else:
        table.replace(calendar_days(lake.spark))
    return table


def extend_calendar(table: SnapshotTable, orders: DataFrame) -> DataFrame:
    """Extend the stored date dimension, or the default one, by whole years to cover every order date."""
    existing = table.read() if table.exists() else calendar_days(table.spark)
    years = existing.select("year").union(orders.select(year("order_date")))
    min_year, max_year = years.agg(F.min("year"), F.max("year")).first()
    missing = calendar_days(table.spark, range(min_year, max_year + 1)).join(
        existing, "date_key", "left_anti"
    )
    return (
        existing
        if table.exists() and missing.isEmpty()
        else table.replace(existing.unionByName(missing))
    )


@job
def extend_dim_date(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Extend the date dimension by whole years to cover every order date."""
    table = get_or_create_calendar(lake or Lake.scratch(spark))
    return extend_calendar(table, Bronze.in_folder(spark, data_dir).read(ORDERS))
