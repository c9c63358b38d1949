"""The scheduled daily pipeline, from source ingestion to the revenue report."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlake.ingestion.control import ControlStore, standard_config
from orderlake.ingestion.loader import IngestionRun
from orderlake.ingestion.runs import register_bronze
from orderlake.jobs import job
from orderlake.operators.reshape import union_with_label
from orderlake.reports.segments import sort_by_revenue, segment_revenue
from orderlake.schemas import ORDERS
from orderlake.settings import DEFAULT_LOOKBACK, DEFAULT_RUN_TIME
from orderlake.silver.publish import publish_silver
from orderlake.sources.bronze import Bronze
from orderlake.sources.extract import ParquetSource, Source
from orderlake.sources.lake import Lake
from orderlake.sources.landing import format_path_timestamp
from orderlake.sources.snapshots import SnapshotTable
from orderlake.warehouse.calendar import (
    calendar_table,
    extend_calendar,
    get_or_create_calendar,
)
from orderlake.warehouse.dimensions import customer_table
from orderlake.warehouse.facts import fact_table, require_one_row_per_order
from orderlake.warehouse.refresh import (
    metadata_for_build,
    refresh_star,
    refreshed_through,
)
from orderlake.warehouse.star import build_star, has_star

logger = logging.getLogger(__name__)


def run_warehouse(
    source: Source,
    lake: Lake,
    run_time: datetime,
    lookback: timedelta = DEFAULT_LOOKBACK,
    overlap: timedelta = timedelta(0),
) -> DataFrame:
    """Ingest, rebuild Silver, extend the calendar, build or refresh the star schema, and return the revenue report.

    Missing control tables are initialized with the standard config. After missed runs, the lookback extends
    to the last refresh time minus the loader's `overlap`, so no ingested change is skipped. The report is
    written last and acts as the completion marker; a run interrupted before then is safe to retry.
    """
    report = SnapshotTable(
        lake.spark,
        lake.path(f"reports/revenue_by_segment/{format_path_timestamp(run_time)}"),
    )
    if not report.exists():
        control = ControlStore(lake)
        if not control.exists():
            control.set_up(standard_config(lake.spark))
        IngestionRun(source, control, run_time, overlap).load_all()
        bronze = Bronze.landed_in(lake)
        register_bronze(bronze, lake)
        silver = publish_silver(bronze, lake)
        if has_star(lake):
            time_since_refresh = run_time - (refreshed_through(lake) or run_time)
            lookback = max(lookback, time_since_refresh + overlap)
            extend_calendar(
                get_or_create_calendar(lake),
                bronze.changed_since(ORDERS, run_time - lookback),
            )
            refresh_star(silver, lake, run_time, lookback)
        else:
            extend_calendar(calendar_table(lake), silver.orders("order_date"))
            build_star(silver, lake, metadata_for_build(run_time))
            require_one_row_per_order(fact_table(lake).read())
        report.replace(
            segment_revenue(fact_table(lake).read(), customer_table(lake).read())
        )
        logger.info("finished the run of %s", run_time)
    return sort_by_revenue(report.read())


@job
def warehouse_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run_times: Sequence[datetime] = (
        DEFAULT_RUN_TIME - DEFAULT_LOOKBACK,
        DEFAULT_RUN_TIME,
    ),
) -> DataFrame:
    """Run the full pipeline once per run time and return the union of the revenue reports."""
    source, lake = ParquetSource(spark, data_dir), lake or Lake.scratch(spark)
    reports = {
        run_no: run_warehouse(source, lake, run_time)
        for run_no, run_time in enumerate(run_times, start=1)
    }
    return union_with_label(reports, "run_no")
