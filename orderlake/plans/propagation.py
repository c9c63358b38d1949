"""Propagate bulk source table updates to the fact table through the next incremental load."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from orderlake.functions.dates import ONE_MICROSECOND
from orderlake.jobs import job
from orderlake.operations.billing import build_new_bills
from orderlake.operations.maintenance import cancel_stale, settle_pending
from orderlake.operations.tables import OperationalSource, operational_table
from orderlake.plans.daily import run_warehouse
from orderlake.schemas import ORDER_ITEMS, ORDERS, PAYMENTS
from orderlake.session import run_concurrently
from orderlake.settings import DEFAULT_LOOKBACK, DEFAULT_RUN_TIME
from orderlake.silver.tables import Silver
from orderlake.sources.bronze import Bronze
from orderlake.sources.extract import ParquetSource
from orderlake.sources.lake import Lake
from orderlake.warehouse.facts import FACT_COLUMNS, fact_table


@job
def propagate_source_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Cancel, settle and bill in the source tables between two daily runs, and return the refreshed fact table.

    The loader reads orders and payments from the lake's operational tables. `order_landed` and
    `payments_landed` show what the run at `run_time` ingested for each order.
    """
    lake, bronze = lake or Lake.scratch(spark), Bronze.in_folder(spark, data_dir)
    copy_tasks = [
        partial(operational_table, lake, spec, bronze) for spec in (ORDERS, PAYMENTS)
    ]
    orders, payments = run_concurrently(spark, copy_tasks)
    source = OperationalSource(lake, ParquetSource(spark, data_dir))
    previous_run_time = run_time - DEFAULT_LOOKBACK
    run_warehouse(source, lake, previous_run_time)

    cancel_stale(orders, run_time)
    settle_pending(payments, run_time)
    silver = Silver.of({ORDERS: orders.read(), ORDER_ITEMS: bronze.read(ORDER_ITEMS)})
    payments.upsert(build_new_bills(silver, payments.read(), lake, run_time))
    run_warehouse(source, lake, run_time)

    read_changes = partial(
        Bronze.landed_in(lake).changed_since, since=previous_run_time + ONE_MICROSECOND
    )
    new_orders = (
        read_changes(ORDERS)
        .select("order_id", lit(True).alias("order_landed"))
        .distinct()
    )
    new_payments = (
        read_changes(PAYMENTS)
        .groupBy("order_id")
        .agg(count("*").alias("payments_landed"))
    )
    facts = (
        fact_table(lake)
        .read()
        .join(new_orders, "order_id", "left")
        .join(new_payments, "order_id", "left")
    )
    defaults = {"order_landed": False, "payments_landed": 0}
    return facts.select(*FACT_COLUMNS, *defaults).fillna(defaults)
