"""Bulk updates of the operational tables, which hold the latest raw row of each record."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim

from orderlake.functions.dates import time_literal
from orderlake.functions.measures import is_open
from orderlake.functions.text import is_one_of, to_canonical_value
from orderlake.jobs import job
from orderlake.operations.tables import operational_table
from orderlake.operators.updates import stamped, update_first, update_where
from orderlake.schemas import CUSTOMERS, ORDERS, PAYMENTS, SEGMENTS
from orderlake.settings import DEFAULT_RUN_TIME
from orderlake.sources.bronze import Bronze
from orderlake.sources.keyed import KeyedTable
from orderlake.sources.lake import Lake

MAX_OPEN_AGE = timedelta(days=30)
SETTLED_PER_RUN, FAILED_PER_RUN = 15, 3


def cancel_stale(
    orders: KeyedTable, run_time: datetime, max_age: timedelta = MAX_OPEN_AGE
) -> None:
    is_stale = is_open("status") & (
        col("order_date") < time_literal(run_time - max_age)
    )
    orders.upsert(
        update_where(
            orders.read(), is_stale, stamped(run_time, status=lit("CANCELLED"))
        )
    )


def settle_pending(
    payments: KeyedTable,
    run_time: datetime,
    settle: int = SETTLED_PER_RUN,
    fail: int = FAILED_PER_RUN,
) -> None:
    updates = [
        (
            settle,
            stamped(
                run_time,
                payment_status=lit("PAID"),
                payment_date=time_literal(run_time),
            ),
        ),
        (fail, stamped(run_time, payment_status=lit("FAILED"))),
    ]
    payments.upsert(
        update_first(
            payments.read(),
            is_one_of("payment_status", "PENDING"),
            ["payment_id"],
            updates,
        )
    )


@job
def backfill_order_times(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Set every stored order's `created_at` and `updated_at` to its order date.

    Intended for bulk-imported orders, whose audit timestamps all show the import time.
    """
    table = operational_table(
        lake or Lake.scratch(spark), ORDERS, Bronze.in_folder(spark, data_dir)
    )
    table.replace(
        table.read().withColumns(
            {"created_at": col("order_date"), "updated_at": col("order_date")}
        )
    )
    return table.read()


@job
def cancel_stale_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    max_age: timedelta = MAX_OPEN_AGE,
) -> DataFrame:
    """Cancel open orders older than `max_age`, setting `updated_at` so the next incremental load picks them up."""
    table = operational_table(
        lake or Lake.scratch(spark), ORDERS, Bronze.in_folder(spark, data_dir)
    )
    cancel_stale(table, run_time, max_age)
    return table.read()


@job
def correct_customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Normalize case and whitespace variants of valid segments, so that reports group them together."""
    table = operational_table(
        lake or Lake.scratch(spark), CUSTOMERS, Bronze.in_folder(spark, data_dir)
    )
    canonical = to_canonical_value(trim("segment"), *SEGMENTS)
    table.upsert(
        update_where(
            table.read(),
            col("segment") != canonical,
            stamped(run_time, segment=canonical),
        )
    )
    return table.read()


@job
def settle_pending_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    settle: int = SETTLED_PER_RUN,
    fail: int = FAILED_PER_RUN,
) -> DataFrame:
    """Mark the first `settle` pending payments by id as paid and the next `fail` as failed, in one commit."""
    table = operational_table(
        lake or Lake.scratch(spark), PAYMENTS, Bronze.in_folder(spark, data_dir)
    )
    settle_pending(table, run_time, settle, fail)
    return table.read()
