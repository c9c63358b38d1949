"""Order totals, billing of unbilled orders and reporting of unsettled payments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderlake.errors import DuplicateKeyError
from orderlake.functions.measures import (
    is_active,
    is_open,
    is_paid,
    line_amount,
    coalesce_zero,
)
from orderlake.jobs import job
from orderlake.operators.keys import KeyFilter
from orderlake.operators.ordered import number_rows
from orderlake.operators.updates import with_defaults
from orderlake.schemas import ITEM_SUM, MONEY, PAYMENTS
from orderlake.session import materialize
from orderlake.settings import DEFAULT_RUN_TIME
from orderlake.silver import rules
from orderlake.silver.tables import Silver
from orderlake.sources import files
from orderlake.sources.bronze import Bronze
from orderlake.sources.lake import Lake
from orderlake.sources.landing import batch_folder, append_batch_idempotently
from orderlake.sources.parquet import read_with_schema
from orderlake.warehouse.facts import sales_facts

PAYMENT_LOG = "operations/payment_log"
_DELIVERED = "bronze"


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add `item_count` and the exact `item_total` to `orders` (one row per order); both are 0 without items."""
    totals = items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        F.sum(line_amount()).cast(ITEM_SUM).alias("item_total"),
    )
    zero_filled = {name: coalesce_zero(name) for name in ("item_count", "item_total")}
    return orders.join(totals, "order_id", "left").withColumns(zero_filled)


@job
def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item totals for each order, including orders with no items."""
    silver = Silver.over(spark, data_dir)
    return with_item_totals(silver.ids(rules.ORDERS), silver.order_items())


@job
def open_orders_unsettled(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the open orders that have an unsettled payment.

    These need follow-up. Orders without any payment are handled by `bill_unpaid_orders`.
    """
    return sales_facts(Silver.over(spark, data_dir)).where(is_open() & ~is_paid())


def build_new_bills(
    silver: Silver, payments: DataFrame, lake: Lake, run_time: datetime
) -> DataFrame:
    """Build a pending payment for each active order that has no record in `payments`.

    Payment ids continue from the current maximum, in `order_id` order. Totals that overflow the amount
    column come from mistyped prices, and are written to `unbillable_orders` for manual correction.
    """
    active = silver.orders("status").where(is_active("status")).select("order_id")
    unpaid = KeyFilter.storing(
        active.join(payments.select("order_id").distinct(), "order_id", "left_anti")
    )
    totals = materialize(
        with_item_totals(unpaid.keys, silver.narrowed_to(unpaid).order_items()),
        "unbilled",
    )

    amount = col("item_total").try_cast(MONEY)
    lake.snapshot_table("operations", "unbillable_orders").replace(
        totals.where(amount.isNull())
    )
    first_id = payments.agg(coalesce_zero(F.max("payment_id"))).first()[0] + 1
    bills = totals.where(amount.isNotNull()).withColumns(
        {"amount": amount, "payment_status": lit("PENDING")}
    )
    return with_defaults(
        number_rows(bills, "order_id", "payment_id", first_id), PAYMENTS, run_time
    )


def _require_no_id_collision(incoming: DataFrame, log_dir: str) -> None:
    """Raise `DuplicateKeyError` if the source uses a locally issued payment id for a different order."""
    spark = incoming.sparkSession
    batches = (
        [files.join(log_dir, name) for name in files.list_visible_names(spark, log_dir)]
        if files.exists(spark, log_dir)
        else []
    )
    if bill_batches := [
        batch for batch in batches if batch != batch_folder(log_dir, _DELIVERED)
    ]:
        issued = read_with_schema(spark, PAYMENTS.schema, *bill_batches).select(
            "payment_id", col("order_id").alias("billed")
        )
        if (
            collision := incoming.join(issued, "payment_id")
            .where(col("order_id") != col("billed"))
            .first()
        ):
            raise DuplicateKeyError(
                f"payment_id {collision.payment_id} was issued for order {collision.billed}, "
                f"but the source uses it for order {collision.order_id}"
            )


@job
def bill_unpaid_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync the lake's payment log with Bronze, then bill every active order that has no payment."""
    lake = lake or Lake.scratch(spark)
    bronze = Bronze.in_folder(spark, data_dir)
    log_dir = lake.path(PAYMENT_LOG)
    _require_no_id_collision(bronze.read(PAYMENTS), log_dir)
    append_batch_idempotently(bronze.read(PAYMENTS), log_dir, _DELIVERED)
    bills = build_new_bills(
        Silver.derived_from(bronze),
        read_with_schema(spark, PAYMENTS.schema, log_dir),
        lake,
        run_time,
    )
    return append_batch_idempotently(bills, log_dir, files.unique_name("bills"))
