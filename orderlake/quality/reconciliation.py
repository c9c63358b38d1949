"""Reconcile monetary amounts across tables and layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, max_by, struct, when

from orderlake.functions.measures import is_active, is_paid, money_sum, coalesce_zero
from orderlake.jobs import job
from orderlake.operations.billing import with_item_totals
from orderlake.operators.skew import find_hot_keys
from orderlake.operators.versions import latest_per_key, version_order_columns
from orderlake.schemas import ITEM_SUM, MONEY_SUM, PAYMENTS
from orderlake.silver import rules
from orderlake.silver.tables import Silver
from orderlake.sources.bronze import Bronze


def _amount_version() -> Column:
    """Return Silver's sort key for an order's payment rows, truncated to what determines the latest amount."""
    return struct(
        *version_order_columns(PAYMENTS.columns, ["order_id"], needed=["amount"])
    )


@job
def payment_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose fact amount differs from the total of their items.

    A `payments` count above one indicates a split or retried payment; the fact table keeps only one of them.
    """
    bronze = Bronze.in_folder(spark, data_dir)
    silver = Silver.derived_from(bronze)
    per_payment = (
        bronze.read(PAYMENTS)
        .groupBy("order_id", "payment_id")
        .agg(F.max(_amount_version()).alias("latest"))
    )
    per_order = per_payment.groupBy("order_id").agg(
        F.max("latest")["amount"].alias("amount"), count("*").alias("payments")
    )
    orders = with_item_totals(
        per_order.join(silver.ids(rules.ORDERS), "order_id"), silver.order_items()
    )
    difference = (col("amount") - col("item_total")).cast(ITEM_SUM)
    return orders.where(difference != 0).select(
        "order_id", "amount", "item_total", difference.alias("difference"), "payments"
    )


@job
def unreported_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active orders whose collected amount differs from their reported paid revenue.

    The fact table keeps one payment row per order, so only the last part of a split payment is reported.
    """
    bronze = Bronze.in_folder(spark, data_dir)
    payments = latest_per_key(bronze.read(PAYMENTS), ["order_id", "payment_id"])
    paid_amount = when(is_paid(), col("amount"))
    orders = payments.groupBy("order_id").agg(
        count(paid_amount).alias("paid_payments"),
        coalesce_zero(money_sum(paid_amount)).alias("collected"),
        coalesce_zero(max_by(paid_amount, struct("updated_at", "payment_id"))).alias(
            "reported"
        ),
    )
    active_orders = (
        Silver.derived_from(bronze).orders("status").where(is_active("status"))
    )
    unreported = (col("collected") - col("reported")).cast(MONEY_SUM)
    return (
        orders.where(unreported != 0)
        .join(active_orders, "order_id", "left_semi")
        .withColumn("unreported", unreported)
    )


def _payment_totals_per_order(payments: DataFrame) -> DataFrame:
    """Return per-order counts and amounts for all payment rows, the distinct rows, and the latest payment's rows.

    Each of the three aggregations reduces the previous result, so no task holds all rows of a hot order.
    If there are no hot keys, a single shuffle by order serves all three.
    """
    if not find_hot_keys(payments, "order_id"):
        payments = payments.repartition("order_id")
    deduplicated = payments.groupBy(*payments.columns).agg(
        count("*").alias("copies"), F.sum("amount").alias("value")
    )
    per_payment = deduplicated.groupBy("order_id", "payment_id").agg(
        F.sum("copies").alias("all_rows"),
        coalesce_zero(F.sum("value")).cast(MONEY_SUM).alias("all_value"),
        count("*").alias("distinct_rows"),
        coalesce_zero(F.sum("amount")).alias("distinct_value"),
        F.max(_amount_version()).alias("latest"),
    )
    return per_payment.groupBy("order_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("all_rows", "all_value", "distinct_rows", "distinct_value")
        ),
        F.max(struct("latest", "distinct_rows", "distinct_value")).alias("winner"),
    )


@job
def revenue_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all Bronze payment rows to reported revenue, with the row count and amount for each outcome."""
    bronze = Bronze.in_folder(spark, data_dir)
    orders = Silver.derived_from(bronze).orders("status")
    order_outcomes = orders.select(
        "order_id",
        when(is_active("status"), "REVENUE").otherwise("NOT_LIVE").alias("fate"),
    )
    per_order = (
        _payment_totals_per_order(bronze.read(PAYMENTS))
        .join(order_outcomes, "order_id", "left")
        .fillna({"fate": "NO_ORDER"})
    )

    latest_payment = col("winner")
    latest_amount = coalesce_zero(latest_payment["latest"]["amount"])
    outcomes = {
        "REPEATED": (
            col("all_rows") - col("distinct_rows"),
            col("all_value") - col("distinct_value"),
        ),
        "OLD_VERSION": (
            latest_payment["distinct_rows"] - 1,
            latest_payment["distinct_value"] - latest_amount,
        ),
        "OTHER_PAYMENT": tuple(
            col(name) - latest_payment[name]
            for name in ("distinct_rows", "distinct_value")
        ),
    }
    for outcome in ("NO_ORDER", "NOT_LIVE", "REVENUE"):
        outcomes[outcome] = (
            when(col("fate") == outcome, 1),
            when(col("fate") == outcome, latest_amount),
        )
    totals = [
        struct(
            lit(label).alias("outcome"),
            coalesce_zero(F.sum(row_count)).alias("row_count"),
            coalesce_zero(F.sum(amount)).cast(MONEY_SUM).alias("amount"),
        )
        for label, (row_count, amount) in outcomes.items()
    ]
    return per_order.agg(array(*totals).alias("totals")).select(inline("totals"))
