"""Streaming reports over Bronze. Each micro-batch applies its deltas to the stored aggregates."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from orderlake.functions.measures import (
    ADDITIVE_MEASURES,
    measure_contribution,
    final_value,
    is_active,
    money_sum,
)
from orderlake.jobs import job
from orderlake.schemas import BIGINT, CUSTOMERS, MONEY_SUM, ORDERS, PAYMENTS
from orderlake.silver import rules
from orderlake.sources.bronze import Bronze
from orderlake.sources.keyed import KeyedTable
from orderlake.sources.lake import Lake
from orderlake.streaming.base import (
    MicroBatch,
    BronzeStream,
    affected_order_id,
    version_struct,
)
from orderlake.streaming.state import (
    IDS_PER_RANGE,
    add_to_totals,
    folding,
    read_totals,
    to_signed_rows,
)
from orderlake.warehouse.facts import order_facts


def _upserting_orders(
    table: KeyedTable, batch: MicroBatch, *payment_columns: str
) -> AbstractContextManager[DataFrame]:
    """Merge a micro-batch into a state table holding the latest order and payment record per order."""
    versions = batch.rows.select(
        affected_order_id(),
        version_struct(rules.ORDERS).alias("order"),
        version_struct(rules.PAYMENTS, *payment_columns).alias("payment"),
    )
    return folding(
        table,
        batch,
        versions.where(col("order_id").isNotNull()),
        {"order": F.max, "payment": F.max},
    )


def _signed_facts(order_changes: DataFrame, *payment_columns: str) -> DataFrame:
    """Convert order changes to fact retractions and additions, skipping payments whose order has not arrived."""
    orders = to_signed_rows(order_changes).where(col("order").isNotNull())
    return order_facts(
        orders.select(
            "sign", "order.*", *(f"payment.{name}" for name in payment_columns)
        )
    )


class DailyMeasuresStream(BronzeStream):
    """Maintains the five sales measures per order date."""

    def __init__(self, lake: Lake):
        super().__init__(lake, "daily_measures", [ORDERS, PAYMENTS])
        self.orders = lake.keyed_table(
            self.folder, "orders", "order_id", range_width=IDS_PER_RANGE
        )
        self.measures = lake.snapshot_table(self.folder, "live_daily_measures")

    def store(self, batch: MicroBatch) -> None:
        with _upserting_orders(
            self.orders, batch, "amount", "payment_status"
        ) as changes:
            facts = _signed_facts(changes, "amount", "payment_status")
            deltas = facts.withColumns(
                {
                    measure: measure_contribution(measure)
                    for measure in ADDITIVE_MEASURES
                }
            )
            derived_columns = {"cancellation_rate": final_value("cancellation_rate")}
            add_to_totals(
                self.measures,
                batch,
                deltas,
                ["date_key"],
                ADDITIVE_MEASURES,
                derived_columns,
            )

    def result(self) -> DataFrame:
        return read_totals(self.measures)


class SegmentRevenueStream(BronzeStream):
    """Maintains the active order count and revenue per customer segment.

    Sales are pre-aggregated per customer, so a segment change moves one row regardless of order volume.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake, "revenue_by_segment", [CUSTOMERS, ORDERS, PAYMENTS])
        self.orders = lake.keyed_table(
            self.folder, "orders", "order_id", range_width=IDS_PER_RANGE
        )
        self.customers = lake.keyed_table(
            self.folder, "customers", "customer_id", range_width=IDS_PER_RANGE
        )
        self.report = lake.snapshot_table(self.folder, "live_revenue_by_segment")

    def store(self, batch: MicroBatch) -> None:
        merges = {
            "customer": F.max,
            "orders": F.sum,
            "priced_orders": F.sum,
            "revenue": money_sum,
        }
        with (
            _upserting_orders(self.orders, batch, "amount") as order_changes,
            folding(
                self.customers, batch, self._customer_news(batch, order_changes), merges
            ) as customer_changes,
        ):
            buyers = to_signed_rows(customer_changes).where(
                col("customer").isNotNull() & (col("orders") > 0)
            )
            revenue = when(col("priced_orders") > 0, col("revenue"))
            deltas = buyers.withColumns(
                {"segment": col("customer.segment"), "revenue": revenue}
            )
            add_to_totals(
                self.report,
                batch,
                deltas,
                ["segment"],
                {"orders": BIGINT, "revenue": MONEY_SUM},
            )

    @staticmethod
    def _customer_news(batch: MicroBatch, order_changes: DataFrame) -> DataFrame:
        """Return the micro-batch's customer versions unioned with its sales deltas per customer."""
        sign, amount = col("sign"), col("amount")
        sales_deltas = (
            _signed_facts(order_changes, "amount")
            .where(is_active())
            .groupBy("customer_id")
            .agg(
                F.sum(sign).alias("orders"),
                F.sum(when(amount.isNotNull(), sign)).alias("priced_orders"),
                money_sum(sign * amount).alias("revenue"),
            )
        )
        versions = batch.rows.select(
            "customers.customer_id", version_struct(rules.CUSTOMERS).alias("customer")
        )
        return versions.where(col("customer").isNotNull()).unionByName(
            sales_deltas, allowMissingColumns=True
        )

    def result(self) -> DataFrame:
        return read_totals(self.report)


@job
def stream_daily_measures(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Incrementally update the five sales measures per order date from new orders and payments."""
    return DailyMeasuresStream(lake or Lake.scratch(spark)).catch_up(
        Bronze.in_folder(spark, data_dir)
    )


@job
def stream_revenue_by_segment(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Incrementally update the segment revenue report from new orders, payments and customers."""
    return SegmentRevenueStream(lake or Lake.scratch(spark)).catch_up(
        Bronze.in_folder(spark, data_dir)
    )
