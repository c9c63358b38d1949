"""A sales fact table streamed from Bronze, with no lookback window that could miss late changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlake.jobs import job
from orderlake.schemas import ORDERS, PAYMENTS
from orderlake.session import run_concurrently, staged
from orderlake.silver import rules
from orderlake.silver.rules import SilverRule
from orderlake.sources.bronze import Bronze
from orderlake.sources.keyed import MergedTable
from orderlake.sources.lake import Lake
from orderlake.streaming.base import (
    MicroBatch,
    BronzeStream,
    affected_order_id,
    version_struct,
)
from orderlake.warehouse.facts import (
    FACT_COLUMNS,
    MUTABLE_FACT_COLUMNS,
    PAYMENT_COLUMNS,
    order_facts,
    require_one_row_per_order,
)


class FactStream(BronzeStream):
    """Upserts Silver orders and payments, and merges each batch's affected orders into the fact table.

    The state holds the latest order row and payment row for each order, so no join is needed, and a payment
    that arrives before its order is buffered there. All writes are idempotent.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake, "fact_sales", [ORDERS, PAYMENTS])
        self.orders = lake.keyed_table(self.folder, rules.ORDERS.name, "order_id")
        self.payments = lake.keyed_table(self.folder, rules.PAYMENTS.name, "order_id")
        self.facts = MergedTable(
            lake.spark,
            lake.path(f"{self.folder}/fact_sales"),
            "order_id",
            MUTABLE_FACT_COLUMNS,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(affected_order_id()).agg(
            F.max(version_struct(rules.ORDERS)).alias("order"),
            F.max(version_struct(rules.PAYMENTS)).alias("payment"),
        )

    def store(self, batch: MicroBatch) -> None:
        with staged(batch.rows) as updates_df:
            # Run the first write on its own, as it also materializes the batch and commits its state.
            self.orders.upsert(_silver_rows(updates_df, "order", rules.ORDERS))
            writes = [
                lambda: self.payments.upsert(
                    _silver_rows(updates_df, "payment", rules.PAYMENTS)
                ),
                lambda: self.facts.upsert(
                    _facts(updates_df), check=require_one_row_per_order
                ),
            ]
            run_concurrently(self.lake.spark, writes)

    def result(self) -> DataFrame:
        return self.facts.read()


def _silver_rows(updates_df: DataFrame, struct_col: str, rule: SilverRule) -> DataFrame:
    raw_df = updates_df.where(col(struct_col).isNotNull()).select(
        "order_id", f"{struct_col}.*"
    )
    return rule.clean(raw_df).select(*rule.columns)


def _facts(updates_df: DataFrame) -> DataFrame:
    payment_columns = (f"payment.{name}" for name in PAYMENT_COLUMNS)
    raw_df = updates_df.where(col("order").isNotNull()).select(
        "order_id", "order.*", *payment_columns
    )
    return order_facts(rules.ORDERS.clean(rules.PAYMENTS.clean(raw_df))).select(
        *FACT_COLUMNS
    )


@job
def stream_fact_sales(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Merge the orders affected by new order and payment files into the sales fact table."""
    return FactStream(lake or Lake.scratch(spark)).catch_up(
        Bronze.in_folder(spark, data_dir)
    )
