"""Operational monitoring streams: change rates and overdue payments."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, window

from orderlake.functions.dates import date_key, time_literal
from orderlake.functions.measures import is_active, is_paid, coalesce_zero
from orderlake.jobs import job
from orderlake.schemas import ORDERS, PAYMENTS, VERSIONED_TABLES
from orderlake.settings import DEFAULT_RUN_TIME
from orderlake.silver import rules
from orderlake.sources.bronze import Bronze
from orderlake.sources.lake import Lake
from orderlake.streaming.base import (
    MicroBatch,
    BronzeStream,
    affected_order_id,
    version_struct,
)
from orderlake.streaming.state import fold, folding

CHANGE_WINDOW = "5 minutes"
PAYMENT_TERM = timedelta(hours=24)

_DAYS_PER_RANGE = 10


class ChangeCountStream(BronzeStream):
    """Counts landed rows and distinct changes per table and time window.

    Seen record versions are stored for deduplication. Versions and counts are partitioned by date range, so
    a batch reads only the partitions that cover its `updated_at` values and writes only the affected windows.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake, "change_counts", VERSIONED_TABLES)
        date_partitioned_table = partial(
            lake.keyed_table, self.folder, range_width=_DAYS_PER_RANGE
        )
        self.seen = date_partitioned_table(
            "seen_versions", "day", "updated_at", "id", "tbl"
        )
        self.counts = date_partitioned_table(
            "window_counts", "day", "window_start", "tbl"
        )

    def store(self, batch: MicroBatch) -> None:
        versions_df = batch.rows.select(
            coalesce(*(col(spec.name)[spec.key] for spec in self.sources)).alias("id"),
            coalesce(*(col(spec.name)["updated_at"] for spec in self.sources)).alias(
                "updated_at"
            ),
            coalesce(
                *(when(col(spec.name).isNotNull(), spec.name) for spec in self.sources)
            ).alias("tbl"),
            lit(1).alias("copies"),
        ).withColumn("day", date_key("updated_at"))
        with folding(self.seen, batch, versions_df, {"copies": F.sum}) as changes_df:
            increments_df = changes_df.select(
                "day",
                "tbl",
                window("updated_at", CHANGE_WINDOW)["start"].alias("window_start"),
                (col("after.copies") - coalesce_zero("before.copies")).alias(
                    "landed_rows"
                ),
                col("before").isNull().cast("int").alias("changes"),
            )
            fold(
                self.counts,
                batch,
                increments_df,
                {"landed_rows": F.sum, "changes": F.sum},
            )

    def result(self) -> DataFrame:
        return self.counts.read().select(
            "tbl", "window_start", "landed_rows", "changes"
        )


class OverdueStream(BronzeStream):
    """Tracks active orders that were not paid within the payment term.

    The table also holds unpaid orders that are not yet due, and is filtered by `run_time` on read.
    An order therefore becomes overdue as time passes, even if no new data arrives.
    """

    def __init__(self, lake: Lake, run_time: datetime):
        super().__init__(lake, "overdue_payments", [ORDERS, PAYMENTS])
        self.run_time = run_time
        self.unpaid = lake.keyed_table(self.folder, "not_paid_in_time", "order_id")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return one row per affected order, with `due_at` set only for active orders without an on-time payment."""
        paid_at = when(is_paid("payments.payment_status"), col("payments.payment_date"))
        orders_df = stream_df.groupBy(affected_order_id()).agg(
            F.max(version_struct(rules.ORDERS)).alias("order"),
            F.min(paid_at).alias("first_paid_at"),
        )
        due_at = col("order.order_date") + lit(PAYMENT_TERM)
        first_paid_at = col("first_paid_at")
        is_tracked = is_active("order.status") & (
            first_paid_at.isNull() | (first_paid_at > due_at)
        )
        return orders_df.select(
            "order_id",
            "order.customer_id",
            when(is_tracked, due_at).alias("due_at"),
            first_paid_at,
        )

    def store(self, batch: MicroBatch) -> None:
        self.unpaid.upsert(batch.rows, delete=col("due_at").isNull())

    def result(self) -> DataFrame:
        return self.unpaid.read().where(col("due_at") <= time_literal(self.run_time))


@job
def stream_change_counts(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Count the changes to each incrementally loaded table in five-minute windows."""
    return ChangeCountStream(lake or Lake.scratch(spark)).catch_up(
        Bronze.in_folder(spark, data_dir)
    )


@job
def stream_overdue_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Track active orders that were not paid within 24 hours."""
    return OverdueStream(lake or Lake.scratch(spark), run_time).catch_up(
        Bronze.in_folder(spark, data_dir)
    )
