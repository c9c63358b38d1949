"""Streaming ingestion from Bronze into Silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import job
from orderlake.silver import rules
from orderlake.silver.rules import SilverRule
from orderlake.sources.bronze import Bronze
from orderlake.sources.lake import Lake
from orderlake.streaming.base import MicroBatch, BronzeStream


class SilverStream(BronzeStream):
    """Maintains a Silver table that matches its batch build regardless of file order or batching.

    The batch rule runs as a streaming aggregation whose state holds the latest raw record per key.
    """

    def __init__(self, lake: Lake, rule: SilverRule):
        super().__init__(lake, rule.name, [rule.source])
        self.rule = rule
        self.table = lake.keyed_table(self.folder, rule.name, rule.key)

    def transform(self, bronze_df: DataFrame) -> DataFrame:
        return self.rule.apply(bronze_df.select(f"{self.rule.source.name}.*"))

    def store(self, batch: MicroBatch) -> None:
        self.table.upsert(batch.rows)

    def result(self) -> DataFrame:
        return self.table.read()


def _run_silver_stream(
    spark: SparkSession, data_dir: str, lake: Lake | None, rule: SilverRule
) -> DataFrame:
    return SilverStream(lake or Lake.scratch(spark), rule).catch_up(
        Bronze.in_folder(spark, data_dir)
    )


@job
def stream_silver_customers(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Upsert Silver customers from the Bronze files added since the last run."""
    return _run_silver_stream(spark, data_dir, lake, rules.CUSTOMERS)


@job
def stream_silver_orders(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Upsert Silver orders from the Bronze files added since the last run."""
    return _run_silver_stream(spark, data_dir, lake, rules.ORDERS)


@job
def stream_silver_payments(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Upsert each order's latest payment from the Bronze files added since the last run."""
    return _run_silver_stream(spark, data_dir, lake, rules.PAYMENTS)
