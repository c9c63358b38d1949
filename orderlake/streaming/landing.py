"""Streaming ingestion of incoming files into Bronze."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.errors import OrderlakeError
from orderlake.ingestion.audit_log import AuditLog, LoadRecord, wall_clock
from orderlake.jobs import job
from orderlake.schemas import ORDERS, TableSpec
from orderlake.sources import files
from orderlake.sources.bronze import Bronze
from orderlake.sources.lake import Lake
from orderlake.sources.landing import append_batch_idempotently
from orderlake.sources.parquet import read_with_schema
from orderlake.streaming.base import MicroBatch, BronzeStream


class LandingStream(BronzeStream):
    """Appends every incoming row to the table's Bronze folder exactly once, with an audit row per batch."""

    def __init__(self, lake: Lake, spec: TableSpec):
        super().__init__(lake, f"landing_{spec.name}", [spec])
        self.spec = spec
        self.target = Bronze.landed_in(lake).paths[spec.name]
        self.audit = AuditLog(lake, self.folder, f"landing_audit_{spec.name}")

    def start(
        self,
        bronze: Bronze,
        every: timedelta | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        if (
            files.qualified(self.lake.spark, bronze.paths[self.spec.name])
            == self.target
        ):
            raise OrderlakeError(
                f"{self.target} cannot be both the source and the target of a landing"
            )
        return super().start(bronze, every, max_files)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(f"{self.spec.name}.*")

    def store(self, batch: MicroBatch) -> None:
        run_id = f"stream_{batch.id}"
        started_at = wall_clock()
        row_count = append_batch_idempotently(batch.rows, self.target, run_id).count()
        record = LoadRecord(
            run_id,
            self.spec.name,
            "STREAM",
            started_at,
            wall_clock(),
            "SUCCESS",
            row_count,
            row_count,
        )
        self.audit.append_as(batch.id + 1, record)
        self.audit.compact()

    def result(self) -> DataFrame:
        return read_with_schema(self.lake.spark, self.spec.schema, self.target)


@job
def stream_bronze_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    table: TableSpec = ORDERS,
) -> DataFrame:
    """Ingest one table's files that have arrived since the last run, and return the Bronze folder's rows."""
    return LandingStream(lake or Lake.scratch(spark), table).catch_up(
        Bronze.in_folder(spark, data_dir)
    )
