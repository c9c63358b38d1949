"""Two ways to capture late-arriving rows, committed at the source after the watermark passed their timestamp.

An overlap window rereads the last few hours on every run, which is cheap and catches most of them. A
recovery job reconciles the full history to catch the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from orderlake.functions.dates import time_literal
from orderlake.ingestion.audit_log import LoadRecord, wall_clock
from orderlake.ingestion.control import (
    ControlStore,
    SourceObject,
    config_of,
    standard_config,
)
from orderlake.ingestion.loader import IngestionRun
from orderlake.jobs import job
from orderlake.operators.keys import KeyFilter
from orderlake.operators.reshape import union_with_label
from orderlake.operators.skew import adaptive_skew_join
from orderlake.operators.versions import latest_per_key
from orderlake.schemas import PAYMENT_CHANGES, PAYMENTS, WATERMARKS, TableSpec
from orderlake.session import materialize_with_metric
from orderlake.settings import DEFAULT_RUN_TIME
from orderlake.sources.bronze import Bronze, versions_as_of, default_folder
from orderlake.sources.extract import ChangeWindow, ParquetSource
from orderlake.sources.lake import Lake, read_table
from orderlake.sources.landing import (
    watermark_batch_name,
    batch_folder,
    append_batch_idempotently,
)
from orderlake.sources.parquet import read_with_schema

_LAST_FOUR_MIDNIGHTS = tuple(
    DEFAULT_RUN_TIME - timedelta(days) for days in (3, 2, 1, 0)
)


@dataclass(frozen=True)
class CommittedChanges:
    """The payment change log as of `moment`, excluding later commits and rolled-back writes."""

    log: ParquetSource
    moment: datetime

    def extract(
        self, table: str, spec: TableSpec | None, window: ChangeWindow | None
    ) -> DataFrame:
        changes = self.log.extract(table, spec or PAYMENT_CHANGES, window)
        return changes.where(col("committed_at") <= time_literal(self.moment))


@job
def ingest_with_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run_times: Sequence[datetime] = _LAST_FOUR_MIDNIGHTS,
    overlap: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Load payment changes at each run time with an overlap window, and report which run first ingested each.

    A change is `recovered` if only the overlap captured it, which helps size the overlap for a source.
    """
    name = PAYMENT_CHANGES.name
    control = ControlStore(lake or Lake.scratch(spark))
    source_object = SourceObject(
        name, name, default_folder(PAYMENT_CHANGES), "INCREMENTAL", "updated_at"
    )
    if not control.exists():
        control.set_up(config_of(spark, [source_object]))
    batches = {}
    for run_no, run_time in enumerate(run_times, start=1):
        watermark = control.mark(name)
        source = CommittedChanges(ParquetSource(spark, data_dir), run_time)
        IngestionRun(source, control, run_time, overlap).load(source_object)
        path = batch_folder(
            control.lake.path(source_object.target_path),
            watermark_batch_name(watermark),
        )
        is_recovered = col("updated_at") <= time_literal(watermark)
        batches[run_no] = read_with_schema(
            spark, PAYMENT_CHANGES.schema, path
        ).withColumn("recovered", is_recovered)
    first_seen = (
        union_with_label(batches, "run_no")
        .groupBy("change_id")
        .agg(F.min(struct("*")).alias("first"))
    )
    return first_seen.select("first.*").select(
        "change_id", *PAYMENTS.columns, "run_no", "recovered"
    )


def recover_versions(
    versions: DataFrame, spec: TableSpec, control: ControlStore
) -> DataFrame:
    """Append and return the source `versions` up to the table's watermark that are missing from Bronze.

    Each run compares against the stored data, so an interrupted run is safe to retry. The watermark is unchanged.
    """
    bronze = Bronze.landed_in(control.lake)
    run_id = str(uuid.uuid4())
    started_at = wall_clock()
    expected = versions_as_of(versions.select(*spec.columns), control.mark(spec.name))
    missing, rows_written = materialize_with_metric(
        expected.subtract(bronze.read(spec)), "missed", count("*")
    )
    if rows_written:
        missing = append_batch_idempotently(
            missing, bronze.paths[spec.name], f"recovered_{run_id}"
        )
    control.audit.append(
        LoadRecord(
            run_id,
            spec.name,
            "RECOVERY",
            started_at,
            wall_clock(),
            "SUCCESS",
            expected.count(),
            rows_written,
        )
    )
    return missing


@job
def recover_missed_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Ingest payment versions up to the watermark that earlier loads missed, regardless of age.

    `is_current` flags the versions that Silver will now keep. They reach the fact table on a rebuild, or on
    a refresh whose lookback covers their timestamps. A new lake is first seeded with the payments in `data_dir`.
    """
    control = ControlStore(lake or Lake.scratch(spark))
    if not control.exists():
        history = Bronze.in_folder(spark, data_dir).read(PAYMENTS)
        append_batch_idempotently(
            history, control.lake.path(default_folder(PAYMENTS)), "history"
        )
        control.set_up(standard_config(spark), read_table(spark, data_dir, WATERMARKS))
    source = CommittedChanges(ParquetSource(spark, data_dir), run_time)
    recovered = recover_versions(
        source.extract(PAYMENT_CHANGES.name, PAYMENT_CHANGES, None), PAYMENTS, control
    )

    candidates = KeyFilter.of(recovered.select("order_id")).narrow(
        Bronze.landed_in(control.lake).read(PAYMENTS)
    )
    version = struct(*PAYMENTS.columns)
    current = latest_per_key(candidates, ["order_id"]).select(
        "order_id", version.alias("current")
    )
    joined = adaptive_skew_join(recovered, current, "order_id", "inner")
    return joined.select(
        *PAYMENTS.columns, (version == col("current")).alias("is_current")
    )
