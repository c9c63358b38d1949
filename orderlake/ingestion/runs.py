"""Jobs that set up the loader, run it, and register the ingested tables for querying."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.errors import IngestionError
from orderlake.ingestion.control import MAX_SOURCES, ControlStore, standard_config
from orderlake.ingestion.loader import IngestionRun
from orderlake.jobs import job, with_outcome_check
from orderlake.operators.reshape import row_counts
from orderlake.schemas import (
    ORDERS,
    SOURCE_CONFIG,
    SOURCE_TABLES,
    WATERMARKS,
    TableSpec,
)
from orderlake.session import collect_at_most
from orderlake.settings import DEFAULT_RUN_TIME
from orderlake.sources.bronze import Bronze, external_table_name
from orderlake.sources.extract import ParquetSource
from orderlake.sources.lake import Lake
from orderlake.sources.parquet import require_inputs

logger = logging.getLogger(__name__)


def _extract_control_table(source: ParquetSource, spec: TableSpec) -> DataFrame:
    return source.extract(spec.name, spec, window=None)


@job
def seed_watermarks(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Set up the control tables and seed each incremental source's watermark so it loads its full history."""
    config = _extract_control_table(ParquetSource(spark, data_dir), SOURCE_CONFIG)
    control = ControlStore(lake or Lake.scratch(spark))
    control.set_up(config)
    return control.watermarks.read()


def require_success(loads: DataFrame) -> None:
    """Raise `IngestionError` if any of a run's audit rows records a failed load."""
    if failed := collect_at_most(
        loads.where(col("status") == "FAILED"), MAX_SOURCES, "failed loads"
    ):
        raise IngestionError(
            failed[0].run_id,
            {load.object_name: "see the load audit" for load in failed},
        )


@job
@with_outcome_check(require_success)
def ingest_all_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load every enabled source into Bronze as configured, and return the run's audit rows.

    Failures are logged as errors and returned as FAILED rows, which cause `require_success` to raise.
    """
    source = ParquetSource(spark, data_dir)
    config = _extract_control_table(source, SOURCE_CONFIG)
    watermarks = _extract_control_table(source, WATERMARKS)
    control = ControlStore(lake or Lake.scratch(spark))
    control.set_up(config, watermarks)
    run = IngestionRun(source, control, run_time)
    try:
        run.load_all()
    except IngestionError as error:
        logger.error("%s", error)
    return (
        control.audit.read()
        .where(col("run_id") == run.run_id)
        .select(
            "object_name",
            "run_id",
            "load_type",
            "status",
            "rows_read",
            "rows_written",
            "watermark_from",
            "watermark_to",
        )
    )


@job
def ingest_incremental_window(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    table: TableSpec = ORDERS,
) -> DataFrame:
    """Incrementally load one table into Bronze, advance its watermark, and return all of its Bronze rows."""
    source = ParquetSource(spark, data_dir)
    control = ControlStore(lake or Lake.scratch(spark))
    if not control.exists():
        control.set_up(
            standard_config(spark), _extract_control_table(source, WATERMARKS)
        )
    IngestionRun(source, control, run_time).load(control.source(table.name))
    return Bronze.landed_in(control.lake).read(table)


def register_bronze(bronze: Bronze, lake: Lake) -> dict[str, str]:
    """Register the five Bronze tables as `ext_bronze_<table>` in the lake's database and return their names."""
    require_inputs(lake.spark, bronze.paths.values())
    table_names = {spec: external_table_name(spec) for spec in SOURCE_TABLES}
    for spec, name in table_names.items():
        lake.database.register_folder(name, bronze.paths[spec.name], spec.schema)
    return {
        spec.name: lake.database.qualified(name) for spec, name in table_names.items()
    }


@job
def register_bronze_tables(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Register the Bronze tables in the catalog without copying data, and return their row counts."""
    table_names = register_bronze(
        Bronze.in_folder(spark, data_dir), lake or Lake.scratch(spark)
    )
    return row_counts({table: spark.table(name) for table, name in table_names.items()})
