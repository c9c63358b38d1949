"""Input reports: row counts, missing inputs and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, nullif, regexp_extract

from orderlake.errors import SchemaDriftError
from orderlake.functions.measures import coalesce_zero
from orderlake.jobs import job
from orderlake.operators.reshape import union_with_label
from orderlake.schemas import BIGINT, SOURCE_TABLES, TableSpec
from orderlake.sources.bronze import Bronze
from orderlake.sources.parquet import InputState, input_state


def input_report(bronze: Bronze) -> DataFrame:
    """Return the state of each Bronze table's directory, with its row count if it is readable."""

    def summarize_input(spec: TableSpec) -> DataFrame:
        state = input_state(bronze.spark, bronze.paths[spec.name])
        state_column = lit(state.value).alias("state")
        if state is InputState.OK:
            return bronze.read(spec).agg(state_column, count("*").alias("row_count"))
        return bronze.spark.range(1, numPartitions=1).select(
            state_column, lit(None).cast(BIGINT).alias("row_count")
        )

    return union_with_label(
        {spec.name: summarize_input(spec) for spec in SOURCE_TABLES}, "tbl"
    )


def drift_report(audit: DataFrame) -> DataFrame:
    """Return each audited load with its row count and, if rejected for schema drift, the first offending column."""
    bad_column = regexp_extract("error_message", SchemaDriftError.COLUMN_PATTERN, 1)
    return audit.select(
        "object_name",
        "status",
        nullif(bad_column, lit("")).alias("bad_column"),
        coalesce_zero("rows_written").alias("rows_loaded"),
    )


@job
def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct key count and latest update time of each Bronze table."""
    bronze = Bronze.in_folder(spark, data_dir)

    def summarize_table(spec: TableSpec) -> DataFrame:
        return bronze.read(spec).agg(
            count("*").alias("row_count"),
            count_distinct(spec.key).alias("records"),
            F.max("updated_at").alias("last_change"),
        )

    return union_with_label(
        {spec.name: summarize_table(spec) for spec in SOURCE_TABLES}, "tbl"
    )
