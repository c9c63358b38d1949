"""Validate ingested rows against the constraints declared in the source schema."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from orderlake.functions.text import is_none_of
from orderlake.jobs import job
from orderlake.operators.reshape import union_with_label
from orderlake.operators.skew import lookup_join
from orderlake.quality.keys import missing_parents
from orderlake.schemas import PAYMENTS, SOURCE_TABLES, TableSpec
from orderlake.session import run_concurrently
from orderlake.sources.bronze import Bronze
from orderlake.sources.lake import Lake

# Maps each rule kind to its quarantine reason, in order of precedence.
_REASONS = {"not_null": "null_value", "max_length": "too_long", "domain": "bad_status"}


@dataclass(frozen=True)
class Rule:
    column: str
    kind: str
    is_broken: Column


def get_rules(spec: TableSpec) -> Iterator[Rule]:
    """Yield a table's not-null, max-length and domain rules. A null value can only violate a not-null rule."""
    for field in spec.fields:
        value = col(field.name)
        if field.required:
            yield Rule(field.name, "not_null", value.isNull())
        if field.max_length:
            yield Rule(field.name, "max_length", length(value) > field.max_length)
        if field.domain:
            yield Rule(field.name, "domain", is_none_of(value, *field.domain))


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per declared rule with its violation count, computed in a single scan."""
    counts = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.kind).alias("rule_name"),
            count_if(rule.is_broken).alias("violations"),
        )
        for rule in get_rules(spec)
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


@job
def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze rows that violate each not-null, max-length and domain rule of the source schema.

    Rules with no violations are included, and a single Bronze row may violate several rules.
    """
    bronze = Bronze.in_folder(spark, data_dir)
    counts = {
        spec.bronze_name: count_violations(bronze.read(spec), spec)
        for spec in SOURCE_TABLES
    }
    return union_with_label(counts, "tbl")


def with_rejection_reason(bronze: Bronze, spec: TableSpec) -> DataFrame:
    """Return every row with its first rejection `reason`, or null if valid. Foreign keys are checked last."""
    df = raw_df = bronze.read(spec)
    rules = list(get_rules(spec))
    reasons = [
        when(rule.is_broken, _REASONS[kind])
        for kind in _REASONS
        for rule in rules
        if rule.kind == kind
    ]
    for field in spec.fields:
        if field.parent:
            reason = f"unknown_{field.name.removesuffix('_id')}"
            missing_ids = missing_parents(raw_df, field, bronze).withColumn(
                reason, lit(True)
            )
            df = lookup_join(df, missing_ids, field.name, "left")
            reasons.append(when(col(reason), reason))
    return df.select(*spec.columns, coalesce(*reasons).alias("reason"))


def quarantine(
    bronze: Bronze, spec: TableSpec, lake: Lake
) -> tuple[DataFrame, DataFrame]:
    """Split a table into accepted and quarantined tables, overwriting the output of any previous run."""
    accepted_table = lake.snapshot_table("validated", f"accepted_{spec.name}")
    quarantine_table = lake.snapshot_table("validated", f"quarantined_{spec.name}")
    df = with_rejection_reason(bronze, spec)
    is_valid = col("reason").isNull()
    writes = [
        lambda: accepted_table.replace(df.where(is_valid).drop("reason")),
        lambda: quarantine_table.replace(df.where(~is_valid)),
    ]
    accepted, quarantined = run_concurrently(lake.spark, writes)
    return accepted, quarantined


@job
def quarantine_bad_payments(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write valid payments to the accepted table, then return the quarantined rows with their rejection reasons."""
    _, quarantined = quarantine(
        Bronze.in_folder(spark, data_dir), PAYMENTS, lake or Lake.scratch(spark)
    )
    return quarantined
