"""Key checks: duplicates, orphaned foreign keys, id gaps and hot keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from orderlake.jobs import job
from orderlake.operators.keys import find_duplicate_keys
from orderlake.operators.ordered import OrderedGroups, max_before
from orderlake.operators.reshape import union_with_label, union_all
from orderlake.operators.skew import frequent_values, lookup_join
from orderlake.schemas import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    SOURCE_TABLES,
    TIME,
    VERSIONED_TABLES,
    Field,
    TableSpec,
)
from orderlake.session import materialize, run_concurrently
from orderlake.silver import rules
from orderlake.sources.bronze import Bronze

_DISTRIBUTION_KEYS = (
    (ORDERS, "customer_id"),
    (ORDER_ITEMS, "product_id"),
    (ORDER_ITEMS, "order_id"),
)


@job
def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, distinguishing exact duplicates from conflicting rows.

    For versioned tables the key includes `updated_at`. Silver order items are also checked, since that
    table retains conflicting rows.
    """
    bronze = Bronze.in_folder(spark, data_dir)

    def find_duplicates(spec: TableSpec) -> DataFrame:
        is_versioned = spec in VERSIONED_TABLES
        keys = [spec.key, "updated_at"] if is_versioned else [spec.key]
        df = bronze.read(spec)
        duplicates = {spec.bronze_name: find_duplicate_keys(df, keys)}
        if spec is ORDER_ITEMS:
            duplicates[rules.ORDER_ITEMS.name] = find_duplicate_keys(
                df, keys, derive=rules.ORDER_ITEMS.apply
            )
        version_time = col("updated_at") if is_versioned else lit(None).cast(TIME)
        return union_with_label(duplicates, "tbl").select(
            "tbl",
            col(spec.key).alias("key_id"),
            version_time.alias("version_time"),
            "row_count",
            "distinct_rows",
        )

    return union_all(
        run_concurrently(
            spark, [partial(find_duplicates, spec) for spec in SOURCE_TABLES]
        )
    )


def missing_parents(child_df: DataFrame, field: Field, bronze: Bronze) -> DataFrame:
    """Return the foreign key values that have no match in the parent table.

    Only distinct ids are shuffled. The result is materialized and is usually small enough to broadcast,
    which avoids shuffling the child rows.
    """
    parent_ids = bronze.read(field.parent).select(
        col(field.parent.key).alias(field.name)
    )
    ids = union_with_label(
        {True: parent_ids, False: child_df.select(field.name)}, "is_known"
    )
    missing_ids = (
        ids.groupBy(field.name)
        .agg(F.max("is_known").alias("is_known"))
        .where("NOT is_known")
    )
    return materialize(missing_ids.select(field.name), "missing_parents")


@job
def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Bronze rows, across all versions, that violate a declared foreign key."""
    bronze = Bronze.in_folder(spark, data_dir)

    def find_orphans(spec: TableSpec, field: Field) -> DataFrame:
        child_df = bronze.read(spec).select(spec.key, field.name)
        orphans = lookup_join(
            child_df, missing_parents(child_df, field, bronze), field.name, "left_semi"
        )
        return (
            orphans.groupBy(spec.key, field.name)
            .count()
            .toDF("child_id", "parent_id", "row_count")
        )

    checks = {
        f"{spec.name}.{field.name}": partial(find_orphans, spec, field)
        for spec in SOURCE_TABLES
        for field in spec.fields
        if field.parent
    }
    return union_with_label(
        dict(zip(checks, run_concurrently(spark, checks.values()))), "foreign_key"
    )


def find_id_gaps(known_ids: DataFrame, referenced_ids: DataFrame) -> DataFrame:
    """Return the gaps in the `known_ids` sequence, with the number of distinct `referenced_ids` in each.

    Both inputs must have one column. Gaps are derived from their boundaries, so cost is independent of gap size.
    """
    labeled_ids = union_with_label(
        {True: known_ids.toDF("id"), False: referenced_ids.toDF("id")}, "is_known"
    )
    ids = labeled_ids.groupBy("id").agg(F.max("is_known").alias("is_known"))
    known_id = when(col("is_known"), col("id"))
    gap_markers = (
        OrderedGroups.of(ids, None, ["id"], like=labeled_ids)
        .with_running(last_known=max_before(known_id))
        .where(~col("is_known") | (col("id") > col("last_known") + 1))
    )
    gaps = gap_markers.rows.groupBy((col("last_known") + 1).alias("gap_start")).agg(
        (F.max(known_id) - 1).alias("gap_end"),
        count_if(~col("is_known")).alias("referenced_ids"),
    )
    size = col("gap_end") - col("gap_start") + 1
    return gaps.where(size.isNotNull()).select(
        "gap_start", "gap_end", size.alias("missing_ids"), "referenced_ids"
    )


@job
def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the ingested order ids. Missing ids referenced by items or payments were lost, not skipped."""
    bronze = Bronze.in_folder(spark, data_dir)
    referenced_ids = union_all(
        bronze.read(spec).select("order_id") for spec in (ORDER_ITEMS, PAYMENTS)
    )
    return find_id_gaps(bronze.read(ORDERS).select("order_id"), referenced_ids)


@job
def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.003
) -> DataFrame:
    """Estimate the hot values of each candidate distribution key, to assess its skew."""
    bronze = Bronze.in_folder(spark, data_dir)
    hot_values = {
        f"{spec.name}.{column}": frequent_values(bronze.read(spec), column, min_share)
        for spec, column in _DISTRIBUTION_KEYS
    }
    return union_with_label(hot_values, "key_column").withColumnRenamed(
        "value", "key_value"
    )
