"""Incremental refresh of the star schema, merging recent changes instead of running a full rebuild."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, greatest, struct, when

from orderlake.functions.dates import time_literal
from orderlake.jobs import job
from orderlake.operators.keys import KeyFilter, require_unique
from orderlake.operators.merge import merge_changes
from orderlake.operators.reshape import union_all
from orderlake.session import run_concurrently, staged
from orderlake.settings import DEFAULT_LOOKBACK, DEFAULT_RUN_TIME
from orderlake.silver import rules
from orderlake.silver.tables import Silver
from orderlake.sources.commits import CommitMetadata
from orderlake.sources.lake import Lake
from orderlake.sources.partitioned import PartitionedTable
from orderlake.warehouse.dimensions import store_customers
from orderlake.warehouse.facts import (
    FACT_COLUMNS,
    MUTABLE_FACT_COLUMNS,
    PAYMENT_COLUMNS,
    fact_table,
    order_facts,
    require_one_row_per_order,
)

logger = logging.getLogger(__name__)

_REFRESHED_THROUGH = "refreshed_through"


def refreshed_through(lake: Lake) -> datetime | None:
    """Return the fact table's high watermark: the time up to which all changes are known to be applied."""
    watermark = fact_table(lake).note(_REFRESHED_THROUGH)
    return datetime.fromisoformat(watermark) if watermark else None


def metadata_for_build(run_time: datetime) -> CommitMetadata:
    """Return commit metadata that sets the high watermark to the build's `run_time`."""
    return {_REFRESHED_THROUGH: run_time.isoformat()}


def metadata_for_refresh(
    lake: Lake, since: datetime, until: datetime
) -> CommitMetadata:
    """Return commit metadata that advances the watermark only if the window covers it, so gaps stay visible."""
    watermark = refreshed_through(lake) or since
    return metadata_for_build(until) if since <= watermark <= until else {}


def changed_orders_filter(silver: Silver, since: datetime) -> KeyFilter:
    """Build a key filter for orders whose order or payment record was updated at or after `since`."""
    changed_keys = (
        silver.changed_since(rule, since) for rule in (rules.ORDERS, rules.PAYMENTS)
    )
    return KeyFilter.storing(union_all(changed_keys).distinct())


def _flagged_facts(silver: Silver, since: datetime) -> DataFrame:
    """Return the facts with a `staged` flag, true if the order or payment was updated at or after `since`."""
    payments = silver.payments(*PAYMENT_COLUMNS, "updated_at").withColumnRenamed(
        "updated_at", "payment_updated_at"
    )
    is_staged = greatest("updated_at", "payment_updated_at") >= time_literal(since)
    facts = order_facts(silver.orders()).join(payments, "order_id", "left")
    return facts.select(*FACT_COLUMNS, is_staged.alias("staged"))


def recent_facts(silver: Silver, since: datetime) -> DataFrame:
    """Return the facts whose order or payment was updated at or after `since`.

    The timestamp filter runs after the join; otherwise a changed order would lose its unchanged payment.
    """
    return _flagged_facts(silver, since).where("staged").drop("staged")


def changed_facts(silver: Silver, since: datetime) -> DataFrame:
    """Return `recent_facts`, pruning unchanged orders before any shuffle. Suits tables where few orders changed."""
    return recent_facts(silver.narrowed_to(changed_orders_filter(silver, since)), since)


def merge_facts(
    table: PartitionedTable, updates: DataFrame, metadata: CommitMetadata | None = None
) -> None:
    """Upsert staged facts, writing only changed rows, then rewrite heavily modified month partitions.

    A duplicate `order_id` in the updates or the merged result fails the merge and leaves the table unchanged.
    """
    with staged(updates):
        require_unique(updates, "order_id", "the stage")
        keys = KeyFilter.of(updates.select("order_id"))
        with staged(
            merge_changes(
                keys.narrow(table.read()), updates, "order_id", MUTABLE_FACT_COLUMNS
            )
        ) as changes:
            table.upsert(changes, require_one_row_per_order, metadata)
    rewritten_months = table.rewrite_changed_partitions()
    logger.info(
        "merged %s staged facts and rewrote %s months", keys.size, len(rewritten_months)
    )


def refresh_facts(
    silver: Silver,
    lake: Lake,
    run_time: datetime,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> None:
    """Merge the facts that changed within the lookback window. Older changes are not picked up."""
    since = run_time - lookback
    merge_facts(
        fact_table(lake),
        changed_facts(silver, since),
        metadata_for_refresh(lake, since, run_time),
    )


def refresh_star(
    silver: Silver,
    lake: Lake,
    run_time: datetime,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> None:
    """Refresh the facts and reload the customer dimension. Idempotent and safe to retry after an interruption."""
    steps = [
        lambda: refresh_facts(silver, lake, run_time, lookback),
        lambda: store_customers(silver, lake),
    ]
    run_concurrently(lake.spark, steps)


def drift_after_refresh(
    stored_facts: DataFrame, silver: Silver, since: datetime
) -> DataFrame:
    """Report how `stored_facts` would differ from a full rebuild after merging changes from `since` onward.

    Returns one row per order and mismatched column, or 'missing' for an order the refresh would not insert.
    `staged` distinguishes changes to immutable columns from changes outside the lookback window.
    """
    value_columns = [name for name in FACT_COLUMNS if name != "order_id"]
    existing = stored_facts.select("order_id", struct(*value_columns).alias("stored"))
    joined = _flagged_facts(silver, since).join(existing, "order_id", "left")
    is_stored = col("stored").isNotNull()
    is_staged = col("staged")
    differences = [when(~is_stored & ~is_staged, "missing")]
    for name in value_columns:
        keeps_stored_value = (
            is_stored & ~is_staged if name in MUTABLE_FACT_COLUMNS else is_stored
        )
        differences.append(
            when(keeps_stored_value & ~col(name).eqNullSafe(col("stored")[name]), name)
        )
    mismatched = joined.where(~col("stored").eqNullSafe(struct(*value_columns)))
    return mismatched.select(
        "order_id", explode(array(*differences)).alias("difference"), "staged"
    ).dropna()


def stored_drift(lake: Lake) -> DataFrame:
    """Report how the current fact table differs from a full rebuild, to show when one is needed."""
    return drift_after_refresh(
        fact_table(lake).read(), Silver.stored_in(lake), since=datetime.max
    ).drop("staged")


@job
def fact_delta(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Select the facts whose order or payment changed within the lookback window, as a refresh would stage them."""
    return changed_facts(Silver.over(spark, data_dir), run_time - lookback)
