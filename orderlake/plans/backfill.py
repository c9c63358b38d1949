"""Backfill missed daily refreshes.

Every merge into the fact table scans its existing rows and validates all of its keys. Because merging is
associative, each day is merged into a small staging table instead, which is then merged into the fact table
once, with the same result.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from orderlake.functions.dates import time_literal
from orderlake.operators.merge import merge_upsert
from orderlake.operators.versions import latest_per_key
from orderlake.schemas import ORDERS, PAYMENTS
from orderlake.session import staged
from orderlake.silver.tables import Silver
from orderlake.sources.bronze import Bronze, versions_as_of
from orderlake.sources.lake import Lake
from orderlake.sources.snapshots import SnapshotTable
from orderlake.warehouse.facts import MUTABLE_FACT_COLUMNS, fact_table
from orderlake.warehouse.refresh import (
    changed_orders_filter,
    merge_facts,
    recent_facts,
    metadata_for_refresh,
    refreshed_through,
)

logger = logging.getLogger(__name__)

DAY = timedelta(days=1)
FINISHED_DAY = "finished_day"


def backfill_days(
    bronze: Bronze, lake: Lake, start: date, end: date, days_per_batch: int = 7
) -> list[datetime]:
    """Refresh the fact table for each midnight from `start` to `end` inclusive, using Bronze as of that time.

    Each day's checkpoint is committed atomically with its rows, so an interrupted backfill resumes from the
    next day. Returns the cutoff times that were still pending.
    """
    last_refresh = refreshed_through(lake) or datetime.min
    cutoffs = (
        datetime.combine(start + n * DAY, time()) for n in range((end - start).days + 1)
    )
    pending = [cutoff for cutoff in cutoffs if cutoff > last_refresh]
    for offset in range(0, len(pending), days_per_batch):
        batch = pending[offset : offset + days_per_batch]
        staging_table = backfill_staging_table(lake, batch[0], batch[-1])
        _stage_days(bronze.as_of(batch[-1]), staging_table, batch)
        merge_facts(
            fact_table(lake),
            staging_table.read(),
            metadata_for_refresh(lake, batch[0] - DAY, batch[-1]),
        )
    return pending


def backfill_staging_table(lake: Lake, start: date, end: date) -> SnapshotTable:
    """Return the staging table for a date range's merged changes. Its `FINISHED_DAY` metadata tracks progress."""
    return SnapshotTable(
        lake.spark, lake.path(f"backfills/{start:%Y%m%d}_{end:%Y%m%d}")
    )


def _versions_at_midnights(versions: DataFrame, since: datetime) -> DataFrame:
    """Return the rows that are the latest version for their order at any midnight after `since`.

    This leaves at most one row per order per day, so a single repartition by order can serve all the days.
    """
    adjusted_time = col("updated_at") - lit(timedelta(microseconds=1))
    by_day = versions.withColumn(
        "_day", greatest(adjusted_time, time_literal(since)).cast("date")
    )
    return (
        latest_per_key(by_day, ["order_id", "_day"])
        .drop("_day")
        .repartition("order_id")
    )


def _stage_days(
    bronze: Bronze, staging_table: SnapshotTable, cutoffs: Sequence[datetime]
) -> None:
    """Merge unprocessed days into the staging table, filtering Bronze once for the whole batch."""
    last_staged_day = staging_table.note(FINISHED_DAY) or ""
    pending = [
        cutoff for cutoff in cutoffs if cutoff.date().isoformat() > last_staged_day
    ]
    if not pending:
        return
    since = pending[0] - DAY
    order_filter = changed_orders_filter(
        Silver.of(
            {spec: bronze.changed_since(spec, since) for spec in (ORDERS, PAYMENTS)}
        ),
        since,
    )
    with (
        staged(
            _versions_at_midnights(order_filter.narrow(bronze.read(ORDERS)), since)
        ) as orders,
        staged(
            _versions_at_midnights(order_filter.narrow(bronze.read(PAYMENTS)), since)
        ) as payments,
    ):
        for cutoff in pending:
            snapshot = Silver.of(
                {
                    ORDERS: versions_as_of(orders, cutoff),
                    PAYMENTS: versions_as_of(payments, cutoff),
                }
            )
            facts = recent_facts(snapshot, cutoff - DAY)
            if staging_table.exists():
                facts = merge_upsert(
                    staging_table.read(), facts, "order_id", MUTABLE_FACT_COLUMNS
                )
            staging_table.replace(facts, {FINISHED_DAY: cutoff.date().isoformat()})
            logger.info("staged the refresh of %s", cutoff.date())
