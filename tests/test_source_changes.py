"""Tests for changes a plain watermark load would miss: late commits and updates made by the lake's own jobs."""

from __future__ import annotations

import pytest

from orderlake.errors import DuplicateKeyError
from orderlake.ingestion.late_commits import ingest_with_overlap
from orderlake.operations.billing import bill_unpaid_orders
from orderlake.operations.maintenance import backfill_order_times, cancel_stale_orders
from orderlake.operations.tables import operational_table
from orderlake.plans.propagation import propagate_source_updates
from orderlake.schemas import ORDER_ITEMS, ORDERS, PAYMENT_CHANGES, PAYMENTS
from orderlake.sources.keyed import KeyedTable
from orderlake.warehouse.calendar import calendar_table
from tests.shop import (
    DAY,
    EARLIER,
    HOUR,
    NOW,
    TICK,
    make_item,
    order,
    payment,
    collect_sorted,
)


def test_recovers_only_late_commits_within_overlap_window(spark, shop):
    watermark = NOW - DAY
    timestamps = [
        (watermark, watermark),
        (watermark, watermark + TICK),
        (watermark - 2 * HOUR + TICK, NOW),
        (watermark - 2 * HOUR, NOW),
        (NOW, None),
    ]
    shop.add(
        PAYMENT_CHANGES,
        *(
            (n, *payment(1, 1, at=updated_at), committed_at)
            for n, (updated_at, committed_at) in enumerate(timestamps)
        ),
    )
    ingested_df = ingest_with_overlap(spark, shop.dir, run_times=[watermark, NOW])
    assert collect_sorted(ingested_df, "change_id", "run_no", "recovered") == [
        (0, 1, False),
        (1, 2, True),
        (2, 2, True),
    ]


def test_next_load_propagates_updates_to_fact_and_extends_calendar(spark, shop, lake):
    future_date = NOW + 400 * DAY
    shop.add(
        ORDERS, order(1), order(2, status="COMPLETED"), order(3, status="COMPLETED")
    )
    shop.add(ORDERS, order(4, status="CANCELLED", day=future_date, at=NOW))
    shop.add(ORDER_ITEMS, make_item(1, 3, 2))
    shop.add(PAYMENTS, payment(5, 2, 9, "PENDING"))
    assert collect_sorted(
        propagate_source_updates(spark, shop.dir, lake=lake).drop(
            "customer_id", "date_key"
        )
    ) == [
        (1, None, None, "CANCELLED", None, True, 0),
        (2, 9, "AED", "COMPLETED", "PAID", False, 1),
        (3, 20, None, "COMPLETED", "PENDING", False, 1),
        (4, None, None, "CANCELLED", None, True, 0),
    ]
    assert collect_sorted(calendar_table(lake).read().select("year").distinct()) == [
        (2025,),
        (2026,),
        (2027,),
    ]
    shop.add(PAYMENTS, payment(6, 1))
    with pytest.raises(DuplicateKeyError, match="payment_id 6"):
        operational_table(lake, PAYMENTS, shop.bronze)


def test_update_job_reads_newer_bronze_rows_and_preserves_earlier_updates(
    spark, shop, lake
):
    shop.add(ORDERS, order(1), order(3, status="COMPLETED", at=NOW))
    backfill_order_times(spark, shop.dir, lake=lake)
    shop.add(ORDERS, order(1, status="COMPLETED", at=NOW - DAY), order(2))
    assert collect_sorted(
        cancel_stale_orders(spark, shop.dir, lake=lake),
        "order_id",
        "status",
        "updated_at",
    ) == [
        (1, "COMPLETED", NOW - DAY),
        (2, "CANCELLED", NOW),
        (3, "COMPLETED", EARLIER),
    ]


def test_interrupted_sync_resumes_without_key_conflict_and_late_version_can_win_tiebreak(
    shop, lake, monkeypatch
):
    shop.add(ORDERS, order(1, status="COMPLETED"))
    operational_table(lake, ORDERS, shop.bronze)
    shop.add(ORDERS, order(1, status="PLACED"), order(2))
    original_upsert = KeyedTable.upsert

    def upsert_then_interrupt(table, df):
        original_upsert(table, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", upsert_then_interrupt)
        operational_table(lake, ORDERS, shop.bronze)
    shop.add(ORDERS, order(2, at=NOW))
    assert collect_sorted(operational_table(lake, ORDERS, shop.bronze).read()) == [
        order(1, status="PLACED"),
        order(2, at=NOW),
    ]


def test_billing_fails_when_source_reuses_issued_payment_id(spark, shop, lake):
    shop.add(ORDERS, order(1))
    assert collect_sorted(
        bill_unpaid_orders(spark, shop.dir, lake=lake), "payment_id", "order_id"
    ) == [(1, 1)]
    shop.add(PAYMENTS, payment(1, 2))
    with pytest.raises(DuplicateKeyError, match="payment_id 1 was issued for order 1"):
        bill_unpaid_orders(spark, shop.dir, lake=lake)
