"""Tests that streaming results match batch results regardless of arrival order, restarts and replays."""

from __future__ import annotations

import os
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from orderlake.errors import OrderlakeError, SchemaDriftError
from orderlake.jobs import all_jobs, area_of, get_reference_sql
from orderlake.schemas import CUSTOMERS, ORDERS, PAYMENTS
from orderlake.silver import rules
from orderlake.sources.bronze import Bronze
from orderlake.sources.commits import VersionedTable
from orderlake.sources.keyed import KeyedTable
from orderlake.streaming.alerts import OverdueStream
from orderlake.streaming.facts import FactStream
from orderlake.streaming.landing import LandingStream
from orderlake.streaming.reports import DailyMeasuresStream, SegmentRevenueStream
from orderlake.streaming.silver import SilverStream
from orderlake.streaming.state import IDS_PER_RANGE
from tests.shop import (
    DAY,
    EARLIER,
    HOUR,
    NOW,
    TICK,
    make_arrow_table,
    customer,
    money,
    order,
    payment,
    collect_sorted,
    same_rows,
)

STREAM_JOBS = {
    name: job for name, job in all_jobs().items() if area_of(job) == "streaming"
}


def fail_after(patch, target, method_name: str, calls: int = 1) -> None:
    """Simulate a crash by patching a method to raise once it has completed `calls` invocations."""
    original = getattr(target, method_name)
    results = []

    def failing_wrapper(*args):
        results.append(original(*args))
        if len(results) >= calls:
            raise RuntimeError("power cut")
        return results[-1]

    patch.setattr(target, method_name, failing_wrapper)


@pytest.mark.parametrize("commits", [1, 2])
def test_crash_between_commits_within_batch_does_not_double_count(
    shop, lake, monkeypatch, commits
):
    shop.add(CUSTOMERS, customer(1))
    shop.add(ORDERS, order(1), order(2, customer_id=2))
    shop.add(PAYMENTS, payment(1, 1, 10), payment(3, 3, 5))
    assert collect_sorted(SegmentRevenueStream(lake).catch_up(shop.bronze)) == [
        ("Leisure", 1, money(10))
    ]
    shop.add(CUSTOMERS, customer(1, "Business", at=NOW), customer(2, None))
    shop.add(ORDERS, order(3))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after(patch, VersionedTable, "_publish", commits)
        SegmentRevenueStream(lake).catch_up(shop.bronze)
    assert collect_sorted(SegmentRevenueStream(lake).catch_up(shop.bronze)) == [
        (None, 1, None),
        ("Business", 2, money(15)),
    ]


@pytest.mark.parametrize("commits", [1, 2])
def test_crash_during_first_batch_does_not_double_count(
    shop, lake, monkeypatch, commits
):
    shop.add(CUSTOMERS, customer(1))
    shop.add(ORDERS, order(1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after(patch, VersionedTable, "_publish", commits)
        SegmentRevenueStream(lake).catch_up(shop.bronze)
    shop.add(CUSTOMERS, customer(1, "Business", at=NOW))
    shop.add(PAYMENTS, payment(1, 1, 10))
    assert collect_sorted(SegmentRevenueStream(lake).catch_up(shop.bronze)) == [
        ("Business", 1, money(10))
    ]


def test_order_date_change_retracts_old_daily_aggregate(shop, lake):
    shop.add(ORDERS, order(1))
    shop.add(PAYMENTS, payment(1, 1, 10))
    assert collect_sorted(DailyMeasuresStream(lake).catch_up(shop.bronze)) == [
        (20260315, money(10), money(10), 1, None, None)
    ]
    shop.add(ORDERS, order(1, status="CANCELLED", day=NOW, at=NOW))
    assert collect_sorted(DailyMeasuresStream(lake).catch_up(shop.bronze)) == [
        (20260701, None, None, None, 1, 1.0)
    ]


def test_fact_stream_joins_late_arriving_order_and_preserves_existing_customer_id(
    shop, lake
):
    shop.add(ORDERS, order(1))
    shop.add(PAYMENTS, payment(2, 2, 20))
    assert collect_sorted(FactStream(lake).catch_up(shop.bronze), "order_id") == [(1,)]
    shop.add(ORDERS, order(1, 7, "completed", NOW, NOW), order(2))
    shop.add(PAYMENTS, payment(1, 1, 10, "paid"))
    stream = FactStream(lake)
    assert collect_sorted(stream.catch_up(shop.bronze)) == [
        (1, 1, 20260315, money(10), None, "COMPLETED", "PAID"),
        (2, 1, 20260315, money(20), "AED", "PLACED", "PAID"),
    ]
    assert same_rows(stream.orders.read(), shop.silver().orders())
    assert same_rows(stream.payments.read(), shop.silver().payments())


def test_overdue_alerts_are_retracted_on_update_and_added_after_deadline(shop, lake):
    shop.add(ORDERS, order(1), order(2), order(3), order(4, day=NOW - HOUR))
    assert collect_sorted(
        OverdueStream(lake, NOW).catch_up(shop.bronze), "order_id"
    ) == [(1,), (2,), (3,)]
    shop.add(ORDERS, order(1, status="CANCELLED", at=NOW))
    shop.add(
        PAYMENTS,
        payment(2, 2, paid_at=EARLIER + DAY),
        payment(3, 3, paid_at=EARLIER + DAY + TICK),
    )
    assert collect_sorted(
        OverdueStream(lake, NOW).catch_up(shop.bronze), "order_id"
    ) == [(3,)]
    assert collect_sorted(OverdueStream(lake, NOW + DAY).result(), "order_id") == [
        (3,),
        (4,),
    ]


def test_each_landed_batch_has_one_audit_row_even_if_replayed(shop, lake, monkeypatch):
    shop.add(ORDERS, order(1), order(1))
    shop.add(ORDERS, order(1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after(patch, LandingStream, "store", calls=2)
        LandingStream(lake, ORDERS).catch_up(shop.bronze, max_files=1)
    stream = LandingStream(lake, ORDERS)
    assert stream.catch_up(shop.bronze, max_files=1).count() == 3
    assert collect_sorted(stream.audit.read(), "rows_written") == [(0,), (1,), (2,)]


def test_landing_stream_rejects_same_source_and_target(lake):
    with pytest.raises(OrderlakeError, match="both the source and the target"):
        LandingStream(lake, ORDERS).start(Bronze.landed_in(lake))


def test_running_stream_processes_files_regardless_of_age(shop, lake):
    shop.add(ORDERS, order(1))
    stream = SilverStream(lake, rules.ORDERS)
    stream.catch_up(shop.bronze)
    shop.add(ORDERS, order(2))
    os.utime(max(shop.folder(ORDERS).iterdir()), (0, 0))
    query = stream.start(shop.bronze, every=timedelta(milliseconds=200))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(stream.result(), "order_id") == [(1,), (2,)]


@pytest.mark.parametrize(
    "make",
    [
        partial(LandingStream, spec=ORDERS),
        partial(SilverStream, rule=rules.ORDERS),
        DailyMeasuresStream,
    ],
)
def test_running_stream_fails_on_schema_drift_without_changing_output(shop, lake, make):
    shop.add(ORDERS, order(1))
    stream = make(lake)
    query = stream.start(shop.bronze, every=timedelta(milliseconds=200))
    try:
        query.processAllAvailable()
        rows_before = collect_sorted(stream.result())
        shop.add_file(
            ORDERS,
            make_arrow_table(ORDERS.schema, [order(1, at=NOW)]).drop_columns("status"),
        )
        with pytest.raises(StreamingQueryException, match="column status is missing"):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert len(rows_before) == 1 and collect_sorted(stream.result()) == rows_before


def test_fact_stream_fails_on_duplicate_keys_in_target(shop, lake):
    shop.add(ORDERS, order(1))
    stream = FactStream(lake)
    facts_df = stream.catch_up(shop.bronze)
    stream.facts.replace(facts_df.union(facts_df))
    shop.add(ORDERS, order(2))
    with pytest.raises(
        StreamingQueryException, match="the sales fact repeats 1 of its keys"
    ):
        stream.catch_up(shop.bronze)
    assert collect_sorted(stream.result(), "order_id") == [(1,), (1,)]


def test_state_lookup_prunes_partitions_to_batch_key_ranges(shop, lake, monkeypatch):
    shop.add(ORDERS, *(order(n * IDS_PER_RANGE) for n in range(5)))
    DailyMeasuresStream(lake).catch_up(shop.bronze)
    scanned_partitions = set()
    original_lookup = KeyedTable.lookup

    def lookup_spy(table, keys):
        scanned_partitions.update(
            file.split("/")[-2]
            for file in original_lookup(table, keys).inputFiles()
            if "key_range=" in file
        )
        return original_lookup(table, keys)

    monkeypatch.setattr(KeyedTable, "lookup", lookup_spy)
    shop.add(ORDERS, order(0, status="CANCELLED", at=NOW), order(4 * IDS_PER_RANGE + 1))
    assert collect_sorted(
        DailyMeasuresStream(lake).catch_up(shop.bronze),
        "order_count",
        "cancelled_orders",
    ) == [(5, 1)]
    assert scanned_partitions == {"key_range=0", "key_range=4"}


def test_stream_start_raises_on_schema_drift(shop, lake):
    shop.add_file(
        ORDERS, make_arrow_table(ORDERS.schema, [order(1)]).drop_columns("status")
    )
    with pytest.raises(SchemaDriftError):
        SilverStream(lake, rules.ORDERS).start(shop.bronze)
