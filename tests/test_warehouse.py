"""Tests for the silver layer, star schema and incremental refresh, using hand-written data."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, datetime

import pytest

from orderlake import settings
from orderlake.errors import MissingInputError, DuplicateKeyError
from orderlake.quality.inputs import input_report
from orderlake.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS
from orderlake.silver import rules
from orderlake.silver.publish import publish_silver
from orderlake.silver.tables import Silver
from orderlake.warehouse.calendar import calendar_days, calendar_table, extend_dim_date
from orderlake.warehouse.dimensions import (
    customer_validity_periods,
    customer_table,
    reload_customers,
    store_customers,
)
from orderlake.warehouse.facts import (
    fact_table,
    find_duplicate_orders,
    sales_facts,
    store_sales_facts,
)
from orderlake.warehouse.refresh import (
    metadata_for_build,
    changed_facts,
    drift_after_refresh,
    merge_facts,
    refresh_facts,
    refresh_star,
    refreshed_through,
)
from tests.shop import (
    DAY,
    EARLIER,
    NOW,
    TICK,
    customer,
    make_item,
    money,
    order,
    payment,
    collect_sorted,
)

JANUARY = datetime(2026, 1, 5)


def test_deduplication_breaks_ties_on_raw_values_and_keeps_entire_row(shop):
    shop.add(
        CUSTOMERS,
        customer(1, name=" Zed", at=NOW),
        customer(
            1,
            name="Amy \t ",
            email=" ÀMY@Example.com ",
            country="ae ",
            segment=None,
            at=NOW,
        ),
        customer(1, name="Zoe", at=NOW - TICK),
    )
    assert collect_sorted(shop.silver().customers()) == [
        (1, "Amy \t", "àmy@example.com", "AE ", None, NOW)
    ]


def test_sales_facts_use_latest_payment_instead_of_sum(shop):
    shop.add(ORDERS, order(1), order(2, status="cancelled "))
    shop.add(PAYMENTS, payment(1, 1, 60), payment(2, 1, 40, "paid"), payment(3, 99))
    assert collect_sorted(sales_facts(shop.silver())) == [
        (1, 1, 20260315, money(40), "AED", "PLACED", "PAID"),
        (2, 1, 20260315, None, None, "CANCELLED ", None),
    ]


def test_order_item_deduplication_keeps_conflicting_rows(shop):
    shop.add(
        ORDER_ITEMS,
        make_item(1, 1),
        make_item(1, 1, at=NOW),
        make_item(2, 1, quantity=1),
        make_item(2, 1, quantity=2),
    )
    assert collect_sorted(shop.silver().order_items("quantity")) == [
        (1, 1),
        (2, 1),
        (2, 2),
    ]


def test_silver_is_unchanged_if_any_input_is_missing(shop, lake, tmp_path):
    shop.add(ORDERS, order(1))
    publish_silver(shop.bronze, lake, [rules.ORDERS])
    shop.add(ORDERS, order(2))
    (tmp_path / "emptied").mkdir()
    invalid_paths = {
        "products": str(tmp_path / "emptied"),
        "order_items": str(tmp_path / "absent"),
    }
    bronze = replace(shop.bronze, paths={**shop.bronze.paths, **invalid_paths})
    with pytest.raises(
        MissingInputError, match="emptied is empty; .*absent is missing"
    ):
        publish_silver(bronze, lake)
    assert collect_sorted(Silver.stored_in(lake).orders(), "order_id") == [(1,)]
    assert collect_sorted(input_report(bronze)) == [
        ("customers", "OK", 0),
        ("order_items", "MISSING", None),
        ("orders", "OK", 2),
        ("payments", "OK", 0),
        ("products", "EMPTY", None),
    ]


def test_bucket_count_is_based_on_monthly_row_count(shop, lake, monkeypatch):
    monkeypatch.setattr("orderlake.warehouse.facts._ROWS_PER_BUCKET", 2)
    shop.add(ORDERS, *(order(n, day=datetime(2026, 1 + n % 4, 1)) for n in range(24)))
    store_sales_facts(shop.silver(), lake)
    assert fact_table(lake).note("buckets") == 4


def test_partition_with_customer_skew_is_written_by_multiple_tasks(
    shop, lake, as_if_large, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    shop.add(ORDERS, *(order(n) for n in range(6000)))
    facts_df = store_sales_facts(shop.silver(), lake)
    assert facts_df.count() == 6000 and len(facts_df.inputFiles()) == 3


def test_default_calendar_has_two_years_with_english_names(spark):
    days = collect_sorted(calendar_days(spark))
    assert len(days) == 730
    assert days[0] == (
        20250101,
        date(2025, 1, 1),
        2025,
        1,
        "January",
        1,
        "Wednesday",
        1,
    )


def test_extend_dim_date_adds_full_years_and_is_idempotent(spark, shop, lake):
    shop.add(ORDERS, order(1, day=datetime(2028, 2, 29)), order(1, at=NOW))
    assert extend_dim_date(spark, shop.dir, lake=lake).count() == 3 * 365 + 366
    version = calendar_table(lake).current()
    extend_dim_date(spark, shop.dir, lake=lake)
    assert calendar_table(lake).current() == version


def test_changed_facts_includes_lookback_start_and_joins_unchanged_rows(shop):
    since = NOW - DAY
    shop.add(ORDERS, order(1, at=since), order(2, at=since - TICK), order(3))
    shop.add(
        PAYMENTS,
        payment(1, 1, 11),
        payment(3, 3, 33, at=NOW + DAY),
        payment(4, 99, at=NOW),
    )
    assert collect_sorted(
        changed_facts(shop.silver(), since), "order_id", "amount"
    ) == [(1, money(11)), (3, money(33))]


@pytest.fixture
def changed_shop(shop, lake):
    """Return a shop dataset with a two-day-old fact table and later source inserts and updates."""
    shop.add(CUSTOMERS, customer(1), customer(1, "Business", at=NOW))
    shop.add(
        ORDERS, order(1), order(2), order(3, day=JANUARY), order(4, day=NOW, at=NOW)
    )
    shop.add(
        ORDERS,
        order(1, 7, "COMPLETED", NOW, NOW),
        order(3, 1, "CANCELLED", JANUARY, NOW - DAY - TICK),
    )
    shop.add(
        PAYMENTS,
        payment(1, 1, 25, at=NOW),
        payment(2, 2),
        payment(2, 2, None, None, at=NOW),
    )
    store_sales_facts(
        shop.silver(NOW - 2 * DAY), lake, metadata_for_build(NOW - 2 * DAY)
    )
    return shop


def test_refresh_updates_mutable_columns_inserts_new_orders_and_is_idempotent(
    changed_shop, lake
):
    table = fact_table(lake)
    original_files = set(table.read().inputFiles())
    refresh_star(changed_shop.silver(), lake, NOW)
    assert collect_sorted(table.read()) == [
        (1, 1, 20260315, money(25), None, "COMPLETED", "PAID"),
        (2, 1, 20260315, None, "AED", "PLACED", None),
        (3, 1, 20260105, None, None, "PLACED", None),
        (4, 1, 20260701, None, None, "PLACED", None),
    ]
    assert collect_sorted(customer_table(lake).read(), "segment") == [("Business",)]
    assert original_files < set(table.read().inputFiles())
    files_after_refresh = table.read().inputFiles()
    refresh_star(changed_shop.silver(), lake, NOW)
    assert table.read().inputFiles() == files_after_refresh


def test_refresh_advances_watermark_only_if_lookback_leaves_no_gap(changed_shop, lake):
    refresh_facts(changed_shop.silver(), lake, NOW)
    assert refreshed_through(lake) == NOW - 2 * DAY
    refresh_facts(changed_shop.silver(), lake, NOW, lookback=2 * DAY)
    assert refreshed_through(lake) == NOW


def test_drift_report_distinguishes_insert_only_columns_from_missed_changes(
    changed_shop, lake
):
    changed_shop.add(ORDERS, order(5, at=NOW - DAY - TICK))
    assert collect_sorted(
        drift_after_refresh(fact_table(lake).read(), changed_shop.silver(), NOW - DAY)
    ) == [
        (1, "currency", True),
        (1, "customer_id", True),
        (1, "date_key", True),
        (3, "order_status", False),
        (5, "missing", False),
    ]


def test_merge_rejects_duplicate_orders_in_staging_or_result(changed_shop, lake):
    table = fact_table(lake)
    facts_df = sales_facts(changed_shop.silver())
    table.replace(table.read().union(table.read().where("order_id = 3")), buckets=2)
    version = table.current()
    with pytest.raises(DuplicateKeyError, match="the stage"):
        merge_facts(table, facts_df.union(facts_df))
    with pytest.raises(DuplicateKeyError, match="the sales fact"):
        merge_facts(table, facts_df.where("order_id = 4"))
    assert table.current() == version
    assert collect_sorted(find_duplicate_orders(table.read())) == [(3, 2, 1)]


def test_fact_table_stays_queryable_in_catalog_during_refresh(
    spark, changed_shop, lake, configure, monkeypatch
):
    configure({settings.REWRITE_MIN_ROWS: "1"})
    row_counts, original_sql = [], spark.sql

    def sql_spy(statement):
        result = original_sql(statement)
        row_counts.append(spark.table(lake.database.qualified("fact_sales")).count())
        return result

    monkeypatch.setattr(spark, "sql", sql_spy)
    refresh_facts(changed_shop.silver(), lake, NOW)
    assert row_counts == sorted(row_counts) and set(row_counts) == {3, 4}


def test_reload_customers_overwrites_values_and_reports_change_type(shop, lake):
    shop.add(CUSTOMERS, customer(1), customer(2, None), customer(3, at=NOW))
    shop.add(CUSTOMERS, customer(1, None, at=NOW), customer(2, None, "ae", at=NOW))
    store_customers(shop.silver(NOW - DAY), lake)
    reloaded = collect_sorted(
        reload_customers(shop.silver(), lake), "customer_id", "segment", "change_type"
    )
    assert reloaded == [(1, None, "CHANGED"), (2, None, "SAME"), (3, "Leisure", "NEW")]
    assert "change_type" not in customer_table(lake).read().columns


def test_new_scd2_version_starts_only_when_normalized_values_change(shop):
    timestamps = [EARLIER + n * DAY for n in range(4)]
    states = [("Leisure", "AE"), ("Leisure", "ae"), (None, "AE"), ("Leisure", "AE")]
    shop.add(
        CUSTOMERS,
        *(
            customer(1, *state, at=updated_at)
            for state, updated_at in zip(states, timestamps)
        ),
    )
    periods_df = customer_validity_periods(shop.bronze.read(CUSTOMERS))
    assert collect_sorted(
        periods_df, "version_no", "segment", "valid_from", "valid_to", "is_current"
    ) == [
        (1, "Leisure", timestamps[0], timestamps[2], False),
        (2, None, timestamps[2], timestamps[3], False),
        (3, "Leisure", timestamps[3], None, True),
    ]
