"""Tests job output on a small dataset against results calculated by hand from each job's specification."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from orderlake.jobs import all_jobs
from orderlake.schemas import (
    CUSTOMERS,
    LOAD_AUDIT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRINCIPALS,
    PRODUCTS,
    ROLE_MEMBERS,
    WATERMARKS,
)
from tests.shop import (
    DAY,
    EARLIER,
    HOUR,
    NOW,
    ShopDataset,
    customer,
    make_item,
    load,
    order,
    payment,
    make_product,
    collect_sorted,
)

MARCH = EARLIER
APRIL = datetime(2026, 4, 10)
MAY = datetime(2026, 5, 20)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> ShopDataset:
    """Build a shop dataset with three non-cancelled orders.

    Orders 1 and 2 belong to a customer who moved to the Business segment in April.
    Order 9 references an unknown customer.
    """
    shop = ShopDataset(spark, tmp_path_factory.mktemp("example"))
    shop.add(
        CUSTOMERS,
        customer(1),
        customer(1, "Business", name=" Ada ", at=APRIL),
        customer(2, " leisure", "US"),
    )
    shop.add(
        PRODUCTS,
        make_product(1, 12),
        make_product(1, 10, name=" Lamp ", at=MAY),
        make_product(2, 5, name=None),
    )
    shop.add(
        ORDERS,
        order(1),
        order(1),
        order(1, status="completed", at=MARCH + 3 * HOUR),
        order(2, day=MAY, at=MAY),
    )
    shop.add(
        ORDERS,
        order(3, 2),
        order(3, 2, "CANCELLED", at=NOW),
        order(9, 7, "lost", day=MAY, at=MAY),
    )
    shop.add(
        ORDER_ITEMS,
        make_item(1, 1, 10),
        make_item(1, 1, 10),
        make_item(2, 2, 2, 8),
        make_item(3, 3, 1, 5, 2),
        make_item(4, 5, 1, 1, 3),
    )
    shop.add(
        PAYMENTS,
        payment(1, 1, 60),
        payment(1, 1, 60),
        payment(2, 1, 40, "PENDING"),
        payment(2, 1, 40, at=APRIL),
    )
    shop.add(
        PAYMENTS,
        payment(3, 2, 16, "pending ", "usd", at=NOW),
        payment(4, 3, 5),
        payment(5, 6, 1),
    )
    shop.add(
        WATERMARKS, ("orders", NOW - DAY, None, None), ("payments", NOW, None, None)
    )
    shop.add(
        LOAD_AUDIT,
        load(1, "orders", APRIL, 3, after=MARCH - DAY, until=APRIL),
        load(2, "orders", MAY, None, "FAILED", error="timeout"),
        load(3, "orders", MAY + HOUR, None, "RUNNING"),
        load(4, "orders", NOW, 7, after=MAY, until=NOW),
        load(5, "orders", NOW, 1, "success ", after=MAY, until=NOW),
    )
    shop.add(
        PRINCIPALS, (1, "db_owner", "DATABASE_ROLE"), (2, "admins", "DATABASE_ROLE")
    )
    shop.add(PRINCIPALS, (3, "reporting_role", "DATABASE_ROLE"))
    shop.add(PRINCIPALS, (10, "kim", None), (11, "lee", None), (12, "max", None))
    shop.add(ROLE_MEMBERS, (2, 1), (10, 2), (10, 3), (11, 3), (12, 99), (99, 1))
    return shop


EXPECTED = {
    "revenue_by_segment_as_ordered": [
        ("Business", "Business", 1, 16),
        ("Leisure", "Business", 1, 40),
    ],
    "customer_cohort_revenue": [
        (date(2026, 3, 1), 0, 1, 1, 40),
        (date(2026, 3, 1), 2, 1, 1, 16),
        (date(2026, 5, 1), 0, 1, 1, None),
    ],
    "customer_revenue_share": [(1, 56, 56, 1.0), (7, None, 56, None)],
    "order_status_transitions": [
        ("PLACED", "CANCELLED", 1, 107.5 * 24),
        ("PLACED", "COMPLETED", 1, 3.0),
    ],
    "product_price_variance": [(1, 10, 2, 1, 116, -4)],
    "revenue_by_currency": [(202603, "AED", 1, 40, 40), (202605, "USD", 1, 16, None)],
    "revenue_restatement": [(202603, 45, 40, -5), (202605, 0, 16, 16)],
    "sales_by_product": [(1, "Lamp", "Home", 2, 12, 116, 1)],
    "sales_by_segment": [(None, None), (" leisure", None), ("Business", 56)],
    "top_customers": [(1, 1, "Ada", "Business", 2, 56)],
    "unpaid_revenue_aging": [
        (None, None, "31-60", 1, None),
        ("PENDING", "USD", "31-60", 1, 16),
    ],
    "duplicate_keys": [
        ("bronze_order_items", 1, None, 2, 1),
        ("bronze_orders", 1, MARCH, 2, 1),
        ("bronze_payments", 1, MARCH, 2, 1),
        ("bronze_products", 1, None, 2, 2),
    ],
    "order_id_gaps": [(4, 8, 5, 2)],
    "orphan_rows": [
        ("order_items.order_id", 4, 5, 1),
        ("order_items.product_id", 4, 3, 1),
        ("orders.customer_id", 9, 7, 1),
        ("payments.order_id", 5, 6, 1),
    ],
    "payment_item_reconciliation": [(1, 40, 100, -60, 2)],
    "revenue_layer_reconciliation": [
        ("NOT_LIVE", 1, 5),
        ("NO_ORDER", 1, 1),
        ("OLD_VERSION", 1, 40),
        ("OTHER_PAYMENT", 1, 60),
        ("REPEATED", 1, 60),
        ("REVENUE", 2, 56),
    ],
    "table_row_counts": [
        ("customers", 3, 2, APRIL),
        ("order_items", 5, 4, MARCH),
        ("orders", 7, 4, NOW),
        ("payments", 7, 5, NOW),
        ("products", 3, 2, MAY),
    ],
    "unreported_payments": [(1, 2, 100, 40, 60)],
    "audit_window_reconciliation": [(4, "orders", MAY, NOW, 7, 1)],
    "load_outages": [(2, "orders", MAY, 2, "timeout", NOW)],
    "recent_change_counts": [("customers", 0), ("orders", 1), ("payments", 1)],
    "watermark_chain_breaks": [
        (4, "orders", "GAP", APRIL, MAY),
        (5, "orders", "OVERLAP", NOW, MAY),
    ],
    "silver_products": [(1, "Lamp", "Home", 10), (2, None, "Home", 5)],
    "dim_product": [(1, "Lamp", "Home", 10), (2, None, "Home", 5)],
    "fact_order_items": [
        (1, 1, 1, 10, 10, 1, 20260315, "COMPLETED", 100),
        (2, 2, 1, 2, 8, 1, 20260520, "PLACED", 16),
        (3, 3, 2, 1, 5, 2, 20260315, "CANCELLED", 5),
    ],
    "principal_access_review": [
        (10, "kim", True, "CLEAR", 2),
        (11, "lee", False, "DENIED", 1),
        (12, "max", False, "MASKED", 1),
    ],
    "backfill_order_times": [
        (1, 1, MARCH, "completed", MARCH, MARCH),
        (2, 1, MAY, "PLACED", MAY, MAY),
        (3, 2, MARCH, "CANCELLED", MARCH, MARCH),
        (9, 7, MAY, "lost", MAY, MAY),
    ],
    "correct_customer_segments": [
        customer(1, "Business", name=" Ada ", at=APRIL),
        customer(2, "Leisure", "US", at=NOW),
    ],
    "open_orders_unsettled": [(2, 1, 20260520, 16, "usd", "PLACED", "PENDING ")],
}

# For jobs with large outputs: (total row count, filter condition, expected matching rows).
EXPECTED_SUBSETS = {
    "daily_open_orders": (
        109,
        "opened + closed > 0 OR full_date = '2026-06-01'",
        [
            (MARCH.date(), 2, 1, 1),
            (MAY.date(), 1, 0, 2),
            (date(2026, 6, 1), 0, 0, 2),
            (NOW.date(), 0, 1, 1),
        ],
    ),
    "daily_revenue_trend": (
        730,
        "revenue > 0 OR full_date IN ('2025-03-15', '2026-05-26', '2026-05-27')",
        [
            (date(2025, 3, 15), 0, 0, 0, None),
            (date(2026, 3, 15), 40, 40, 40, 0),
            (date(2026, 5, 20), 16, 16, 56, 0),
            (date(2026, 5, 26), 0, 16, 56, 0),
            (date(2026, 5, 27), 0, 0, 56, 0),
        ],
    ),
    "month_segment_grid": (
        48,
        "orders + revenue <> 0",
        [(2026, 3, "Business", 1, 40), (2026, 5, "Business", 1, 16)],
    ),
    "sales_measures_cube": (
        24,
        "rolled_up IN (3, 7)",
        [
            (3, 202603, None, None, 40, 40, 1, 1, 0.5),
            (3, 202605, None, None, 16, None, 2, None, None),
            (7, None, None, None, 56, 40, 3, 1, 0.25),
        ],
    ),
    "constraint_violations": (
        45,
        "violations > 0",
        [
            ("bronze_customers", "segment", "domain", 1),
            ("bronze_orders", "status", "domain", 1),
            ("bronze_products", "product_name", "not_null", 1),
        ],
    ),
    "extraction_backlog": (
        3,
        "hours_behind < 99",
        [("orders", NOW - DAY, 24, 1, NOW), ("payments", NOW, 0, 0, None)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, example, name):
    assert collect_sorted(all_jobs()[name](spark, example.dir)) == EXPECTED[name]


@pytest.mark.parametrize("name", EXPECTED_SUBSETS)
def test_job_returns_expected_row_count_and_subset(spark, example, name):
    (expected_count, condition, expected_rows), result_df = EXPECTED_SUBSETS[
        name
    ], all_jobs()[name](spark, example.dir)
    assert (result_df.count(), collect_sorted(result_df.where(condition))) == (
        expected_count,
        expected_rows,
    )


def test_daily_open_orders_covers_any_year_and_keeps_null_status_orders_open(
    spark, shop
):
    opened_at = datetime(2024, 12, 31)
    closed_at = datetime(2027, 1, 1)
    shop.add(
        ORDERS,
        order(1, at=opened_at),
        order(1, status=None),
        order(1, status="COMPLETED", at=closed_at),
    )
    first_row, *middle_rows, last_row = collect_sorted(
        all_jobs()["daily_open_orders"](spark, shop.dir)
    )
    assert (first_row, last_row) == (
        (opened_at.date(), 1, 0, 1),
        (closed_at.date(), 0, 1, 0),
    )
    assert [row[1:] for row in middle_rows] == [(0, 0, 1)] * 730
