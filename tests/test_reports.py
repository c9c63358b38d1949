"""Tests for report behaviour the SQL comparisons cannot cover: row order, nulls, approximations and query plans."""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from orderlake.errors import SchemaDriftError
from orderlake.quality.keys import approx_hot_keys
from orderlake.reports.dashboard import (
    customer_measures,
    order_status_breakdown,
    sales_by_month,
    sales_measures,
)
from orderlake.reports.estimates import (
    approx_active_customers,
    approx_order_value_quantiles,
)
from orderlake.reports.segments import revenue_by_segment
from orderlake.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS
from orderlake.warehouse.facts import sales_facts
from tests.shop import (
    ShopDataset,
    make_arrow_table,
    customer,
    make_item,
    money,
    order,
    payment,
    collect_sorted,
)


def test_segments_are_sorted_by_descending_revenue_with_nulls_last(spark, shop):
    shop.add(CUSTOMERS, customer(1, "A"), customer(2, "B"), customer(3, None))
    shop.add(ORDERS, *(order(n, customer_id=n) for n in range(1, 5)))
    shop.add(PAYMENTS, payment(2, 2, -5), payment(3, 3, 7), payment(4, 4, 99))
    report = [tuple(row) for row in revenue_by_segment(spark, shop.dir).collect()]
    assert report == [(None, 1, money(7)), ("B", 1, money(-5)), ("A", 1, None)]


def test_months_are_sorted_chronologically_with_out_of_calendar_sales_last(spark, shop):
    days = [
        datetime(2027, 1, 1),
        datetime(2026, 2, 1),
        datetime(2025, 12, 31),
        datetime(2026, 10, 1),
    ]
    shop.add(ORDERS, *(order(n, day=day) for n, day in enumerate(days)))
    months = [row.month_name for row in sales_by_month(spark, shop.dir).collect()]
    assert months == ["December", "February", "October", None]


def test_measure_is_null_when_no_rows_match(spark, shop):
    statuses = {
        1: ["PLACED"],
        2: ["cancelled "],
        3: ["CANCELLED", "PLACED", " CANCELLED", "", None],
        4: [None],
    }
    shop.add(
        ORDERS,
        *(
            order(10 * key + n, key, status)
            for key in statuses
            for n, status in enumerate(statuses[key])
        ),
    )
    shop.add(
        PAYMENTS,
        payment(1, 10, 5, "FAILED"),
        payment(2, 20, 6),
        payment(3, 31, 7, "paid "),
    )
    assert collect_sorted(customer_measures(spark, shop.dir)) == [
        (1, money(5), None, 1, None, None),
        (2, None, None, None, 1, 1.0),
        (3, money(7), money(7), 3, 1, 0.25),
        (4, None, None, None, None, None),
    ]


def test_order_count_measure_ignores_status_grouping(spark, shop):
    shop.add(
        ORDERS,
        *(
            order(n, status=status)
            for n, status in enumerate(["DONE", "done", "PLACED", "CANCELLED"])
        ),
    )
    assert collect_sorted(order_status_breakdown(spark, shop.dir)) == [
        ("CANCELLED", 1, 3),
        ("DONE", 2, 3),
        ("PLACED", 1, 3),
    ]
    with pytest.raises(ValueError, match="order_status"):
        sales_measures(sales_facts(shop.silver()), ["order_status"])


def test_report_raises_schema_drift_error_on_renamed_column(spark, shop):
    shop.add_file(
        PAYMENTS,
        make_arrow_table(PAYMENTS.schema, [payment(1, 1)]).rename_columns(
            {"amount": "total"}
        ),
    )
    with pytest.raises(SchemaDriftError, match="column amount is missing"):
        revenue_by_segment(spark, shop.dir)


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    """Build a dataset with one row per order and cardinality too high for the sketches to be exact."""
    rng = random.Random(5)
    shop = ShopDataset(spark, tmp_path_factory.mktemp("busy"))
    days = [datetime(2024, 12, 31), datetime(2026, 1, 1), datetime(2026, 2, 1)]
    statuses = ["PLACED"] * 8 + ["cancelled ", None]

    def sample_skewed_key() -> int:
        return rng.choices([1, 2, 3, rng.randrange(50_000)], [33, 0.5, 0.1, 66])[0]

    def sample_amount() -> int | None:
        return None if rng.random() < 0.05 else round(rng.lognormvariate(7, 1.5)) - 100

    shop.add(
        CUSTOMERS,
        *(
            customer(n, rng.choice(["Business", "business ", None]))
            for n in range(30_000)
        ),
    )
    shop.add(
        ORDERS,
        *(
            order(n, sample_skewed_key(), rng.choice(statuses), rng.choice(days))
            for n in range(60_000)
        ),
    )
    shop.add(PAYMENTS, *(payment(n, n, sample_amount()) for n in range(59_000)))
    shop.add(
        ORDER_ITEMS,
        *(make_item(n, n // 2, product_id=sample_skewed_key()) for n in range(60_000)),
    )
    return shop


def active_orders(shop) -> list[tuple]:
    return [row for row in shop.rows[ORDERS] if row[3] == "PLACED"]


def test_approx_active_customers_are_within_five_percent(spark, busy):
    customers_by_period = defaultdict(list)
    for _, customer_id, day, *_ in active_orders(busy):
        for period in ((day.year, day.month), (day.year, None), (None, None)):
            customers_by_period[period].append(customer_id)
    rows = approx_active_customers(spark, busy.dir).collect()
    assert Counter((row.year, row.month) for row in rows) == Counter(
        customers_by_period.keys()
    )
    for year, month, order_count, customer_count in rows:
        assert order_count == len(customers_by_period[year, month])
        assert customer_count == pytest.approx(
            len(set(customers_by_period[year, month])), rel=0.05
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, busy, as_if_large
):
    segments = {row[0]: row[4] for row in busy.rows[CUSTOMERS]}
    amount_by_order = {
        row[1]: row[2] for row in busy.rows[PAYMENTS] if row[2] is not None
    }
    amounts_by_segment = defaultdict(list)
    for order_id, customer_id, *_ in active_orders(busy):
        if order_id in amount_by_order:
            amounts_by_segment[segments.get(customer_id)].append(
                amount_by_order[order_id]
            )
    rows = approx_order_value_quantiles(spark, busy.dir).collect()
    assert Counter(row.segment for row in rows) == Counter(amounts_by_segment.keys())
    for segment, n, *estimates in rows:
        amounts = sorted(amounts_by_segment[segment])
        tolerance = 0.002 * n + 1
        assert n == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert (
                bisect_left(amounts, estimate) + 1 - tolerance
                <= quantile * n
                <= bisect_right(amounts, estimate) + tolerance
            )


def test_detects_all_hot_keys_with_counts_within_tolerance(spark, busy):
    exact_counts = {
        "orders.customer_id": Counter(row[1] for row in busy.rows[ORDERS]),
        "order_items.product_id": Counter(row[2] for row in busy.rows[ORDER_ITEMS]),
    }
    rows = collect_sorted(approx_hot_keys(spark, busy.dir))
    assert [row[:2] for row in rows] == [
        (column, value) for column in sorted(exact_counts) for value in (1, 2)
    ]
    for column, value, estimate, total in rows:
        assert total == 60_000
        assert abs(estimate - exact_counts[column][value]) <= 0.001 * total
