"""Tests for billing, bulk updates, quarantine and random sampling."""

from __future__ import annotations

import math
from collections import Counter

from orderlake.operations.billing import PAYMENT_LOG, bill_unpaid_orders
from orderlake.operations.campaigns import random_product_offers, sample_customers
from orderlake.operations.maintenance import cancel_stale_orders
from orderlake.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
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
    make_product,
    collect_sorted,
)


def test_billing_continues_id_sequence_quarantines_overflows_and_is_idempotent(
    spark, shop, lake
):
    shop.add(
        ORDERS, order(5), order(4), order(3), order(2, status="cancelled"), order(1)
    )
    shop.add(
        ORDER_ITEMS,
        make_item(1, 5, 3, "2.50"),
        make_item(1, 5, 3, "2.50"),
        make_item(2, 4, -2, "50000000.00"),
    )
    shop.add(PAYMENTS, payment(40, 1, status="FAILED"))
    assert collect_sorted(bill_unpaid_orders(spark, shop.dir, lake=lake)) == [
        (41, 3, money(0), "AED", "PENDING", None, NOW, NOW),
        (42, 5, money("7.50"), "AED", "PENDING", None, NOW, NOW),
    ]
    assert collect_sorted(
        spark.table(lake.database.qualified("unbillable_orders"))
    ) == [(4, 1, money(-100_000_000))]
    assert bill_unpaid_orders(spark, shop.dir, lake=lake).isEmpty()
    shop.add(ORDERS, order(6))
    assert collect_sorted(
        bill_unpaid_orders(spark, shop.dir, lake=lake), "payment_id", "order_id"
    ) == [(43, 6)]
    assert collect_sorted(spark.read.parquet(lake.path(PAYMENT_LOG)), "payment_id") == [
        (40,),
        (41,),
        (42,),
        (43,),
    ]


def test_cancels_only_open_orders_older_than_cutoff_and_is_idempotent(
    spark, shop, lake
):
    cutoff = NOW - 30 * DAY
    shop.add(
        ORDERS,
        order(1, status="confirmed ", day=cutoff - TICK),
        order(2, day=cutoff),
        order(3, status=None),
    )
    for _ in range(2):
        rows = collect_sorted(
            cancel_stale_orders(spark, shop.dir, lake=lake),
            "order_id",
            "status",
            "updated_at",
        )
        assert rows == [
            (1, "CANCELLED", NOW),
            (2, "PLACED", EARLIER),
            (3, None, EARLIER),
        ]


def test_customer_sampling_is_uniform_despite_duplicates(spark, shop):
    shop.add(
        CUSTOMERS,
        *(customer(n) for n in range(200) for _ in range(10 if n < 50 else 1)),
    )
    samples = (
        sample_customers(spark, shop.dir, seed=seed).collect() for seed in range(32, 56)
    )
    quartile_counts = Counter(
        row.customer_id // 50 for sample in samples for row in sample
    )
    # Each ID quartile should get 150 of the 600 sampled rows, with a standard deviation of 10.
    assert all(abs(quartile_counts[n] - 150) <= 30 for n in range(4))


def test_customer_sample_has_exact_size_and_ignores_duplicates(spark, shop):
    shop.add(
        CUSTOMERS, *(customer(n, segment=None, country=f"c{n}") for n in range(200))
    )
    sample = collect_sorted(sample_customers(spark, shop.dir))
    ids = [row[1] for row in sample]
    assert sample == [(rank, n, f"C{n}", None) for rank, n in enumerate(ids, start=1)]
    assert len(set(ids)) == 25
    assert 3 <= sum(n < 100 for n in ids) <= 22
    shop.add(CUSTOMERS, *shop.rows[CUSTOMERS][:40] * 10)
    assert collect_sorted(sample_customers(spark, shop.dir)) == sample
    assert collect_sorted(sample_customers(spark, shop.dir, seed=1)) != sample
    assert sample_customers(spark, shop.dir, n=500).count() == 200


def test_product_offers_are_uniform_despite_sparse_ids_and_duplicates(spark, shop):
    ids = [n**5 for n in range(-5, 15)]
    shop.add(CUSTOMERS, *(customer(20 * n) for n in range(2000)))
    assert collect_sorted(random_product_offers(spark, shop.dir)) == [
        (20 * n, None, None) for n in range(2000)
    ]
    shop.add(
        PRODUCTS,
        *(make_product(n, price=1) for n in ids),
        *(make_product(n, price=n, at=NOW) for n in ids),
    )
    offers = collect_sorted(random_product_offers(spark, shop.dir))
    assert [row[0] for row in offers] == [20 * n for n in range(2000)]
    assert all(price == product_id for _, product_id, price in offers)
    offer_counts = Counter(row[1] for row in offers)
    assert all(abs(offer_counts[n] - 100) < 4 * math.sqrt(100) for n in ids)
    shop.add(PRODUCTS, *[make_product(0, price=1)] * 50)
    shop.add(CUSTOMERS, *[customer(0)] * 50)
    assert collect_sorted(random_product_offers(spark, shop.dir)) == offers
