"""Evaluate the models on holdout data and small synthetic datasets with known patterns."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime
from statistics import mean

import pytest
from pyspark.sql.functions import avg

from orderlake.models.cancellation import cancellation_risk_model
from orderlake.models.forecast import daily_revenue_forecast, daily_segment_revenue
from orderlake.models.segment import customer_segment_model
from orderlake.monitoring.volumes import load_volume_anomalies
from orderlake.schemas import CUSTOMERS, LOAD_AUDIT, ORDER_ITEMS, ORDERS, PAYMENTS
from orderlake.warehouse.star import Star
from tests.shop import (
    DAY,
    EARLIER,
    HOUR,
    NOW,
    customer,
    make_item,
    load,
    order,
    payment,
    collect_sorted,
)


def area_under_curve(predictions: list[tuple]) -> float:
    """Compute ROC AUC, the probability that a positive outscores a negative, from (key, score, label) rows."""
    negatives = sorted(score for _, score, label in predictions if label is False)
    ranks = [
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for _, score, label in predictions
        if label
    ]
    return mean(ranks) / len(negatives)


def test_cancellation_risk_meets_auc_and_calibration_thresholds_on_holdout(
    spark, sample_dir
):
    predictions = collect_sorted(
        cancellation_risk_model(spark, sample_dir("0.01")).dropna(subset="cancelled")
    )
    assert len(predictions) >= 1000 and all(0 <= row[1] <= 1 for row in predictions)
    assert area_under_curve(predictions) >= 0.6
    assert mean(row[1] for row in predictions) == pytest.approx(
        mean(row[2] for row in predictions), abs=0.04
    )


def test_cancellation_risk_learns_from_customer_history_without_label_leakage(
    spark, shop
):
    rng = random.Random(2)
    history = [
        (n, n % 20, rng.random() < (0.7 if n % 20 < 5 else 0.05)) for n in range(600)
    ]
    shop.add(
        ORDERS,
        *(
            order(n, customer_id, "cancelled" if cancelled else "PLACED")
            for n, customer_id, cancelled in history
        ),
    )
    shop.add(
        ORDERS,
        order(700, status=None),
        *(
            order(1000 + customer_id, customer_id, None, NOW)
            for customer_id in (0, 10, 99)
        ),
    )
    shop.add(
        ORDER_ITEMS, make_item(1, 1, quantity=-4), make_item(2, 2, price="99999999.99")
    )
    scores = collect_sorted(cancellation_risk_model(spark, shop.dir))
    assert [(row[0], row[2]) for row in scores] == [
        (1000, None),
        (1010, None),
        (1099, None),
    ]
    assert scores[0][1] > 0.4 > scores[1][1]
    shop.add(
        ORDERS,
        *(
            order(1000 + customer_id, customer_id, "CANCELLED", NOW, NOW)
            for customer_id in (0, 10, 99)
        ),
    )
    rerun_scores = collect_sorted(cancellation_risk_model(spark, shop.dir))
    assert [row[1] for row in rerun_scores] == pytest.approx(
        [row[1] for row in scores], abs=1e-6
    )


def test_segment_model_meets_auc_threshold_on_holdout(spark, sample_dir):
    predictions = collect_sorted(customer_segment_model(spark, sample_dir("0.01")))
    assert all(0 <= row[1] <= 1 for row in predictions)
    assert area_under_curve(predictions) >= 0.75


def test_segment_model_infers_missing_or_invalid_segments_from_baskets(spark, shop):
    segments = {
        **{n: "business " if n % 2 else "Leisure" for n in range(40)},
        40: None,
        41: " Business",
        42: None,
    }
    shop.add(CUSTOMERS, *(customer(n, segment) for n, segment in segments.items()))
    shop.add(
        ORDERS, *(order(n, customer_id=n) for n in range(42)), order(99, customer_id=99)
    )
    shop.add(
        ORDER_ITEMS,
        *(make_item(n, n, quantity=20 if n % 2 else 1) for n in range(1, 42)),
    )
    small_basket, large_basket = collect_sorted(
        customer_segment_model(spark, shop.dir, cutoff=NOW)
    )
    assert (small_basket[0], small_basket[2], large_basket[0], large_basket[2]) == (
        40,
        None,
        41,
        None,
    )
    assert small_basket[1] < 0.2 and large_basket[1] > 0.8


@pytest.mark.parametrize(("scale", "allowed"), [("0.01", 1.5), ("0.1", 0.9)])
def test_forecast_error_is_bounded_relative_to_four_week_mean_baseline(
    spark, sample_dir, scale, allowed
):
    star = Star.over(spark, sample_dir(scale))
    daily_df = daily_segment_revenue(
        star.sales("amount"),
        star.customers("segment"),
        date(2026, 4, 3),
        date(2026, 4, 30),
    )
    april_df = daily_df.where("full_date >= '2026-04-03'")
    baseline = dict(
        april_df.groupBy("segment").agg(avg("revenue").cast("double")).collect()
    )
    rows = daily_revenue_forecast(spark, sample_dir(scale)).collect()
    squared_error = sum(
        (row.forecast_revenue - float(row.actual_revenue)) ** 2 for row in rows
    )
    assert len(rows) == 56
    assert squared_error <= allowed * sum(
        (baseline[row.segment] - float(row.actual_revenue)) ** 2 for row in rows
    )


def test_forecast_captures_weekly_seasonality_without_lookahead(spark, shop):
    forecast_start = datetime(2026, 5, 1)
    days = [forecast_start + n * DAY for n in range(-70, 28)]
    shop.add(CUSTOMERS, customer(1, "leisure "))
    shop.add(ORDERS, *(order(n, day=day) for n, day in enumerate(days)))
    amounts = [
        9999 if day >= forecast_start else 300 if day.weekday() == 5 else 100
        for day in days
    ]
    shop.add(PAYMENTS, *(payment(n, n, amount) for n, amount in enumerate(amounts)))
    for segment, day, forecast, actual in daily_revenue_forecast(
        spark, shop.dir
    ).collect():
        expected = (
            (0, 0)
            if segment == "Business"
            else (300 if day.weekday() == 5 else 100, 9999)
        )
        assert (forecast, float(actual)) == pytest.approx(expected, rel=0.1)


def test_forecast_uses_revenue_older_than_one_year(spark, shop):
    shop.add(CUSTOMERS, customer(1))
    shop.add(ORDERS, *(order(n, day=EARLIER - n * DAY) for n in range(-40, 400)))
    shop.add(PAYMENTS, *(payment(n, n, 100) for n in range(-40, 380)))
    initial_forecast = collect_sorted(daily_revenue_forecast(spark, shop.dir))
    shop.add(PAYMENTS, *(payment(n, n, 10) for n in range(380, 400)))
    assert (
        collect_sorted(daily_revenue_forecast(spark, shop.dir))[-1][2]
        > initial_forecast[-1][2] + 0.5
    )


def test_flags_only_injected_volume_anomalies_despite_trend_seasonality_and_longer_windows(
    spark, shop
):
    rng = random.Random(4)
    loads = []
    anomaly_factors = {150: 0.05, 301: 6}
    for n in range(480):
        start = EARLIER + 6 * n * HOUR
        hours = 24 if n == 200 else 6
        hourly_rate = (
            (100 + n / 2)
            * (3 if start.hour == 18 else 1)
            * (2 if start.weekday() == 5 else 1)
        )
        row_count = round(
            hourly_rate * hours * rng.uniform(0.93, 1.07) * anomaly_factors.get(n, 1)
        )
        loads.append(
            load(n, "orders", start, row_count, after=start - hours * HOUR, until=start)
        )
    loads += [
        load(1000 + n, "products", EARLIER + n * DAY, 0 if n == 30 else 500)
        for n in range(70)
    ]
    loads += [
        load(2000, "orders", NOW, None),
        load(2001, "orders", NOW, 0, "FAILED"),
        load(2002, "once", NOW),
    ]
    watermarks = {2003: NOW - 60 * DAY, 2004: NOW, 2005: datetime(1900, 1, 1)}
    shop.add(
        LOAD_AUDIT,
        *loads,
        *(
            load(n, "orders", NOW, after=after, until=NOW)
            for n, after in watermarks.items()
        ),
    )
    anomalies = collect_sorted(
        load_volume_anomalies(spark, shop.dir), "audit_id", "verdict"
    )
    assert anomalies[:3] == [(150, "TOO_FEW"), (301, "TOO_MANY"), (1030, "TOO_FEW")]
    assert anomalies[3:] == [
        (2000, "NO_COUNT"),
        (2003, "LONG_WINDOW"),
        (2004, "EMPTY_WINDOW"),
        (2005, "FIRST_LOAD"),
    ]
