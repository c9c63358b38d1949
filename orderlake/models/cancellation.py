"""Predict the cancellation probability of new orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from orderlake.functions.dates import time_literal
from orderlake.functions.measures import is_cancelled, coalesce_zero
from orderlake.functions.text import normalize_code
from orderlake.jobs import job
from orderlake.models.scoring import (
    BASKET_FEATURES,
    fit_and_score,
    one_hot_features,
    log_size,
    orders_with_baskets,
    time_of_day_features,
)
from orderlake.operators.skew import find_hot_keys, salted_join
from orderlake.session import materialize, materialize_with_metric
from orderlake.silver.tables import Silver

# Smoothing pseudo-count: add this many orders at the overall cancellation rate to each customer's history.
_PRIOR_ORDERS = 12
_REGULARIZATION = 0.02


def cancellation_risk(silver: Silver, cutoff: datetime) -> DataFrame:
    """Train on the orders dated before `cutoff` and score those at or after it.

    All features are available at order time: the hour and basket, plus the customer's country, segment
    and order history before the cutoff. Each training order is excluded from its own customer's history
    (leave-one-out) to prevent target leakage.
    """
    is_training = col("order_date") < time_literal(cutoff)
    training_label = when(is_training, col("cancelled").cast("int"))
    labelled = (
        orders_with_baskets(silver)
        .withColumn("cancelled", is_cancelled("status"))
        .drop("status")
    )
    orders, base_rate = materialize_with_metric(
        labelled, "orders", coalesce_zero(avg(training_label))
    )
    history = orders.groupBy("customer_id").agg(
        count(training_label).alias("past"),
        F.sum(training_label).alias("past_cancelled"),
    )
    profiles = silver.customers("country", "segment").withColumns(
        {"country": normalize_code("country"), "segment": normalize_code("segment")}
    )
    customers = materialize(history.join(profiles, "customer_id", "left"), "customers")

    other_orders = col("past") - training_label.isNotNull().cast("int")
    other_cancellations = coalesce_zero("past_cancelled") - coalesce_zero(
        training_label
    )
    features = {
        "excess_cancellations": (other_cancellations - base_rate * other_orders)
        / (other_orders + _PRIOR_ORDERS),
        "log_past_orders": log_size(other_orders),
        **{name: col(name) for name in BASKET_FEATURES},
        **time_of_day_features(harmonics=3),
        **one_hot_features(customers, "country"),
        **one_hot_features(customers, "segment"),
    }
    return fit_and_score(
        salted_join(
            orders,
            customers,
            "customer_id",
            "inner",
            find_hot_keys(orders, "customer_id"),
        ),
        key="order_id",
        label="cancelled",
        is_training=is_training,
        features=features,
        output="cancel_probability",
        regularization=_REGULARIZATION,
    )


@job
def cancellation_risk_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = datetime(2026, 4, 1)
) -> DataFrame:
    """Train on orders before the cutoff and predict the cancellation probability of each later order."""
    return cancellation_risk(Silver.over(spark, data_dir), cutoff)
