"""Classify customers as business or leisure from their purchase behavior."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, weekday, when

from orderlake.functions.dates import time_literal
from orderlake.functions.text import is_one_of
from orderlake.jobs import job
from orderlake.models.scoring import (
    BASKET_FEATURES,
    fit_and_score,
    log_size,
    orders_with_baskets,
    time_of_day_features,
)
from orderlake.operators.versions import latest_per_key
from orderlake.schemas import CUSTOMERS, SEGMENTS
from orderlake.silver.tables import Silver
from orderlake.sources.bronze import Bronze

_REGULARIZATION = 0.005


def purchase_features(silver: Silver) -> DataFrame:
    """Compute order frequency, basket size and purchase time features for each customer with at least one order."""
    order_features = {
        **{name: col(name) for name in BASKET_FEATURES},
        **time_of_day_features(harmonics=1),
        "on_weekend": (weekday("order_date") >= 5).cast("int"),
    }
    return (
        orders_with_baskets(silver)
        .groupBy("customer_id")
        .agg(
            log_size(count("*")).alias("log_orders"),
            *(avg(feature).alias(name) for name, feature in order_features.items()),
        )
    )


@job
def customer_segment_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Predict the segment of buyers who signed up at or after the cutoff or lack a valid one, training on the rest."""
    bronze = Bronze.in_folder(spark, data_dir)
    customer_features = purchase_features(Silver.derived_from(bronze))
    is_business = when(
        is_one_of("segment", *SEGMENTS), is_one_of("segment", "Business")
    )
    customers = latest_per_key(bronze.read(CUSTOMERS), ["customer_id"]).withColumn(
        "is_business", is_business
    )
    return fit_and_score(
        customers.select("customer_id", "created_at", "is_business").join(
            customer_features, "customer_id"
        ),
        key="customer_id",
        label="is_business",
        is_training=col("is_business").isNotNull()
        & (col("created_at") < time_literal(cutoff)),
        features={
            name: col(name)
            for name in customer_features.columns
            if name != "customer_id"
        },
        output="business_probability",
        regularization=_REGULARIZATION,
    )
