"""Shared classifier utilities: order basket features, and logistic regression training and scoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    count_if,
    exp,
    greatest,
    hour,
    lit,
    log1p,
    pi,
    sin,
)

from orderlake.functions.measures import line_amount
from orderlake.operators.skew import frequent_values
from orderlake.session import materialize_with_metric
from orderlake.silver.tables import Silver

BASKET_FEATURES = ("log_lines", "log_units", "log_value")
_MIN_CATEGORY_SHARE = 0.005


def log_size(value: Column) -> Column:
    """Apply log1p to dampen outliers such as bulk orders and mistyped prices. Null and non-positive values give 0."""
    return log1p(greatest(value.cast("double"), lit(0.0)))


def time_of_day_features(harmonics: int) -> dict[str, Column]:
    """Encode the hour of `order_date` as Fourier terms so that a linear model can fit smooth daily seasonality."""
    angle = (hour("order_date") + 0.5) * pi() / 12
    return {
        f"hour_{trig_fn.__name__}_{n}": trig_fn(n * angle)
        for n in range(1, harmonics + 1)
        for trig_fn in (sin, cos)
    }


def orders_with_baskets(silver: Silver) -> DataFrame:
    """Return every order with its `BASKET_FEATURES`, which are 0 for orders without items."""
    aggregates = (count("*"), F.sum("quantity"), F.sum(line_amount()))
    baskets = (
        silver.order_items()
        .groupBy("order_id")
        .agg(
            *(
                log_size(expr).alias(name)
                for name, expr in zip(BASKET_FEATURES, aggregates)
            )
        )
    )
    orders = silver.orders("customer_id", "order_date", "status")
    return orders.join(baskets, "order_id", "left").fillna(0.0, subset=BASKET_FEATURES)


def one_hot_features(df: DataFrame, column: str) -> dict[str, Column]:
    """One-hot encode the frequent values of a column. Rare values are encoded as all zeros."""
    categories = sorted(
        (
            row.value
            for row in frequent_values(df, column, _MIN_CATEGORY_SHARE).collect()
        ),
        key=repr,
    )
    return {
        f"{column}_{n}": col(column).eqNullSafe(value)
        for n, value in enumerate(categories)
    }


def fit_and_score(
    df: DataFrame,
    key: str,
    label: str,
    is_training: Column,
    features: Mapping[str, Column],
    output: str,
    regularization: float,
) -> DataFrame:
    """Fit a binary classifier on labelled training rows. Return `key`, `output` and `label` for non-training rows."""
    is_example = is_training & col(label).isNotNull()
    label_counts = array(count_if(is_example & col(label)), count_if(is_example))
    df, (positives, total) = materialize_with_metric(df, "examples", label_counts)
    feature_columns = [
        value.cast("double").alias(name) for name, value in features.items()
    ]
    if positives in (0, total):
        # A classifier needs both classes, so fall back to the smoothed positive rate for every row.
        probability = lit((positives + 1) / (total + 2))
    else:
        probability = _fit_logistic(
            df.where(is_example).select(label, *feature_columns), regularization
        )
    return (
        df.where(~is_training)
        .select(key, label, *feature_columns)
        .select(key, probability.alias(output), label)
    )


def _fit_logistic(examples: DataFrame, regularization: float) -> Column:
    """Fit with the first column as the label. Return a probability expression, so scoring needs no model object."""
    label, *features = examples.columns
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        examples
    )
    estimator = LogisticRegression(regParam=regularization, tol=1e-4)
    model = estimator.fit(
        vectors.select("features", col(label).cast("double").alias("label"))
    )
    margin = sum(
        (
            col(name) * float(weight)
            for name, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-margin))
