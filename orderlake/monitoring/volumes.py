"""Detect successful loads with anomalously low or high row counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    hour,
    lit,
    log,
    percentile_approx,
    sqrt,
    unix_date,
    weekday,
    when,
)

from orderlake.functions.dates import seconds_between, time_literal
from orderlake.ingestion.control import BEGINNING
from orderlake.jobs import job
from orderlake.monitoring.audit import succeeded
from orderlake.operators.keys import materialize_lookup
from orderlake.schemas import LOAD_AUDIT
from orderlake.sources.lake import read_table

# A longer window indicates an initial load or a backfill, which has no baseline volume.
_MAX_WINDOW_DURATION = timedelta(days=31)
_TREND_DAYS = 7
_MAD_TO_STDDEV = 1.4826


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5)


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which stabilizes the variance of a Poisson count at about 1."""
    return 2 * sqrt(count + 3 / 8)


def _window_seconds() -> Column:
    """Return the duration of a load's watermark window. A full load has no window and counts as one second."""
    return coalesce(
        seconds_between(col("watermark_from"), col("watermark_to")).cast("double"),
        lit(1.0),
    )


def _exclusion_reason() -> Column:
    """Return the reason a load is excluded from scoring, or null if it can be scored."""
    return (
        when(coalesce(col("rows_written") < 0, lit(True)), "NO_COUNT")
        .when(_window_seconds() <= 0, "EMPTY_WINDOW")
        .when(col("watermark_from") <= time_literal(BEGINNING), "FIRST_LOAD")
        .when(_window_seconds() > _MAX_WINDOW_DURATION.total_seconds(), "LONG_WINDOW")
    )


def _with_expected_rows(audit: DataFrame) -> DataFrame:
    """Return scorable loads with `expected_rows`: window duration times trend times hour-of-week seasonality.

    Trend and seasonality are both medians, so they are robust to the anomalies being detected.
    """
    seconds = _window_seconds()
    loads = audit.where(succeeded() & _exclusion_reason().isNull()).select(
        "audit_id",
        "object_name",
        "start_time",
        "rows_written",
        seconds.alias("seconds"),
        log((col("rows_written") + 0.5) / seconds).alias("rate"),
        unix_date(col("start_time").cast("date")).alias("day"),
        (weekday("start_time") * 24 + hour("start_time")).alias("slot"),
    )
    trend_window = (
        Window.partitionBy("object_name")
        .orderBy("day")
        .rangeBetween(-_TREND_DAYS, _TREND_DAYS)
    )
    daily = loads.groupBy("object_name", "day").agg(_median(col("rate")).alias("rate"))
    trend = daily.select(
        "object_name", "day", _median(col("rate")).over(trend_window).alias("trend")
    )
    with_trend = loads.join(
        materialize_lookup(trend, "load_trend"), ["object_name", "day"]
    )
    seasonality = with_trend.groupBy("object_name", "slot").agg(
        _median(col("rate") - col("trend")).alias("rhythm")
    )
    expected = exp(col("trend") + col("rhythm")) * col("seconds") - 0.5
    return with_trend.join(
        materialize_lookup(seasonality, "load_rhythm"), ["object_name", "slot"]
    ).select(
        "audit_id",
        "object_name",
        "start_time",
        "rows_written",
        greatest(expected, lit(0.0)).alias("expected_rows"),
    )


def detect_volume_anomalies(
    audit: DataFrame, threshold: float = 4.0, min_ratio: float = 1.5
) -> DataFrame:
    """Return every successful load with `expected_rows`, a `score` and a `verdict`: TOO_FEW, TOO_MANY or USUAL.

    The score is a robust z-score: the deviation divided by the source's scaled median absolute deviation (MAD),
    or by the Poisson noise if that is larger. A load is flagged if its absolute score reaches `threshold` and
    its row count differs from the expected count by a factor of at least `min_ratio`.
    Loads with no baseline get a null score and the verdict NO_COUNT, EMPTY_WINDOW, FIRST_LOAD or LONG_WINDOW.
    """
    actual = col("rows_written")
    expected = col("expected_rows")
    score = col("score")
    deviation = _anscombe_transform(actual) - _anscombe_transform(expected)
    loads = _with_expected_rows(audit)
    dispersion = loads.groupBy("object_name").agg(
        (_MAD_TO_STDDEV * _median(F.abs(deviation))).alias("scatter")
    )
    verdict = (
        when((score <= -threshold) & (actual * min_ratio <= expected), "TOO_FEW")
        .when((score >= threshold) & (actual >= expected * min_ratio), "TOO_MANY")
        .otherwise("USUAL")
    )
    with_dispersion = loads.join(
        materialize_lookup(dispersion, "load_scatter"), "object_name"
    )
    scored = with_dispersion.withColumn(
        "score", deviation / greatest("scatter", lit(1.0))
    )
    excluded = audit.where(succeeded() & _exclusion_reason().isNotNull()).select(
        "audit_id",
        "object_name",
        "start_time",
        "rows_written",
        _exclusion_reason().alias("verdict"),
    )
    classified = scored.select(*loads.columns, score, verdict.alias("verdict"))
    return classified.unionByName(excluded, allowMissingColumns=True)


@job
def load_volume_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = 4.0
) -> DataFrame:
    """List the successful loads whose row count is far from the baseline for their source and time.

    Loads with no row count or an irregular window are also listed, since their volume cannot be validated.
    """
    return detect_volume_anomalies(
        read_table(spark, data_dir, LOAD_AUDIT), threshold
    ).where(col("verdict") != "USUAL")
