"""The five sales measures, defined once for batch reports and streams.

A measure is null, not 0, when no rows contribute to it, so that a dashboard leaves the cell blank.
Amounts are summed without currency conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from orderlake.functions.text import is_none_of, is_one_of
from orderlake.schemas import BIGINT, MONEY_SUM

ADDITIVE_MEASURES = {
    "total_revenue": MONEY_SUM,
    "paid_revenue": MONEY_SUM,
    "order_count": BIGINT,
    "cancelled_orders": BIGINT,
}
MEASURES = (*ADDITIVE_MEASURES, "cancellation_rate")


def is_active(status: Column | str = "order_status") -> Column:
    """Return whether the order is active: it has a status and is not cancelled."""
    return is_none_of(status, "CANCELLED")


def is_cancelled(status: Column | str = "order_status") -> Column:
    return is_one_of(status, "CANCELLED")


def is_open(status: Column | str = "order_status") -> Column:
    return is_one_of(status, "PLACED", "CONFIRMED")


def is_paid(status: Column | str = "payment_status") -> Column:
    return is_one_of(status, "PAID")


def line_amount() -> Column:
    """Return the exact amount of an order item."""
    return col("quantity") * col("unit_price")


def measure_contribution(measure: str) -> Column:
    """Return a sales fact row's contribution to an additive measure, or null if it has none."""
    condition, value = {
        "total_revenue": (is_active(), col("amount")),
        "paid_revenue": (is_active() & is_paid(), col("amount")),
        "order_count": (is_active(), lit(1)),
        "cancelled_orders": (is_cancelled(), lit(1)),
    }[measure]
    return when(condition, value)


def additive_components(measure: str) -> tuple[str, ...]:
    """Return the additive measures that a measure is derived from."""
    return (
        ("order_count", "cancelled_orders")
        if measure == "cancellation_rate"
        else (measure,)
    )


def final_value(measure: str) -> Column:
    """Compute a measure in its output type from columns holding the sums of its additive components."""
    if measure == "cancellation_rate":
        cancelled = col("cancelled_orders")
        return try_divide(cancelled, cancelled + coalesce("order_count", lit(0))).alias(
            measure
        )
    return col(measure).cast(ADDITIVE_MEASURES[measure]).alias(measure)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts or partial sums without widening the type at each aggregation level."""
    return F.sum(amount).cast(MONEY_SUM)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero, preserving the numeric type."""
    return coalesce(value, lit(0).cast("tinyint"))
