"""Date and time expressions for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, lit

from orderlake.functions.quoting import identifier
from orderlake.schemas import TIME

# Timestamp resolution.
ONE_MICROSECOND = timedelta(microseconds=1)


def time_literal(timestamp: datetime) -> Column:
    """Return a timezone-naive literal. `lit(timestamp)` would interpret the value in the system time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"times are UTC and carry no zone, but got {timestamp.isoformat()}"
        )
    return lit(timestamp.isoformat(sep=" ")).cast(TIME)


def date_key(time_col: str) -> Column:
    """Convert a date or timestamp column to a yyyyMMdd integer key."""
    return expr(
        "year({0}) * 10000 + month({0}) * 100 + day({0})".format(identifier(time_col))
    )


def month_of_key(key_col: str) -> Column:
    """Convert a date key to a yyyyMM integer."""
    return floor(col(key_col) / 100).cast("int")


def date_of_key(key_col: str) -> Column:
    """Convert a date key to a date."""
    return expr(
        "make_date({0} div 10000, {0} div 100 % 100, {0} % 100)".format(
            identifier(key_col)
        )
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the exact seconds since the Unix epoch."""
    return seconds_between(time_literal(datetime(1970, 1, 1)), timestamp)
