"""Text comparison matching the order system: ignores case and trailing spaces, but not leading spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, rtrim, upper, when


def normalize_code(text: Column | str) -> Column:
    """Normalize a code, such as a status or country, for comparison."""
    return upper(rtrim(text))


def is_one_of(text: Column | str, *values: str) -> Column:
    """Return whether the text matches any of the values, or null for null text."""
    return normalize_code(text).isin([value.rstrip(" ").upper() for value in values])


def to_canonical_value(text: Column | str, *values: str) -> Column:
    """Return the matching value as spelled in `values`, or null if none matches."""
    return coalesce(*(when(is_one_of(text, value), value) for value in values))


def is_none_of(text: Column | str, *values: str) -> Column:
    """Return whether the text matches none of the values. Null text yields null, so a filter drops it too."""
    return ~is_one_of(text, *values)
