"""Registry of the standard streams that consume a lake's Bronze tables."""

from __future__ import annotations

from datetime import datetime

from orderlake.silver import rules
from orderlake.sources.lake import Lake
from orderlake.streaming.alerts import ChangeCountStream, OverdueStream
from orderlake.streaming.base import BronzeStream
from orderlake.streaming.facts import FactStream
from orderlake.streaming.reports import DailyMeasuresStream, SegmentRevenueStream
from orderlake.streaming.silver import SilverStream


def standard_streams(lake: Lake, run_time: datetime) -> dict[str, BronzeStream]:
    """Return all streams by name, including any that have never run. Results are read as of `run_time`."""
    streams = [
        *(
            SilverStream(lake, rule)
            for rule in (rules.CUSTOMERS, rules.ORDERS, rules.PAYMENTS)
        ),
        FactStream(lake),
        DailyMeasuresStream(lake),
        SegmentRevenueStream(lake),
        ChangeCountStream(lake),
        OverdueStream(lake, run_time),
    ]
    return {stream.name: stream for stream in streams}
