"""Register a lake's tables and views for SQL access."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from orderlake.errors import MissingInputError
from orderlake.ingestion.control import ControlStore
from orderlake.ingestion.runs import register_bronze
from orderlake.security.policy import (
    ANALYST,
    OWNER,
    REPORTING,
    publish_country_predicate,
    publish_customer_view,
)
from orderlake.silver import rules
from orderlake.silver.tables import silver_table
from orderlake.sources.bronze import Bronze
from orderlake.sources.lake import Lake
from orderlake.streaming.standard import standard_streams
from orderlake.warehouse.star import STAR_TABLES


def register_warehouse(lake: Lake) -> None:
    """Register an existing lake's control, Bronze, Silver and star schema tables and access policy in its database.

    Jobs register the tables they write, so this is only needed when the catalog lacks them, such as in a
    new session without a metastore. No data is read or copied.
    """
    control = ControlStore(lake)
    silver = (silver_table(lake, rule) for rule in rules.ALL)
    for table in (
        control.config,
        control.watermarks,
        *silver,
        *(star_table(lake) for star_table in STAR_TABLES),
    ):
        table.register()
    control.audit.register()
    register_bronze(Bronze.landed_in(lake), lake)
    for role in (OWNER, ANALYST, REPORTING):
        publish_customer_view(lake, role)
    publish_country_predicate(lake)


def register_stream_results(lake: Lake, run_time: datetime) -> None:
    """Register each stream's current result as the temp view `stream_<name>`, skipping streams that have not run."""
    for name, stream in standard_streams(lake, run_time).items():
        with suppress(MissingInputError):
            stream.result().createOrReplaceTempView(f"stream_{name}")
