"""Registry of runnable jobs.

A job is a function `(spark, data_dir, *, options...) -> DataFrame`, where `data_dir` holds one
`<table>.parquet` file or folder per input table. If a job can be expressed in plain SQL, its reference
query is stored next to the job's module as `sql/<job>.sql`, and the tests check the job's output against it.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
AnyJob = TypeVar("AnyJob", bound=Job)

AREAS = (
    "ingestion",
    "silver",
    "warehouse",
    "plans",
    "reports",
    "quality",
    "monitoring",
    "security",
    "operations",
    "streaming",
    "models",
)

# Shared CTEs that other statements can reference by name, in dependency order.
_SHARED_STATEMENTS = (
    ("silver", "latest_customers"),
    ("silver", "latest_orders"),
    ("silver", "silver_customers"),
    ("silver", "silver_products"),
    ("silver", "silver_orders"),
    ("silver", "silver_order_items"),
    ("silver", "silver_payments"),
    ("warehouse", "fact_sales"),
    ("warehouse", "dated_sales"),
)

_JOBS: dict[str, Job] = {}
_OUTCOME_CHECKS: dict[Job, Callable[[DataFrame], None]] = {}


def job(function: AnyJob) -> AnyJob:
    """Register a function as a job under its own name."""
    _JOBS[function.__name__] = function
    return function


def with_outcome_check(
    check: Callable[[DataFrame], None],
) -> Callable[[AnyJob], AnyJob]:
    """Register a check for a job that reports failures as rows. The check should raise if there are any."""

    def decorator(function: AnyJob) -> AnyJob:
        _OUTCOME_CHECKS[function] = check
        return function

    return decorator


def check_job_outcome(function: Job, result: DataFrame) -> None:
    """Raise if a job's result reports a failure."""
    if function in _OUTCOME_CHECKS:
        _OUTCOME_CHECKS[function](result)


def area_of(function: Job) -> str:
    """Return the subpackage that a job belongs to."""
    return function.__module__.split(".")[1]


def all_jobs() -> dict[str, Job]:
    """Discover and return all jobs, keyed by name and grouped by area."""
    for area in AREAS:
        package = importlib.import_module(f"orderlake.{area}")
        for module in pkgutil.iter_modules(package.__path__):
            importlib.import_module(f"{package.__name__}.{module.name}")
    return dict(
        sorted(_JOBS.items(), key=lambda item: (AREAS.index(area_of(item[1])), item[0]))
    )


def _read_statement(area: str, name: str) -> str | None:
    path = resources.files(f"orderlake.{area}") / "sql" / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None


def with_shared_statements(statement: str) -> str:
    """Prepend the shared Silver and fact CTEs so that a statement depends only on the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_statement(area, name)})"
        for area, name in _SHARED_STATEMENTS
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def get_reference_sql(function: Job) -> str | None:
    """Return the DuckDB reference query for a job with default options, or None if it has none."""
    statement = _read_statement(area_of(function), function.__name__)
    return statement and with_shared_statements(statement)
