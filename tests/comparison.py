"""Helpers for comparing job output with a DuckDB reference query and inspecting physical plans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "**" / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', hive_partitioning = false)"
        )
    return conn


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> int:
    """Assert that `df` and `query` have the same columns, types and rows, and return the row count.

    Row order is ignored, but duplicates count. Doubles are compared to ten significant digits.
    """
    conn, result = connect(data_dir), df.toArrow()
    conn.register("actual", result)
    conn.execute(f"CREATE TABLE expected AS {query}")
    actual, expected = (
        [column[:2] for column in conn.execute(f"DESCRIBE {name}").fetchall()]
        for name in ("actual", "expected")
    )
    assert actual == expected, f"columns {actual}, expected {expected}"
    exprs = ", ".join(
        f"printf('%.9e', \"{name}\" + 0)" if dtype == "DOUBLE" else f'"{name}"'
        for name, dtype in actual
    )
    for left, right in (("actual", "expected"), ("expected", "actual")):
        extra_rows = conn.execute(
            f"SELECT {exprs} FROM {left} EXCEPT ALL SELECT {exprs} FROM {right}"
        ).fetchall()
        assert (
            not extra_rows
        ), f"{len(extra_rows)} rows only in {left}, such as {extra_rows[:3]}"
    return result.num_rows


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
