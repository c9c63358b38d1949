"""Tests for the CLI and for jobs that read from a populated data lake."""

from __future__ import annotations

import json

import pytest

from orderlake.cli import main
from orderlake.jobs import all_jobs, get_reference_sql
from orderlake.schemas import SOURCE_CONFIG, SOURCE_TABLES
from orderlake.sources import files
from orderlake.warehouse.refresh import fact_delta

pytestmark = pytest.mark.usefixtures("tidy_catalog")

SEGMENT_REPORT_SQL = """
SELECT segment, count(*) AS orders, sum(amount) AS revenue
FROM fact_sales JOIN dim_customer_for_owner USING (customer_id)
WHERE rtrim(order_status) <> 'CANCELLED'
GROUP BY segment
"""


def test_list_command_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert {
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    } >= all_jobs().keys()


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["sales_by_planet"], "there is no job sales_by_planet"),
        (["top_customers", "--set", "m=3"], "has no option m; it has n"),
        (["fact_delta", "--set", "lookback=3"], "bad value for lookback"),
        (["silver_orders"], "bronze_orders.parquet is missing"),
    ],
)
def test_user_error_prints_message_and_returns_exit_code_one(
    spark, tmp_path, capsys, arguments, message
):
    assert main(["job", *arguments, "--data", str(tmp_path)]) == 1
    assert message in capsys.readouterr().err


def test_failed_load_prints_result_and_returns_exit_code_one(shop, capsys):
    shop.add(
        SOURCE_CONFIG, ("vouchers", "absent", "bronze/vouchers", "FULL", None, True)
    )
    assert main(["job", "ingest_all_sources", "--data", shop.dir]) == 1
    assert "FAILED" in capsys.readouterr().out
