"""Compare each job with its reference SQL on sample, dirty and empty tables."""

from __future__ import annotations

import inspect
import re
from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from orderlake import settings
from orderlake.jobs import all_jobs, area_of, get_reference_sql
from orderlake.schemas import ORDER_ITEMS
from tests.comparison import assert_matches_sql
from tests.shop import ShopDataset, make_item

JOBS = all_jobs()
JOBS_WITH_SPEC = [name for name, job in JOBS.items() if get_reference_sql(job)]
SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython|InPandas")


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return ShopDataset(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def result_of(spark) -> Callable[[str, str], DataFrame]:
    """Look up job results by name and data directory. Jobs in an area run concurrently, as they may in one application."""

    def run_job(name: str, data_dir: str) -> DataFrame:
        df = JOBS[name](spark, data_dir)
        df.toArrow()
        return df

    @cache
    def run_area_jobs(area: str, data_dir: str) -> dict[str, Future]:
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(run_job, name, data_dir)
                for name in JOBS
                if area_of(JOBS[name]) == area
            }

    return lambda name, data_dir: run_area_jobs(area_of(JOBS[name]), data_dir)[
        name
    ].result()


@pytest.mark.parametrize("name", JOBS_WITH_SPEC)
def test_job_matches_reference_sql_on_sample_tables(result_of, sample_dir, name):
    data_dir = sample_dir("0.01")
    assert (
        assert_matches_sql(
            result_of(name, data_dir), get_reference_sql(JOBS[name]), data_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(result_of, empty, name):
    result_df = result_of(name, empty.dir)
    if name in JOBS_WITH_SPEC:
        assert_matches_sql(result_df, get_reference_sql(JOBS[name]), empty.dir)


def test_job_guide_lists_all_jobs_and_output_columns(result_of, empty):
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    documented_columns = dict(
        re.findall(r"^\| `(\w+)` \| .+ \| (.+) \|$", guide, re.MULTILINE)
    )
    assert documented_columns == {
        name: ", ".join(result_of(name, empty.dir).columns) for name in JOBS
    }


def test_jobs_have_docstrings_and_require_only_spark_and_data_dir():
    for job in JOBS.values():
        assert inspect.getdoc(job)
        inspect.signature(job).bind("spark", "data_dir")


def test_duplicate_key_check_scales_partitions_with_row_count(spark, shop, configure):
    configure({settings.GROUPED_ROWS_PER_TASK: "150"})
    shop.add(
        ORDER_ITEMS,
        *(
            make_item(item_id, 1, quantity)
            for item_id in range(1500)
            for quantity in (1, 1, 2)
        ),
    )
    duplicates = (
        JOBS["duplicate_keys"](spark, shop.dir)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    counts = Counter((row.tbl, row.row_count, row.distinct_rows) for row in duplicates)
    assert counts == {
        ("bronze_order_items", 3, 2): 1500,
        ("silver_order_items", 2, 2): 1500,
    }
    assert max(Counter((row.tbl, row.task) for row in duplicates).values()) <= 100
