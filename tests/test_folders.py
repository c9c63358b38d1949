"""Tests that plain Parquet directories stay consistent for path-based readers after an overwrite or compaction."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlake.ingestion.compaction import compact_batches, read_with_batch_start
from orderlake.schemas import ORDERS, PRODUCTS
from orderlake.sources import files
from orderlake.sources.folders import FolderTable
from orderlake.sources.landing import watermark_batch_name, batch_folder, folders_since
from tests.shop import DAY, NOW, make_arrow_table, order, collect_sorted


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing cleanup in `except Exception` handlers."""


def fail_at_move(
    patch, call_number: int, error_type: type[BaseException] = SimulatedCrash
) -> None:
    original_move, calls = files.move, []

    def failing_move(*args):
        calls.append(args)
        if len(calls) == call_number:
            raise error_type
        original_move(*args)

    patch.setattr(files, "move", failing_move)


def count_parquet_rows(directory: str | Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(str(directory).removeprefix("file:")).rglob("*.parquet")
    )


def test_replace_moves_preexisting_files_to_superseded_folder(spark, lake, tmp_path):
    table_dir = tmp_path / "lake" / "silver" / "numbers"
    table_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [7, 8, 9]}), table_dir / "older.parquet")
    FolderTable(spark, lake.path("silver/numbers"), spark.range(0).schema).replace(
        spark.range(1)
    )
    [superseded_dir] = lake.superseded_folders()
    assert (count_parquet_rows(table_dir), count_parquet_rows(superseded_dir)) == (1, 3)


def test_failed_write_or_swap_preserves_existing_rows(spark, lake, monkeypatch):
    table = FolderTable(spark, lake.path("silver/numbers"), spark.range(0).schema)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('disk full'), id) AS id")
        )
    for call_number in (1, 3):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            fail_at_move(patch, call_number, OSError)
            table.replace(spark.range(5))
        assert collect_sorted(spark.read.parquet(table.path)) == [(0,), (1,)]
    assert collect_sorted(table.replace(spark.range(1))) == [(0,)]


@pytest.fixture
def daily_batches(tmp_path) -> str:
    """Write batches starting on 30 May, 31 May and 1 June, each containing two copies of one order."""
    for i in range(3):
        watermark = datetime(2026, 5, 30) + i * DAY
        batch_dir = Path(
            batch_folder(str(tmp_path / "orders"), watermark_batch_name(watermark))
        )
        batch_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table(ORDERS.schema, [order(i, at=watermark + DAY)] * 2),
            batch_dir / f"{i}.parquet",
        )
    return str(tmp_path / "orders")


@pytest.mark.parametrize("killed_at", [1, 2, 3])
def test_compaction_recovers_from_crash_without_losing_or_duplicating_rows(
    spark, daily_batches, monkeypatch, killed_at
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_at_move(patch, killed_at)
        compact_batches(spark, daily_batches, ORDERS.schema, date(2026, 6, 1))
    compact_batches(spark, daily_batches, ORDERS.schema, date(2026, 6, 1))
    compacted_df = read_with_batch_start(spark, daily_batches, ORDERS.schema)
    expected = [(0, date(2026, 5, 1)), (1, date(2026, 5, 1)), (2, date(2026, 6, 1))]
    assert collect_sorted(compacted_df, "order_id", "batch_start") == sorted(
        expected * 2
    )
    assert (
        len(compacted_df.inputFiles()) == 2 and count_parquet_rows(daily_batches) == 6
    )
    assert compact_batches(spark, daily_batches, ORDERS.schema, date(2026, 6, 1)) == []
    assert [
        len(folders_since(spark, daily_batches, since))
        for since in (datetime(2026, 6, 2), NOW)
    ] == [1, 1]
