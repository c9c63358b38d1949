"""Tests for virtual-slot sharding: shard balance, hot keys and data movement during a rebalance."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from orderlake.llm.sharding import (
    Records,
    assign_shards,
    load_slot_map,
    rebalance,
    write_shards,
)
from tests.comparison import physical_plan
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, make_text, to_multiset

ROWS = [(seed, make_text(seed % 1500, 5 + seed % 30)) for seed in range(2000)]


@pytest.fixture
def records(spark) -> Records:
    return Records.of_documents()


def shard_bytes(sharded_df: DataFrame) -> list[int]:
    return [
        row[1]
        for row in sharded_df.groupBy("shard")
        .agg(F.sum(octet_length("text") + 1))
        .collect()
    ]


def test_identical_texts_are_colocated_except_for_hot_keys(spark, records, tmp_path):
    hot_text = make_text(5000, 30)
    df = documents(spark, ROWS + [(5000 + i, hot_text) for i in range(1000)])
    sharded_df = assign_shards(df, records, rebalance(df, records, str(tmp_path), 8))
    sizes = shard_bytes(sharded_df)
    shard_counts_df = (
        sharded_df.select("text", "shard").distinct().groupBy("text").count()
    )
    assert len(sizes) == 8 and max(sizes) <= 1.01 * min(sizes)
    assert to_multiset(shard_counts_df.where("count > 1")) == {(hot_text, 8): 1}
    assert not any(
        node in physical_plan(sharded_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_rebalance_limits_data_movement_and_retains_slot_map_versions(
    spark, records, tmp_path
):
    df = documents(spark, ROWS)
    map_dir = str(tmp_path)
    initial, scaled_out, scaled_in = (
        rebalance(df, records, map_dir, num_shards, slots=512)
        for num_shards in (8, 9, 4)
    )
    assert [load_slot_map(spark, map_dir, version) for version in (1, 2, None)] == [
        initial,
        scaled_out,
        scaled_in,
    ]
    initial_df = assign_shards(df, records, initial)
    moved_df = initial_df.where(
        col("virtual_slot").isin(scaled_out.moved_since(initial))
    )
    assert sum(shard_bytes(moved_df)) <= 0.13 * sum(shard_bytes(initial_df))
    for slot_map in (scaled_out, scaled_in):
        sizes = shard_bytes(assign_shards(df, records, slot_map))
        assert len(sizes) == slot_map.shards and max(sizes) <= 1.03 * min(sizes)


def test_write_shards_preserves_edge_case_rows(spark, records, tmp_path):
    df = documents(spark, EDGE_CASE_DOCUMENTS)
    path = str(tmp_path / "shards")
    write_shards(df, records, rebalance(df, records, str(tmp_path / "map"), 3), path)
    written_df = spark.read.parquet(path).where("shard BETWEEN 0 AND 2")
    assert to_multiset(written_df.select("doc_id", "text")) == to_multiset(
        EDGE_CASE_DOCUMENTS
    )


def test_rebalance_uses_round_robin_for_empty_input_and_rejects_more_shards_than_slots(
    spark, records, tmp_path
):
    assert rebalance(
        documents(spark, []), records, str(tmp_path), 2, slots=4
    ).shard_of_slot == [0, 1, 0, 1]
    with pytest.raises(ValueError, match="number of slots, 4"):
        rebalance(documents(spark, []), records, str(tmp_path), 5)
