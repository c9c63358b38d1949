"""Tests for the corpus queries, run on the sample tables."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, when

from orderlake.llm import queries
from orderlake.llm.__main__ import main
from orderlake.llm.corpus import read_table
from orderlake.llm.training import in_fold
from tests.comparison import assert_matches_sql
from tests.llm.samples import to_multiset


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.near_duplicate_components]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert (
        assert_matches_sql(
            query(spark, sample_dir("0.01")),
            queries.get_reference_sql(query),
            sample_dir("0.01"),
        )
        > 0
    )


def test_cli_writes_token_ids_that_round_trip(spark, sample_dir, tmp_path):
    main(
        [
            "sentencepiece_ids",
            "--data",
            sample_dir("0.001"),
            "--output",
            str(tmp_path / "ids"),
        ]
    )
    assert pq.read_table(tmp_path / "ids")["round_trip"].to_pylist() == [True] * 200


def test_shards_are_balanced_and_numbered_contiguously(spark, sample_dir):
    shards_pdf = queries.document_shards(spark, sample_dir("0.01")).toPandas()
    source_rows = pq.read_table(f"{sample_dir('0.01')}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], len(row["text"].encode()) + 1, zlib.crc32(row["text"].encode()))
        for row in source_rows
    ]
    assert to_multiset(
        shards_pdf[["doc_id", "size", "text_crc32"]].to_numpy()
    ) == to_multiset(expected)
    sizes = shards_pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8)) and sizes.max() <= 1.01 * sizes.min()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in shards_pdf.groupby("shard")["slot"]
    )


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0.9),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_balanced_accuracy_on_held_out_labels(
    spark, sample_dir, query, label, accuracy
):
    data_dir = sample_dir("0.1")
    held_out_df = (
        query(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    class_recalls = (
        held_out_df.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert (
        len(class_recalls) == 2
        and np.mean([row[1] for row in class_recalls]) >= accuracy
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 4, 2),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, label, folds, fold
):
    flipped_label = when(in_fold(fold, folds), 1 - col(label)).otherwise(col(label))
    labels_df = read_table(spark, sample_dir("0.001"), "labels")
    labels_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, sample_dir("0.001"), "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        sorted(query(spark, data_dir).collect())
        for data_dir in (sample_dir("0.001"), str(tmp_path))
    )
    assert [row.score for row in after] == pytest.approx(
        [row.score for row in before], abs=1e-6
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in before
    )
