"""Tests for the corpus pipeline: end to end on synthetic data with known defects, and per stage on edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from orderlake.llm import queries
from orderlake.llm.tokenizing import tokenizer_file
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    make_text,
    to_multiset,
)

DISTINCT_DOCUMENTS = list(dict.fromkeys(EDGE_CASE_DOCUMENTS))
KEPT_BY_STAGE = {
    "toxicity": EDGE_CASE_DOCUMENTS,
    "exact_dedup": [(doc_id, text) for doc_id, text in DISTINCT_DOCUMENTS if text],
    "jaccard_join": DISTINCT_DOCUMENTS,
    "substring_dedup": EDGE_CASE_DOCUMENTS,
}


@pytest.fixture
def odd_labels_dir(spark, tmp_path) -> str:
    label_rows = [(9005, 0), (9005, 0), (9006, None), (None, 1)]
    spark.createDataFrame(label_rows, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def make_full_documents(spark, rows) -> DataFrame:
    null_string = lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text").cast("long"),
    }
    return documents(spark, rows).withColumns(metadata_columns)


@pytest.mark.parametrize("name", KEPT_BY_STAGE)
def test_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, odd_labels_dir, name
):
    actual_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_full_documents(spark, EDGE_CASE_DOCUMENTS), odd_labels_dir
    )
    expected_df = make_full_documents(spark, KEPT_BY_STAGE[name])
    assert actual_df.dtypes == expected_df.dtypes and to_multiset(
        actual_df
    ) == to_multiset(expected_df)


def test_packing_stage_includes_all_edge_case_rows(spark, odd_labels_dir):
    pieces = corpus_pipeline.pack_sequences(
        spark, make_full_documents(spark, EDGE_CASE_DOCUMENTS), odd_labels_dir
    ).collect()
    assert to_multiset([row.doc_id] for row in pieces if row.piece == 0) == to_multiset(
        [doc_id] for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert [bytes(row.ids) for row in pieces if row.doc_id in (9001, 9002, 9003)] == [
        bytes(4)
    ] * 3


def test_empty_input_returns_no_rows(spark, odd_labels_dir):
    make_full_documents(spark, []).write.parquet(f"{odd_labels_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, odd_labels_dir).collect() == []


def test_pipeline_packs_only_clean_text(spark, tmp_path):
    # "grubzy" is a placeholder for a toxic word.
    clean = {i: make_text(i, 120) for i in range(100)}
    clean |= {100: None, 101: f"{make_text(101, 30)}\n{make_text(500, 70)}"}
    toxic = {200 + i: f"{make_text(200 + i, 30)} grubzy" for i in range(20)}
    duplicates = {
        300: clean[1],
        301: replace_words(clean[2], 1, 1),
        302: f"{make_text(302, 90)}\n{make_text(500, 70)}",
    }
    documents(spark, list((clean | toxic | duplicates).items())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    label_rows = [(i, 0) for i in range(80)] + [(200 + i, 1) for i in range(15)]
    spark.createDataFrame(label_rows, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    expected = [
        (doc_id, *tokenizer.encode(text or "").ids, 0)
        for doc_id, text in (clean | {302: make_text(302, 90)}).items()
    ]
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in pieces
    ) == to_multiset(expected)
