"""From raw documents to packed training sequences: filter toxic text, deduplicate three ways, and pack.

Every stage takes the session, the previous stage's output, and the input table directory. It reads `doc_id`
and the full `text` without truncation, and returns no rows for empty input. All stages before packing pass
other columns through, regardless of their names or null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderlake.llm.corpus import read_table
from orderlake.llm.exact_dedup import drop_exact_duplicates
from orderlake.llm.jaccard_join import drop_near_duplicates
from orderlake.llm.packing import SEQUENCE_TOKENS, pack_pieces
from orderlake.llm.paragraph_dedup import remove_repeated_passages
from orderlake.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from orderlake.llm.tokenizing import token_pieces, tokenizer_file
from orderlake.llm.toxicity import drop_toxic, train_toxicity
from orderlake.llm.training import labelled_texts
from orderlake.session import materialize


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents in `labels` and drop the documents it predicts as toxic.

    Predictions depend only on the text, so duplicate rows get the same result and null ids have no effect.
    Null text is treated as empty. If there are no toxic training examples, all rows are kept.
    """
    return drop_toxic(
        docs,
        train_toxicity(
            labelled_texts(docs, read_table(spark, sf_dir, "labels"), "toxic")
        ),
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace.

    Keeps the longest, breaking ties by smallest id with nulls last. Null, empty and blank texts compare
    equal, and duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, based on Jaccard similarity of shingles.

    The threshold is inclusive, and null ids sort last. Texts without words match nothing and are kept.
    Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages from each text and set `n_chars` to the remaining length.

    All rows are kept, even if their text becomes empty. Null text stays null and has a null length. Rows
    with the same id and text are treated as one document and get the same result.
    """
    return remove_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per tokenized document chunk, with its token ids and position in a training sequence.

    Null or empty text yields only the end-of-document token. Duplicate rows and rows with a null id are
    packed like any other, and length ties are broken by a hash. Other columns are dropped.
    """
    return pack_pieces(
        token_pieces(
            docs, tokenizer_file(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
        )
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
