"""Queries that run the operators on a directory of tables with production parameters.

Each query takes a Spark session and the directory of the `documents`, `embeddings` and `labels` Parquet tables.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size

from orderlake.llm.corpus import read_table, text_or_empty
from orderlake.llm.embedding_dedup import embedding_components
from orderlake.llm.exact_dedup import exact_duplicates, without_white_space
from orderlake.llm.jaccard_join import jaccard_links
from orderlake.llm.numbering import number_rows_within_group
from orderlake.llm.packing import SEQUENCE_TOKENS, pack_pieces
from orderlake.llm.paragraph_dedup import repeated_passages
from orderlake.llm.piece_codec import encode_documents
from orderlake.llm.quality import train_quality
from orderlake.llm.sharding import Records, assign_shards, rebalance
from orderlake.llm.suffix_dedup import repeated_substrings
from orderlake.llm.tokenizing import token_pieces, tokenizer_file
from orderlake.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity
from orderlake.llm.training import in_fold, labelled_texts
from orderlake.session import materialize, scratch_root
from orderlake.sources import files

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
QUALITY_THRESHOLD = 0.7


def get_reference_sql(query: Callable[..., DataFrame]) -> str:
    """Return the equivalent DuckDB SQL for a query that has a file in `sql/`."""
    return (resources.files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8, map_dir: str | None = None
) -> DataFrame:
    """Assign each document a `shard`, balanced by bytes, and a `slot`, its zero-based position in that shard.

    Updates the slot map in `map_dir`. If `map_dir` is omitted, a new map is written to the checkpoint directory.
    """
    document_spec = Records.of_documents()
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        document_spec.size.alias("size"),
        document_spec.group.alias("group"),
        crc32(text_or_empty("text")).alias("text_crc32"),
    )
    sizes_df = materialize(sizes_df, "sizes")
    spec = Records(col("doc_id"), col("group"), col("size"))
    map_dir = map_dir or files.join(scratch_root(spark), files.unique_name("slot_map"))
    slot_map = rebalance(sizes_df, spec, map_dir, shards)
    return number_rows_within_group(
        assign_shards(sizes_df, spec, slot_map), "shard", ["doc_id", "group"], "slot"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    digest = sha2(without_white_space(text_or_empty("text")), 256)
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", digest.alias("text_sha256")
    )
    return exact_duplicates(documents, carry=["text_sha256"])


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links (shingle Jaccard similarity >= 0.75) and its connected component's minimum id."""
    return jaccard_links(read_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen passages removed, and the number of words removed."""
    deduped_df = repeated_passages(read_table(spark, data_dir, "documents"))
    words_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        words_removed.alias("n_removed"),
        size("removed").alias("n_spans"),
        "removed",
        "text",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to same-label vectors (cosine similarity >= 0.93) and its connected component."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 400-byte substrings, and a digest of the remainder."""
    return repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    encoded_df = encode_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(PIECE_MODEL, tokenizer_dir),
    )
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized documents into training sequences and return each piece's position and token id checksum."""
    tokenizer = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces = token_pieces(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _predict_held_out(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. One of five folds is `held_out` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, folds=5)
    model = train_toxicity(
        labelled_texts(
            documents, read_table(spark, data_dir, "labels").where(~held_out), "toxic"
        )
    )
    return _predict_held_out(
        documents, held_out, model.score("text"), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. One of four folds is `held_out` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, folds=4)
    model = train_quality(
        labelled_texts(
            documents, read_table(spark, data_dir, "labels").where(~held_out), "quality"
        )
    )
    return _predict_held_out(
        documents, held_out, model.score("text"), QUALITY_THRESHOLD
    )


QUERIES = (
    toxicity_scores,
    quality_scores,
    exact_duplicate_groups,
    near_duplicate_components,
    embedding_near_duplicates,
    deduplicated_passages,
    deduplicated_substrings,
    sentencepiece_ids,
    packed_pieces,
    document_shards,
)
