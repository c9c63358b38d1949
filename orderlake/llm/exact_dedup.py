"""Exact deduplication by progressive refinement: by length, then by prefix hash, then by full hash.

Each stage keeps only documents that share their key with another document. Only the remaining candidates
have their text re-read and hashed in full. Groups are counted and reduced with partial aggregation, so
there is no limit on the number of duplicates of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from orderlake.llm.corpus import Corpus, id_order
from orderlake.operators.keys import materialize_lookup
from orderlake.operators.reshape import repeat_rows
from orderlake.operators.skew import adaptive_skew_join
from orderlake.session import materialize

PREFIX_CHARACTERS = 64
WHITE_SPACE = " \t\n\x0b\x0c\r"

Normalizer = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def _build_fingerprints(
    corpus: Corpus, normalize: Normalizer, carry: Sequence[str]
) -> DataFrame:
    """Materialize one narrow row per node, with the length and prefix hash used by the two cheap filters."""
    normalized = normalize(col("text"))
    length = octet_length(normalized)
    fingerprints = corpus.nodes.select(
        "node",
        "doc_id",
        "repeats",
        length.alias("length"),
        xxhash64(length, substring(normalized, 1, PREFIX_CHARACTERS)).alias(
            "prefix_hash"
        ),
        *(col("row")[name].alias(f"carried_{i}") for i, name in enumerate(carry)),
    )
    return materialize(fingerprints, "outlines")


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs more than once."""
    duplicate_keys = (
        df.groupBy(key).agg(F.sum("repeats").alias("rows")).where(col("rows") > 1)
    )
    return adaptive_skew_join(df, duplicate_keys.select(key), key, "left_semi")


def _copies(
    corpus: Corpus, fingerprints: DataFrame, normalize: Normalizer
) -> DataFrame:
    """Return `node`, `keeper` and `group_size` for documents that pass the length and prefix hash filters."""
    candidates = materialize_lookup(
        _filter_duplicate_keys(
            _filter_duplicate_keys(fingerprints, "length"), "prefix_hash"
        ).select("node"),
        "survivors",
    )
    hashed = corpus.nodes.join(candidates, "node", "left_semi").select(
        "node",
        "repeats",
        unhex(sha2(normalize(col("text")), 256)).alias("full_hash"),
        struct((-F.length("text")).alias("shortness"), *id_order()).alias("claim"),
    )
    hashed = materialize(hashed, "full_hashes")
    groups = hashed.groupBy("full_hash").agg(
        F.min("claim").alias("keeper"), F.sum("repeats").alias("group_size")
    )
    return adaptive_skew_join(hashed, groups, "full_hash", "inner").select(
        "node", "keeper", "group_size"
    )


def exact_duplicates(
    documents: DataFrame,
    *,
    normalize: Normalizer = without_white_space,
    carry: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the pass-through `carry` columns for every row.

    Texts are duplicates if they are equal after `normalize`. Exactly one row per group is kept: the one with
    the most code points before normalization, with ties broken by smallest id, nulls last. Null text is
    treated as empty, and only one of several identical rows is kept. Texts are compared in full regardless
    of length. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    corpus = Corpus.of(documents, id_column, text_column)
    fingerprints = _build_fingerprints(corpus, normalize, carry)
    with_groups = repeat_rows(fingerprints, "repeats", "repeat").join(
        _copies(corpus, fingerprints, normalize), "node", "left"
    )
    is_unique = col("keeper").isNull()
    return with_groups.select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("keeper.doc_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (
            is_unique | ((col("keeper.node") == col("node")) & (col("repeat") == 1))
        ).alias("kept"),
        *(col(f"carried_{i}").alias(name) for i, name in enumerate(carry)),
    )


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    normalize: Normalizer = without_white_space,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `exact_duplicates` keeps, with all their columns unchanged."""
    corpus = Corpus.of(documents, id_column, text_column)
    candidates = _copies(corpus, _build_fingerprints(corpus, normalize, ()), normalize)
    return corpus.without(candidates.where(col("keeper.node") != col("node")))
