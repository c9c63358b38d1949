"""An exact Jaccard self-join on word n-grams, using frequency-ordered prefix filtering.

N-grams are counted across the corpus, and each set is sorted by ascending document frequency. Two sets that
meet the threshold must then share an n-gram in their prefixes, so only the prefixes are joined. Length,
positional and suffix filters prune the candidates before their overlap is computed (Xiao, Wang, Lin and
Yu, "Efficient similarity joins for near duplicate detection", 2008).
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode, size, when

from orderlake.llm.arrays import (
    digest_ranges,
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    ranges,
    segment_sums,
)
from orderlake.llm.corpus import Corpus
from orderlake.llm.counting import CountLookup, map_with_counts
from orderlake.llm.link_counts import components_with_link_counts
from orderlake.llm.linking import (
    exact_ratio,
    label_components,
    reach,
    similar_components,
)
from orderlake.llm.shingles import (
    SHINGLE_WORDS,
    JACCARD_THRESHOLD,
    shingle_sets,
    sort_sequences,
    word_hashes,
)
from orderlake.llm.workspace import Workspace, workspace
from orderlake.operators.keys import broadcast_if_small
from orderlake.operators.skew import adaptive_skew_join
from orderlake.session import materialize

_FREQUENCY_BITS = 6
_SETS_SCHEMA = "node long, doc_id long, repeats long, size long, unique long, prefix array<long>, tokens binary, digest binary"


def _build_shingle_sets(chunk: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(*word_hashes(chunk["text"]), width)


def _frequency_ordered_tokens(
    shingles: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Encode shingles as tokens that sort by log-scaled document frequency, then by truncated hash."""
    frequency_bins = np.minimum(
        2 * np.log2(frequencies), (1 << _FREQUENCY_BITS) - 1
    ).astype(np.uint64)
    return (frequency_bins << np.uint64(64 - _FREQUENCY_BITS)) | (
        shingles >> np.uint64(_FREQUENCY_BITS)
    )


def _build_ordered_sets(
    chunk: pa.Table, count: CountLookup, width: int, threshold: Fraction
) -> pa.Table:
    """Build one sorted token set per node. N-grams unique to a document sort first, so only their count is stored.

    Most documents have enough unique n-grams to fill their prefix. They cannot match and get no tokens.
    """
    p, q = threshold.as_integer_ratio()
    shingles, offsets = _build_shingle_sets(chunk, width)
    frequencies = count(shingles)
    sizes = np.diff(offsets)
    unique_counts = segment_sums(frequencies == 1, offsets)
    prefix_lengths = np.minimum(sizes * (q - p) // q + 1, sizes)
    joinable_lengths = np.maximum(prefix_lengths - unique_counts, 0)

    keep_mask = (frequencies > 1) & np.repeat(joinable_lengths > 0, sizes)
    tokens = _frequency_ordered_tokens(shingles[keep_mask], frequencies[keep_mask])
    token_offsets = lengths_to_offsets(keep_mask)[offsets]
    sort_sequences(tokens, token_offsets)
    columns = {
        **{name: chunk[name] for name in ("node", "doc_id", "repeats")},
        "size": sizes,
        "unique": unique_counts,
        "prefix": to_list_array(
            tokens[ranges(token_offsets[:-1], joinable_lengths)].view(np.int64),
            lengths_to_offsets(joinable_lengths),
        ),
        "tokens": pack_binary(tokens, token_offsets),
        "digest": pc.if_else(
            (unique_counts == 0) & (sizes > 0),
            digest_ranges(tokens, token_offsets[:-1], token_offsets[1:]),
            None,
        ),
    }
    return pa.table(columns)


def _copies(space: Workspace, sets: DataFrame) -> DataFrame:
    """Map each duplicate `node` to its `original`, the lowest node with the same set. Only originals are joined."""
    digests = sets.select("node", "digest").dropna()
    originals = digests.groupBy("digest").agg(F.min("node").alias("original"))
    duplicates = adaptive_skew_join(digests, originals, "digest", "inner").where(
        col("node") != col("original")
    )
    return broadcast_if_small(
        *space.store_counting(duplicates.select("node", "original"), "copies")
    )


def _prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one posting per prefix token, with `reach` as an upper bound on the size of a matching set.

    Two sets have no overlap before their first shared token, so its position determines the bound.
    """
    postings = sets.select(
        "node", "size", "unique", posexplode("prefix").alias("position", "key")
    )
    max_overlap = col("size") - col("unique") - col("position")
    return postings.select(
        "key", "node", "size", reach(col("size"), max_overlap, threshold).alias("reach")
    )


def _with_link_counts(
    space: Workspace, members: DataFrame, joinable_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add `leader` and `n_links` to `members`, weighting each original by the number of rows with its set."""
    weights = space.store(
        members.groupBy("original").agg(F.sum("repeats").alias("weight")), "weights"
    )
    postings = _prefix_postings(joinable_sets, threshold)
    components = components_with_link_counts(
        space, joinable_sets, postings, weights.toDF("node", "weight"), threshold
    )
    originals = weights.join(
        components.withColumnRenamed("node", "original"), "original", "left"
    )
    n_links = when(
        col("n_shingles") > 0, coalesce("links", lit(0)) + col("weight") - 1
    ).otherwise(0)
    return adaptive_skew_join(members, originals, "original", "inner").withColumn(
        "n_links", n_links
    )


def _find_components(
    corpus: Corpus, width: int, threshold: float, count_links: bool = False
) -> DataFrame:
    ratio = exact_ratio(threshold)
    with workspace(corpus.nodes.sparkSession, "jaccard_join") as space:
        sets = map_with_counts(
            corpus.nodes.select("node", "doc_id", "repeats", "text"),
            lambda chunk: _build_shingle_sets(chunk, width)[0],
            partial(_build_ordered_sets, width=width, threshold=ratio),
            _SETS_SCHEMA,
        )
        sets = space.store(sets, "sets")
        duplicates = _copies(space, sets)
        joinable_sets = sets.where(size("prefix") > 0).join(
            duplicates, "node", "left_anti"
        )
        members = sets.select(
            "node", "doc_id", "repeats", col("size").alias("n_shingles")
        )
        members = members.join(duplicates, "node", "left").withColumn(
            "original", coalesce("original", "node")
        )
        if count_links:
            members = _with_link_counts(space, members, joinable_sets, ratio)
        else:
            leaders = similar_components(
                space, joinable_sets, _prefix_postings(joinable_sets, ratio), ratio
            )
            members = members.join(
                leaders.withColumnRenamed("node", "original"), "original", "left"
            )
        return label_components(
            materialize(
                members.withColumn("leader", coalesce("leader", "original")), "members"
            )
        )


def jaccard_components(
    documents: DataFrame,
    *,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `component_size` and `kept` for every row.

    Text is split on ASCII whitespace, with ASCII letters lowercased. Each document becomes a set of distinct
    shingles, compared by 58-bit hashes; a text with fewer than `shingle_words` words is one shingle. Two
    documents are linked if their Jaccard similarity is at least `threshold` (inclusive). `component_id` is
    the smallest id in the connected component, and that document's row is marked `kept`.

    Null, empty and blank texts are never linked. Long texts are compared in full. Rows with a null id link
    normally but have the lowest priority to be kept, and only one of several identical rows is kept. Other
    columns are ignored regardless of name, and empty input returns no rows.
    """
    components = _find_components(
        Corpus.of(documents, id_column, text_column), shingle_words, threshold
    )
    return components.select(
        "doc_id", "n_shingles", "component_id", "component_size", "kept"
    )


def jaccard_links(
    documents: DataFrame,
    *,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the `jaccard_components` output plus `n_links`, the exact number of other rows directly linked to each.

    Duplicate texts and rows link to each other unless they have no words. Unlike finding the components alone,
    counting links takes computation quadratic in the size of a group of distinct near-duplicates.
    """
    components = _find_components(
        Corpus.of(documents, id_column, text_column),
        shingle_words,
        threshold,
        count_links=True,
    )
    return components.select(
        "doc_id", "n_shingles", "component_id", "component_size", "kept", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `jaccard_components` keeps, with all their columns unchanged."""
    corpus = Corpus.of(documents, id_column, text_column)
    return corpus.without(
        _find_components(corpus, shingle_words, threshold).where(
            (col("repeat") == 1) & ~col("kept")
        )
    )
