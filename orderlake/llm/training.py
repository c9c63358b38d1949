"""Shared text classifier utilities: labelling, distributed vector aggregation and batch scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32

from orderlake.llm.arrays import pack_binary, text_slices, unpack_binary
from orderlake.llm.corpus import id_and_text, text_or_empty
from orderlake.llm.workspace import low_footprint_conf
from orderlake.operators.keys import materialize_lookup

_BLOCK_SIZE = 8192
_BLOCKS_SCHEMA = "block long, places binary, terms binary"
_SLICE_BYTES = 1 << 17


def in_fold(fold: int, folds: int, id_column: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the id as a string, modulo `folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col(id_column).cast("string")) % folds).eqNullSafe(fold)


def labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `text` and `label` for the documents labelled 0 or 1 in `labels`.

    Null ids, null labels and other label values are ignored. Conflicting labels for a document resolve to 1.
    """
    raw_labels = labels.select(
        col(id_column).alias("doc_id"), col(label_column).cast("int").alias("label")
    )
    valid_labels = (
        raw_labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = documents.select(*id_and_text(id_column, text_column))
    return texts.join(materialize_lookup(valid_labels, "labels"), "doc_id").select(
        "text", "label"
    )


def _to_blocks(vector: np.ndarray, first_block: int = 0) -> pa.RecordBatch:
    """Encode a vector's non-zero entries as sparse blocks, one row per non-empty block."""
    nonzero_idx = np.flatnonzero(vector)
    blocks, starts = np.unique(
        first_block + nonzero_idx // _BLOCK_SIZE, return_index=True
    )
    offsets = np.append(starts, len(nonzero_idx))
    indices = (nonzero_idx % _BLOCK_SIZE).astype(np.uint16)
    values = vector[nonzero_idx].astype(np.float64)
    return pa.record_batch(
        {
            "block": blocks,
            "places": pack_binary(indices, offsets),
            "terms": pack_binary(values, offsets),
        }
    )


def sum_over_partitions(
    df: DataFrame,
    size: int,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    dtype: type = np.float64,
) -> np.ndarray:
    """Aggregate `df` into a vector of `size` floats, starting at zero and adding each batch with `accumulate`.

    Each partition computes a partial sum as `dtype` and emits it in blocks. The blocks are reduced in
    parallel, so the driver collects only one vector regardless of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype)
        for batch in batches:
            accumulate(total, batch)
        yield _to_blocks(total)

    def sum_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BLOCK_SIZE)
        for batch in batches:
            total += np.bincount(
                unpack_binary(batch["places"], np.uint16)[0],
                unpack_binary(batch["terms"], np.float64)[0],
                _BLOCK_SIZE,
            )
        yield _to_blocks(total, key[0].as_py())

    block_sums = (
        df.mapInArrow(sum_partition, _BLOCKS_SCHEMA)
        .groupBy("block")
        .applyInArrow(sum_block, _BLOCKS_SCHEMA)
    )
    total = np.zeros(size)
    with low_footprint_conf(df.sparkSession):
        for block, indices, values in block_sums.collect():
            total[block * _BLOCK_SIZE :][np.frombuffer(indices, np.uint16)] = (
                np.frombuffer(values)
            )
    return total


def cache_sized_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split `texts` into slices small enough for their per-character arrays to fit in the CPU cache."""
    return (texts[chunk] for chunk in text_slices(texts, _SLICE_BYTES))


def score_column(
    score_fn: Callable[[pa.Array], np.ndarray], text: Column | str
) -> Column:
    """Apply a batch scoring function as an Arrow UDF returning doubles. Null texts are scored as empty strings."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([np.empty(0), *map(score_fn, cache_sized_slices(texts))])
        )

    return score_texts(text_or_empty(text))
