"""Pack token pieces into training sequences using best-two-fit bin packing.

Each sequence is filled greedily, longest piece first. Its smallest piece is then replaced by two unpacked
pieces if they fill the available space more tightly (Friesen and Langston, "Analysis of a compound bin
packing algorithm", 1991).

Pieces of equal length are interchangeable, so the packing depends only on the length histogram, whose size
is bounded by the sequence length. The plan built from this histogram matches a sequential run over the
whole corpus. Spark then numbers the pieces of each length and joins them to the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
)

from orderlake.llm.numbering import number_rows_within_group
from orderlake.llm.workspace import low_footprint_conf
from orderlake.operators.keys import broadcast_if_small
from orderlake.session import collect_at_most, materialize

SEQUENCE_TOKENS = 2048

_PLAN_COLUMNS = (
    "_length",
    "_first_number",
    "_end_number",
    "_per_sequence",
    "_first_sequence",
    "_first_offset",
)


def _best_fit_pair(unpacked: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the lengths of the two unpacked pieces that best fill `free_space`. Ties go to the most even pair."""
    lengths = np.flatnonzero(unpacked[: free_space + 1])
    shorter = np.arange(np.searchsorted(lengths, free_space // 2, "right"))
    longer = np.searchsorted(lengths, free_space - lengths[shorter], "right") - 1
    totals = (lengths[shorter] + lengths[longer]) * (
        (longer > shorter) | (unpacked[lengths[shorter]] > 1)
    )
    if not totals.any():
        return ()
    best = np.flatnonzero(totals == totals.max())[-1]
    return int(lengths[longer[best]]), int(lengths[best])


def fill_sequence(counts: np.ndarray) -> list[int]:
    """Select the piece lengths for the next sequence, given the unpacked piece count for every possible length."""
    unpacked = counts.copy()
    free_space = len(counts) - 1
    selected = []
    while (candidates := np.flatnonzero(unpacked[: free_space + 1])).size:
        length = int(candidates[-1])
        num_pieces = min(int(unpacked[length]), free_space // length)
        selected += [length] * num_pieces
        unpacked[length] -= num_pieces
        free_space -= length * num_pieces
    while (
        free_space
        and len(selected) > 1
        and sum(pair := _best_fit_pair(unpacked, free_space + selected[-1]))
        > selected[-1]
    ):
        np.subtract.at(unpacked, list(pair), 1)
        unpacked[selected[-1]] += 1
        free_space += selected[-1] - sum(pair)
        selected = sorted([*selected[:-1], *pair], reverse=True)
    return selected


def best_two_fit(
    counts_by_length: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each sequence layout (piece counts by length) with the number of sequences that use it.

    A layout is reused until one of its lengths runs short, so the layout count does not grow with the piece count.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(counts_by_length)] = list(counts_by_length.values())
    while counts.any():
        lengths = fill_sequence(counts)
        used = np.bincount(lengths, minlength=len(counts))
        num_sequences = int((counts[lengths] // used[lengths]).min())
        while (
            num_sequences > 1
            and fill_sequence(counts - (num_sequences - 1) * used) != lengths
        ):
            num_sequences -= 1
        counts -= num_sequences * used
        yield Counter(lengths), num_sequences


def _build_packing_plan(counts_by_length: Mapping[int, int], capacity: int) -> pa.Table:
    """Build one row per layout and length, mapping a range of piece numbers to a starting sequence and offset."""
    rows, assigned, sequence_id = [], Counter(), 0
    for layout, num_sequences in best_two_fit(counts_by_length, capacity):
        offset = 0
        for length, per_sequence in layout.items():
            rows.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + per_sequence * num_sequences,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLAN_COLUMNS)).T), _PLAN_COLUMNS
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece from `token_pieces` a zero-based `sequence_id` and a contiguous `offset` within it.

    Every piece is placed exactly once and never split, including duplicates and those with a null `doc_id`.
    Length ties are broken by a hash of `doc_id` and `piece`. Existing `sequence_id` and `offset` columns are
    replaced and all others pass through. Empty input returns no rows. Raises an error if any `length` is
    outside 1 to `capacity`.
    """
    with low_footprint_conf(pieces.sparkSession):
        materialized = materialize(
            pieces.select("doc_id", "piece", "length", struct("*").alias("row")),
            "pieces",
        )
    counts = dict(
        collect_at_most(
            materialized.groupBy("length").count(), capacity, "different piece lengths"
        )
    )
    if not all(length and 1 <= length <= capacity for length in counts):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    plan = _build_packing_plan(counts, capacity)
    index_in_range = col("number") - col("_first_number")
    per_sequence = col("_per_sequence")
    join_condition = (
        (col("length") == col("_length"))
        & (index_in_range >= 0)
        & (col("number") < col("_end_number"))
    )
    numbered = number_rows_within_group(
        materialized, "length", ["doc_id", "piece"], "number"
    )
    return numbered.join(
        broadcast_if_small(pieces.sparkSession.createDataFrame(plan), len(plan)),
        join_condition,
    ).select(
        *(
            col("row")[name].alias(name)
            for name in pieces.drop("sequence_id", "offset").columns
        ),
        (
            col("_first_sequence") + call_function("div", index_in_range, per_sequence)
        ).alias("sequence_id"),
        (col("_first_offset") + index_in_range % per_sequence * col("_length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, `length` and the `pieces` metadata for attention masks."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"])).alias(
            "ids"
        ),
        "length",
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
