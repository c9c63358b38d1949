"""Small test datasets. All text is synthetic, built from random nonsense words."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "node",
    "row",
    "count",
    "repeats",
    "size",
    "length",
    "kept",
    "removed",
    "label",
    "shard",
    "offset",
    "ids",
)


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeiouklmnprstéß", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]


def make_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_edits),
        words(seed, num_edits),
    ):
        tokens[index] = f"{word}{seed}"
    return " ".join(tokens)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, None),
    (None, make_text(9004, 90)),
    (9005, make_text(9005, 90)),
    (9005, make_text(9005, 90)),
    (9006, make_text(9006, 90)),
    (9006, make_text(9007, 90)),
    (-9008, "Ünï cödé 漢字 😀 \x00 end"),
    (2**63 - 1, make_text(9009, 30_000)),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CLASHING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return with_clashing_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(3)
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def groups_by_brute_force(
    num_rows: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each row index, computed by brute force over all pairs."""
    components = [{index} for index in range(num_rows)]
    for a, b in combinations(range(num_rows), 2):
        if b not in components[a] and has_edge(a, b):
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    return components


def index_of_min_id(indices: Iterable[int], ids: Sequence[int | None]) -> int:
    """Return the index of the row with the smallest id, ordering nulls last."""
    return min(indices, key=lambda index: (ids[index] is None, ids[index] or 0, index))
