"""Document tables with a surrogate key for every document, including those with null or duplicate ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from orderlake.operators.keys import materialize_lookup
from orderlake.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` in `data_dir`."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def id_and_text(id_column: str, text_column: str) -> list[Column]:
    """Return the `doc_id` and `text` columns that operators read. Null text becomes an empty string."""
    return [
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    ]


def id_order() -> list[Column]:
    """Return sort keys that order documents by `doc_id`, nulls last, with `node` as the tiebreaker."""
    return [col("doc_id").isNull().alias("lacks_id"), col("doc_id"), col("node")]


@dataclass(frozen=True)
class Corpus:
    """Documents keyed by `node`, a surrogate key used in joins and graphs.

    The node is the document's id, or a 64-bit hash of id and text if the id is null or duplicated. Rows with
    the same id but different texts therefore get separate nodes, and rows that match on both share one.

    `rows` has `node`, `doc_id`, `text` and `row` for every input row. `row` wraps all input columns in a
    struct to avoid name collisions. `nodes` is `rows` deduplicated by node, with the row count in `repeats`.
    """

    rows: DataFrame
    nodes: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> Corpus:
        return cls.numbering(
            documents.select(
                *id_and_text(id_column, text_column), struct("*").alias("row")
            ),
            "text",
        )

    @classmethod
    def numbering(cls, rows: DataFrame, content_column: str) -> Corpus:
        """Assign node keys to rows with `doc_id`, `row` and a `content_column` used in place of the text."""
        default_repeats = lit(1).cast("long")
        invalid_ids = (
            rows.groupBy("doc_id")
            .count()
            .where(col("doc_id").isNull() | (col("count") > 1))
        )
        if invalid_ids.isEmpty():
            rows = rows.withColumn("node", col("doc_id"))
            return cls(rows, rows.withColumn("repeats", default_repeats))

        flagged = rows.join(
            materialize_lookup(invalid_ids, "unusable_ids"), "doc_id", "left"
        )
        has_valid_id = col("doc_id").isNotNull() & col("count").isNull()
        id_keyed = flagged.where(has_valid_id).select(
            *rows.columns, col("doc_id").alias("node")
        )
        hash_keyed = flagged.where(~has_valid_id).select(
            *rows.columns, xxhash64("doc_id", content_column).alias("node")
        )
        deduplicated = hash_keyed.groupBy("node", "doc_id").agg(
            first(content_column).alias(content_column),
            min_by("row", xxhash64(to_json("row"))).alias("row"),
            count("*").alias("repeats"),
        )
        return cls(
            id_keyed.unionByName(hash_keyed),
            id_keyed.withColumn("repeats", default_repeats).unionByName(deduplicated),
        )

    def without(self, dropped: DataFrame) -> DataFrame:
        """Return one input row, with its original columns, for every node not in `dropped`."""
        return self.nodes.join(
            materialize_lookup(dropped.select("node"), "dropped"), "node", "left_anti"
        ).select("row.*")
