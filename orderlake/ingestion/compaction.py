"""Compaction of small incremental Bronze batches into one batch per month.

A merged batch is fully written before it is published, and includes a manifest of the files it replaces.
Only then are those files archived next to the table. An interrupted run therefore never loses rows, and
the next run starts by removing any duplicates left behind.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, from_json, lit, split, try_element_at
from pyspark.sql.types import StructType

from orderlake.errors import OrderlakeError
from orderlake.session import run_concurrently
from orderlake.sources import files
from orderlake.sources.folders import hidden_sibling_path, move_to_replaced
from orderlake.sources.landing import WatermarkBatch, watermark_batches
from orderlake.sources.parquet import read_with_schema, require_schema

TARGET_FILE_BYTES = 128 << 20

_REPLACES = "_REPLACES"


def _list_file_names(spark: SparkSession, batch_folder: str) -> list[str]:
    return [
        file.rpartition("/")[2] for file in files.iter_data_files(spark, batch_folder)
    ]


def _remove_replaced_files(spark: SparkSession, folder: str, merged_name: str) -> None:
    for batch, file_names in json.loads(
        files.read_text(spark, files.join(folder, merged_name, _REPLACES))
    ).items():
        path = files.join(folder, batch)
        if files.exists(spark, path) and set(_list_file_names(spark, path)) <= set(
            file_names
        ):
            move_to_replaced(spark, path, folder)


def _merge_batches(
    spark: SparkSession, folder: str, batches: Sequence[WatermarkBatch], file_bytes: int
) -> None:
    """Merge the batches into one, preserving any columns outside the declared schema."""
    paths = {batch.name: files.join(folder, batch.name) for batch in batches}
    manifest = {name: _list_file_names(spark, path) for name, path in paths.items()}
    if not any(manifest.values()):
        return
    df = spark.read.parquet(*paths.values(), recursiveFileLookup=True, mergeSchema=True)
    num_partitions = math.ceil(files.size(spark, *paths.values()) / file_bytes)
    name = batches[0].merged_name()
    with files.new_folder(
        spark, hidden_sibling_path(folder, "_drafts"), "merged"
    ) as staging_dir:
        (
            df.repartition(num_partitions) if num_partitions > 1 else df.coalesce(1)
        ).write.parquet(staging_dir)
        if read_with_schema(spark, df.schema, staging_dir).count() != df.count():
            raise OrderlakeError(
                f"{staging_dir} does not hold as many rows as the batches that it was to replace"
            )
        files.create_atomically(
            spark, staging_dir, _REPLACES, json.dumps(manifest).encode()
        )
        files.move(spark, staging_dir, files.join(folder, name))
    _remove_replaced_files(spark, folder, name)


def compact_batches(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    cutoff: date,
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[date]:
    """Compact batches starting before `cutoff` into files of about `file_bytes`, and return the months merged.

    Keep the cutoff behind the table's watermark so that a retried load can find its batch. Streams reprocess
    compacted files as new input, which is harmless except for the change-count and landing streams.
    """
    for batch in watermark_batches(spark, folder):
        if batch.is_merged and files.exists(spark, files.join(folder, batch.name)):
            _remove_replaced_files(spark, folder, batch.name)
    eligible = (
        batch for batch in watermark_batches(spark, folder) if batch.start < cutoff
    )
    by_month = {
        month: list(batches)
        for month, batches in groupby(
            eligible, lambda batch: batch.start.replace(day=1)
        )
    }
    pending = {
        month: batches
        for month, batches in by_month.items()
        if len(batches) > 1 or not batches[0].is_merged
    }
    if pending:
        require_schema(spark, folder, schema)
    run_concurrently(
        spark,
        [
            partial(_merge_batches, spark, folder, group, file_bytes)
            for group in pending.values()
        ],
    )
    return list(pending)


def read_with_batch_start(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a folder and add `batch_start`, the start date of each row's watermark batch."""
    start_dates_json = json.dumps(
        {
            batch.name: batch.start.isoformat()
            for batch in watermark_batches(spark, folder)
        }
    )
    batch = element_at(split("_metadata.file_path", "/"), -2)
    start_date = try_element_at(
        from_json(lit(start_dates_json), "map<string, date>"), batch
    )
    return read_with_schema(spark, schema, folder).withColumn("batch_start", start_date)
