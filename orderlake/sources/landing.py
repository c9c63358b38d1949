"""Append-only landing folders with one subfolder per batch. They are plain Parquet, readable by any engine."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.dates import ONE_MICROSECOND
from orderlake.sources import files
from orderlake.sources.parquet import read_with_schema

_BATCH = "batch="
_AFTER = "after_"
_MERGED = "_merged"


def format_path_timestamp(timestamp: datetime) -> str:
    """Format a timestamp for use in folder names that sort chronologically."""
    return f"{timestamp.year:04d}{timestamp:%m%dT%H%M%S%f}"


def watermark_batch_name(watermark: datetime) -> str:
    """Return the name of the batch that holds the changes between `watermark` and the next watermark."""
    return _AFTER + format_path_timestamp(watermark)


def batch_folder(folder: str, batch_name: str) -> str:
    return files.join(folder, _BATCH + batch_name)


@dataclass(frozen=True)
class WatermarkBatch:
    """A subfolder with the changes up to the next batch's watermark: one load, or a month of loads if merged."""

    name: str

    @property
    def mark(self) -> datetime:
        return datetime.strptime(
            self.name.removeprefix(_BATCH + _AFTER).partition("_")[0], "%Y%m%dT%H%M%S%f"
        )

    @property
    def is_merged(self) -> bool:
        return _MERGED in self.name

    @property
    def start(self) -> date:
        """The batch's start date, truncated to the month for a merged batch."""
        start_date = (self.mark + ONE_MICROSECOND).date()
        return start_date.replace(day=1) if self.is_merged else start_date

    def merged_name(self) -> str:
        """Generate a unique name for a merge of this batch and later ones, preserving this batch's sort position."""
        return files.unique_name(_BATCH + watermark_batch_name(self.mark) + _MERGED)


def watermark_batches(spark: SparkSession, folder: str) -> list[WatermarkBatch]:
    """List the incremental load batches in `folder`, oldest first."""
    names = (
        files.list_visible_names(spark, folder) if files.exists(spark, folder) else []
    )
    return [
        WatermarkBatch(name)
        for name in sorted(names)
        if name.startswith(_BATCH + _AFTER)
    ]


def folders_since(spark: SparkSession, folder: str, since: datetime) -> list[str]:
    """Return the paths that may hold changes at or after `since`, pruning watermark batches that end earlier.

    Spark does not push TIMESTAMP_NTZ predicates down to Parquet, so a filter alone would scan the full history.
    """
    pruned = {
        batch.name
        for batch, next_batch in pairwise(watermark_batches(spark, folder))
        if next_batch.mark < since
    }
    if not pruned:
        return [folder]
    return [
        files.join(folder, name)
        for name in files.list_visible_names(spark, folder)
        if name not in pruned
    ]


def append_batch_idempotently(df: DataFrame, folder: str, batch_name: str) -> DataFrame:
    """Append `df` to `folder` as the named batch, and return the batch's full contents.

    If an earlier attempt wrote some or all of the batch, only the missing rows are appended.
    Retries therefore neither duplicate nor lose rows, and need no deletes or renames.
    """
    spark = df.sparkSession
    batch_path = batch_folder(folder, batch_name)
    missing_df = df
    if files.exists(spark, batch_path):
        existing_df = read_with_schema(spark, df.schema, batch_path)
        if not existing_df.isEmpty():
            missing_df = df.exceptAll(existing_df)
    missing_df.write.mode("append").parquet(batch_path)
    return read_with_schema(spark, df.schema, batch_path)
