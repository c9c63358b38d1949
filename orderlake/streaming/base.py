"""Shared streaming infrastructure: Bronze file sources, checkpointing and micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.versions import version_order_columns
from orderlake.schemas import TableSpec
from orderlake.session import defaulting_to
from orderlake.silver.rules import SilverRule
from orderlake.sources.bronze import Bronze
from orderlake.sources.commits import CommitMetadata, VersionedTable
from orderlake.sources.lake import Lake

# State has one entry per record, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_BATCH_ID = "batch_id"


@dataclass(frozen=True)
class MicroBatch:
    """The ID and output rows of one micro-batch."""

    id: int
    rows: DataFrame

    @property
    def note(self) -> CommitMetadata:
        """Metadata committed with a table's data so a replay can detect that the batch was already applied."""
        return {_BATCH_ID: self.id}

    def is_in(self, table: VersionedTable) -> bool:
        return table.note(_BATCH_ID) == self.id


def version_struct(rule: SilverRule, *required_columns: str) -> Column:
    """Build a struct of a row's raw values, ordered so that `max` selects the same version as Silver deduplication."""
    source_struct = col(rule.source.name)
    sort_columns = version_order_columns(
        rule.source.columns, [rule.key], needed=required_columns or rule.columns
    )
    return when(
        source_struct.isNotNull(),
        struct(*(f"{rule.source.name}.{name}" for name in sort_columns)),
    )


def affected_order_id() -> Column:
    """Return the `order_id` of an incoming order or payment row."""
    return coalesce("orders.order_id", "payments.order_id").alias("order_id")


class BronzeStream(ABC):
    """Base class for streaming queries over Bronze. Output tables and the checkpoint are stored in `streams/<name>`."""

    def __init__(self, lake: Lake, name: str, sources: Sequence[TableSpec]):
        self.lake = lake
        self.name = name
        self.folder = f"streams/{name}"
        self.sources = sources

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations.

        `stream_df` has one struct column per source table, and exactly one is non-null in each row.
        """
        return stream_df

    @abstractmethod
    def store(self, batch: MicroBatch) -> None:
        """Write one batch of `transform` output. Must be idempotent, as Spark may replay the last batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the stream's output table."""

    def start(
        self,
        bronze: Bronze,
        every: timedelta | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start processing new files, either once or at the trigger interval `every` until stopped.

        New files are validated before each batch is computed, so schema drift affects neither state nor output.
        """
        bronze = replace(bronze, ledger=self.lake.path(f"{self.folder}/checked_files"))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            bronze.check(self.sources, record=True)
            self.store(MicroBatch(batch_id, batch_df))

        bronze.check(self.sources, record=True)
        streams = (self._file_stream(bronze, spec, max_files) for spec in self.sources)
        stream_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            streams,
        )
        writer = self.transform(stream_df).writeStream.foreachBatch(process_batch)
        trigger_options = (
            {"processingTime": f"{every.total_seconds():.3f} seconds"}
            if every
            else {"availableNow": True}
        )
        checkpoint = self.lake.path(f"{self.folder}/checkpoint")
        with defaulting_to(self.lake.spark, STATE_STORE_DEFAULTS):
            return writer.trigger(**trigger_options).start(
                outputMode="update", checkpointLocation=checkpoint
            )

    def catch_up(self, bronze: Bronze, max_files: int | None = None) -> DataFrame:
        """Process all files that have arrived since the last run, and return the result."""
        self.start(bronze, max_files=max_files).awaitTermination()
        return self.result()

    def _file_stream(
        self, bronze: Bronze, spec: TableSpec, max_files: int | None
    ) -> DataFrame:
        reader = self.lake.spark.readStream.schema(spec.schema).option(
            "recursiveFileLookup", True
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # By default Spark ignores a new file that was last modified over a week before the newest one seen.
        df = reader.option("maxFileAge", "36500d").parquet(bronze.paths[spec.name])
        return df.select(struct(*spec.columns).alias(spec.name))
