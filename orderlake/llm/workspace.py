"""Temporary storage for intermediate tables, scoped to a single operator run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from orderlake.session import defaulting_to, scratch_root
from orderlake.sources import files

_LOW_FOOTPRINT_CONF = {
    # Shuffle files account for most of a job's disk usage and are not needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches use off-heap memory in both the JVM and Python, and default-sized batches of text are large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def low_footprint_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply settings that reduce disk and memory usage. Options set on the session take precedence."""
    return defaulting_to(spark, _LOW_FOOTPRINT_CONF)


@dataclass(frozen=True)
class Workspace:
    """A dedicated subdirectory of the shared checkpoint directory. Its contents survive executor loss."""

    folder: str

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Write `df` to Parquet and read it back, so it is computed once and its lineage is truncated."""
        spark = df.sparkSession
        path = files.join(self.folder, files.unique_name(label))
        with low_footprint_conf(spark):
            df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    def store_measuring(
        self, df: DataFrame, label: str, metric: Column
    ) -> tuple[DataFrame, Any]:
        """Call `store` and also return the aggregate `metric`, observed during the write."""
        observation = Observation()
        return (
            self.store(df.observe(observation, metric.alias("figure")), label),
            observation.get["figure"],
        )

    def store_counting(self, df: DataFrame, label: str) -> tuple[DataFrame, int]:
        return self.store_measuring(df, label, count("*"))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit, so callers must `materialize` their result inside the block."""
    with files.working_folder(spark, scratch_root(spark), label) as folder:
        yield Workspace(folder)
