"""Spark session setup, intermediate data storage, and concurrent execution of independent jobs."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from orderlake.errors import OrderlakeError
from orderlake.settings import SHUFFLE_PARTITIONS
from orderlake.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Metrics observed during a write are delivered through this queue, so a large job must not overflow it.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "1000000",
    # Pipelines run many short queries, so cache generated code and disable DataFrame call-site tracing.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Result = TypeVar("Result")

_options_lock = threading.RLock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the value passed to spark-submit is used."""
    builder = SparkSession.builder.appName("orderlake").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration and catalog but isolated temporary views and functions."""
    new_session = spark.newSession()
    for option, value in spark.conf.getAll.items():
        if new_session.conf.isModifiable(option) or option.startswith(
            "spark.orderlake."
        ):
            new_session.conf.set(option, value)
    return new_session


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def defaulting_to(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of `options` that are not already set on the session."""
    with _options_lock:
        unset_keys = [key for key in options if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, options[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def scratch_root(spark: SparkSession) -> str:
    """Return the directory for intermediate data. It must be accessible to all executors."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise OrderlakeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return spark.sparkContext.getCheckpointDir()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the scratch directory and read them back, so they are computed only once.

    This truncates the lineage, survives executor loss, and gives the optimizer the actual data size
    instead of an estimate. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    with files.new_folder(spark, scratch_root(spark), label, transient=True) as folder:
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and observe an aggregate metric during the write, avoiding an extra Spark job."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, metric.alias("figure")), label),
        observation.get["figure"],
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    # Without this option, AQE cannot coalesce the small shuffle partitions of a cached plan.
    with defaulting_to(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising if it exceeds `limit` rows to avoid exhausting driver memory."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise OrderlakeError(f"expected at most {limit} {description}")
    return collected


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]], max_workers: int = 5
) -> list[Result]:
    """Run independent steps in a thread pool. Wait for all to finish before raising the first failure."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
