"""Shared fixtures: a local SparkSession, the sample tables, and a fresh lake and shop dataset per test."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase
from hypothesis import settings as hypothesis_settings
from pyspark.sql import SparkSession

from orderlake import settings
from orderlake.session import CHECKPOINT_DIR, build_session
from orderlake.sources import files
from orderlake.sources.lake import Lake
from tests.shop import ShopDataset

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
hypothesis_settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")

# These settings force small test inputs through the code paths used for large tables.
LARGE_SCALE_CONF = {
    settings.HOT_KEY_MIN_ROWS: "5",
    settings.REWRITE_MIN_ROWS: "2",
    settings.BROADCAST_MAX_ROWS: "3",
    settings.GROUPED_ROWS_PER_TASK: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    options = {
        CHECKPOINT_DIR: str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tidy_catalog(spark: SparkSession) -> Iterator[None]:
    """Reset the current database and drop temporary views after a test."""
    yield
    spark.catalog.setCurrentDatabase("default")
    for table in spark.catalog.listTables():
        spark.catalog.dropTempView(table.name)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Override session options for one test and restore them on teardown."""
    original_conf = {}

    def set_options(options: Mapping[str, str]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[Mapping[str, str]], None]) -> None:
    configure(LARGE_SCALE_CONF)


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function that maps a scale factor to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return lambda scale_factor: str(
        Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale_factor}"
    )


@pytest.fixture
def shop(spark: SparkSession, tmp_path: Path) -> ShopDataset:
    return ShopDataset(spark, tmp_path / "shop")


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), files.unique_name("test"))
