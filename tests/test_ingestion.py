"""Tests for ingestion watermarks, audit logging and failure handling."""

from __future__ import annotations

import threading
import time
from dataclasses import replace

import pytest

from orderlake.errors import MissingInputError
from orderlake.ingestion.runs import ingest_all_sources, register_bronze_tables
from orderlake.schemas import ORDERS, PRODUCTS, SOURCE_TABLES
from orderlake.silver import rules
from orderlake.sources import files
from orderlake.sources.bronze import Bronze
from tests.shop import order, collect_sorted


def landed_ids(lake, spec=ORDERS) -> list[int]:
    return [
        row[0] for row in collect_sorted(Bronze.landed_in(lake).read(spec), spec.key)
    ]


def test_missing_config_fails_before_any_write(spark, lake, tmp_path):
    with pytest.raises(MissingInputError, match="source_config"):
        ingest_all_sources(spark, str(tmp_path / "nothing"), lake=lake)
    assert not files.exists(spark, lake.root)


def test_reregistering_and_dropping_external_table_preserves_files(spark, shop, lake):
    shop.add(ORDERS, order(1), order(1))
    files_before = sorted(shop.folder(ORDERS).iterdir())
    for _ in range(2):
        assert ("orders", 2) in collect_sorted(
            register_bronze_tables(spark, shop.dir, lake=lake)
        )
    spark.sql(f"DROP TABLE {lake.database.qualified('ext_bronze_orders')}")
    assert sorted(shop.folder(ORDERS).iterdir()) == files_before
