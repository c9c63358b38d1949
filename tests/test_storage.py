"""Tests for atomic table writes and input validation."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from orderlake import settings
from orderlake.errors import (
    ConcurrentWriteError,
    MissingInputError,
    OrderlakeError,
    SchemaDriftError,
)
from orderlake.operators.keys import KeyFilter
from orderlake.schemas import ORDERS
from orderlake.session import (
    CHECKPOINT_DIR,
    collect_at_most,
    defaulting_to,
    materialize,
    scratch_root,
)
from orderlake.sources import bronze, files
from orderlake.sources.keyed import KeyedTable, MergedTable
from orderlake.sources.landing import append_batch_idempotently
from orderlake.sources.parquet import (
    MAX_DRIVER_FILES,
    InputState,
    input_state,
    read_validated,
)
from orderlake.sources.partitioned import Layout
from tests.shop import make_arrow_table, make_df, order, collect_sorted


def with_failing_row(df):
    """Return a DataFrame that raises an error when the row with id 9 is evaluated."""
    return df.withColumn(
        "id", when(col("id") == 9, raise_error("disk full")).otherwise(col("id"))
    )


def input_folder_names(df) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles()}


def test_failed_write_preserves_snapshot_and_leaves_no_orphan_files(spark, lake):
    table = lake.snapshot_table("silver", "numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(with_failing_row(spark.range(10)))
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.table(lake.database.qualified("numbers")))
        == [(0,), (1,), (2,)]
    )
    assert (
        len(
            {
                file.parent
                for file in Path(table.path.removeprefix("file:")).glob("*/*/*.parquet")
            }
        )
        == 1
    )


def test_overwriting_table_from_itself_updates_catalog(spark, lake):
    table = lake.snapshot_table("silver", "numbers")
    first_snapshot_df = table.replace(spark.range(2))
    table_name = lake.database.qualified("numbers")
    assert collect_sorted(spark.table(table_name)) == [(0,), (1,)]
    table.replace(table.read().withColumn("id", col("id") + 5))
    assert collect_sorted(spark.table(table_name)) == [(5,), (6,)]
    table.replace(table.read().withColumn("label", lit("x")))
    assert collect_sorted(spark.table(table_name)) == [(5, "x"), (6, "x")]
    assert collect_sorted(first_snapshot_df) == [(0,), (1,)]


def test_reading_unwritten_table_raises(lake):
    with pytest.raises(MissingInputError, match="silver/numbers"):
        lake.snapshot_table("silver", "numbers").read()


def test_replace_does_not_drop_managed_table_with_same_name(spark, lake):
    lake.snapshot_table("silver", "other").replace(spark.range(1))
    spark.range(4).write.saveAsTable(lake.database.qualified("numbers"))
    with pytest.raises(OrderlakeError, match="not an external table"):
        lake.snapshot_table("silver", "numbers").replace(spark.range(1))
    assert spark.table(lake.database.qualified("numbers")).count() == 4


def test_failed_upsert_or_replace_preserves_existing_rows(spark, lake):
    table = lake.keyed_table("operations", "numbers", "id")
    table.replace(spark.range(2))
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="disk full"):
            write(with_failing_row(spark.range(10)))
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_concurrent_write_conflict_raises_and_preserves_first_commit(spark, lake):
    table = lake.keyed_table("operations", "numbers", "id")
    table.replace(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        table.upsert(spark.range(5, 6), check=lambda _: table.upsert(spark.range(7, 8)))
    assert collect_sorted(table.read()) == [(0,), (7,)]


@pytest.mark.parametrize(("base_rows", "keeps_base"), [(4, False), (200_000, True)])
def test_compaction_preserves_upserts_and_deletes(spark, lake, base_rows, keeps_base):
    table = KeyedTable(spark, lake.path("numbers"), ["id"], max_pending=2)
    table.replace(spark.range(base_rows).withColumn("value", lit(0)))
    base_folders = input_folder_names(table.read())
    expected = dict.fromkeys(range(4), 0)
    for changes in ({0: 1, -1: 1}, {0: -9, 1: None}, {2: -9}, {0: 4}, {-1: -9, 3: 5}):
        table.upsert(
            make_df(spark, "id long, value int", changes.items()),
            delete=col("value") < 0,
        )
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value != -9
        }
        assert collect_sorted(table.read().where("id < 4")) == sorted(expected.items())
    assert collect_sorted(table.lookup(KeyFilter.of(spark.range(1, 3)))) == [(1, None)]
    assert len(input_folder_names(table.read())) <= 3
    assert (base_folders <= input_folder_names(table.read())) == keeps_base


@pytest.mark.parametrize("base_rows", [2, 200_000])
def test_merged_table_compaction_preserves_insert_only_columns(spark, lake, base_rows):
    table = MergedTable(spark, lake.path("numbers"), "id", ["updated"], max_pending=2)
    table.replace(
        spark.range(base_rows).withColumns({"kept": lit(0), "updated": lit(0)})
    )
    expected = dict.fromkeys(range(2), (0, 0))
    for changes in (
        {-1: None, 0: 1},
        {-1: 2, -2: 2},
        {0: None},
        {-2: 4, -3: 4},
        {-3: 5},
        {-1: 6},
    ):
        table.upsert(
            make_df(
                spark,
                "id long, kept int, updated int",
                [(key, value, value) for key, value in changes.items()],
            )
        )
        expected.update(
            {
                key: (expected.get(key, [value])[0], value)
                for key, value in changes.items()
            }
        )
        assert collect_sorted(table.read().where("id < 2")) == [
            (key, *expected[key]) for key in sorted(expected)
        ]


def test_only_heavily_changed_partitions_are_rewritten_and_failed_check_aborts_upsert(
    spark, lake, configure
):
    configure({settings.REWRITE_MIN_ROWS: "1"})
    table = lake.partitioned_table(
        "star", "numbers", Layout("scores", "int(id div 20)", "id", "id")
    )
    table.replace(spark.range(40).withColumn("value", lit(0)), buckets=2)
    original_files = set(table.read([0]).inputFiles())
    table.upsert(spark.range(19, 22).withColumn("value", lit(1)))
    table.upsert(spark.range(21, 41, 19).withColumn("value", lit(2)))

    def failing_check(df):
        raise OrderlakeError(f"refused {df.count()} rows")

    with pytest.raises(OrderlakeError, match="refused 42 rows"):
        table.upsert(
            spark.range(40, 42).withColumn("value", lit(3)), check=failing_check
        )
    expected = [(n, {19: 1, 20: 1, 21: 2, 40: 2}.get(n, 0)) for n in range(41)]
    for expected_partitions in ([1, 2], []):
        catalog_df = spark.table(lake.database.qualified("numbers"))
        assert (
            collect_sorted(table.read())
            == collect_sorted(catalog_df, "id", "value")
            == expected
        )
        assert sorted(table.rewrite_changed_partitions()) == expected_partitions
    assert original_files < set(table.read([0]).inputFiles())
    assert [
        entry.tableType for entry in spark.catalog.listTables(lake.database.name)
    ] == ["VIEW", "EXTERNAL"]
    assert [
        Path(folder).name for folder in lake.superseded_folders(keep=1) if "=" in folder
    ] == ["scores=1"]


def test_superseded_folders_excludes_retained_versions(spark, lake):
    table = lake.snapshot_table("deep/down", "numbers")
    versions = [
        input_folder_names(table.replace(spark.range(n))).pop() for n in (1, 2, 3)
    ]
    assert [
        Path(folder).name for folder in lake.superseded_folders(keep=2)
    ] == versions[:1]
    with pytest.raises(ValueError):
        list(lake.superseded_folders(keep=0))


def test_replayed_batch_appends_only_missing_rows(spark, lake):
    rows = [(1, None), (1, None), (1, None), (2, "b")]
    for batch_rows in (rows[:1], rows, rows):
        landed_df = append_batch_idempotently(
            make_df(spark, "id int, text string", batch_rows),
            lake.path("bronze/rows"),
            "first",
        )
    assert collect_sorted(landed_df) == rows


def test_input_state_ignores_marker_files_and_hidden_folders(spark, shop, tmp_path):
    empty_table_dir = tmp_path / "emptied"
    (empty_table_dir / "_temporary").mkdir(parents=True)
    (empty_table_dir / "_temporary" / "part-0.parquet").write_text(
        "made up: the start of a write that never ended"
    )
    (empty_table_dir / "_SUCCESS").touch()
    states = [
        input_state(spark, str(path))
        for path in (tmp_path / "absent", empty_table_dir, shop.folder(ORDERS))
    ]
    assert states == [InputState.MISSING, InputState.EMPTY, InputState.OK]


SCHEMA_DRIFT_CASES = {
    "status is missing": lambda table: table.rename_columns({"status": "order_status"}),
    "updated_at is missing": lambda table: table.drop_columns("updated_at"),
    "customer_id is string, not bigint": lambda table: table.set_column(
        1, "customer_id", pa.array(["1"])
    ),
}


@pytest.mark.parametrize("good_files", [1, MAX_DRIVER_FILES])
@pytest.mark.parametrize("problem", SCHEMA_DRIFT_CASES)
def test_detects_schema_drift_in_one_file_among_valid_files(shop, good_files, problem):
    arrow_table = make_arrow_table(ORDERS.schema, [order(1, status=None)])
    for _ in range(good_files):
        shop.add_file(
            ORDERS,
            arrow_table.select(ORDERS.columns[::-1]).append_column(
                "extra", pa.array([1])
            ),
        )
    assert shop.bronze.read(ORDERS).count() == good_files
    shop.add_file(ORDERS, SCHEMA_DRIFT_CASES[problem](arrow_table))
    with pytest.raises(
        SchemaDriftError, match=f"part-{good_files + 1:03d}.parquet: column {problem}"
    ):
        shop.bronze.read(ORDERS)


@pytest.mark.parametrize("good_files", [3, MAX_DRIVER_FILES])
def test_detects_schema_drift_on_hadoop_only_filesystem(spark, shop, good_files):
    mount = files.unique_name("store").replace("_", "")
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./shop", f"file://{shop.dir}"
    )
    path = f"viewfs://{mount}/shop/bronze_orders.parquet"
    for _ in range(good_files):
        shop.add(ORDERS, order(1))
    assert read_validated(spark, ORDERS.schema, path).count() == good_files
    shop.add_file(
        ORDERS,
        SCHEMA_DRIFT_CASES["status is missing"](
            make_arrow_table(ORDERS.schema, [order(2)])
        ),
    )
    shop.add(ORDERS, order(1))
    with pytest.raises(SchemaDriftError, match="column status is missing"):
        read_validated(spark, ORDERS.schema, path)


def test_large_table_check_skips_validated_footers_and_rechecks_drifted_files(
    shop, lake, monkeypatch
):
    validated_file_counts = []
    original_validate = bronze.require_listed_schemas

    def validate_spy(listing, schema):
        validated_file_counts.append(listing.count())
        original_validate(listing, schema)

    monkeypatch.setattr(bronze, "require_listed_schemas", validate_spy)
    tables = replace(shop.bronze, ledger=lake.path("checked"))
    for new_file_count in (MAX_DRIVER_FILES, 0, 2):
        for _ in range(new_file_count):
            shop.add(ORDERS, order(1))
        tables.check([ORDERS], record=True)
    assert validated_file_counts == [MAX_DRIVER_FILES + 1, 2]
    shop.add_file(
        ORDERS,
        SCHEMA_DRIFT_CASES["status is missing"](
            make_arrow_table(ORDERS.schema, [order(2)])
        ),
    )
    for _ in range(2):
        with pytest.raises(SchemaDriftError):
            tables.check([ORDERS], record=True)


def test_bronze_read_includes_newly_landed_files(shop):
    tables = shop.bronze
    assert tables.read(ORDERS).isEmpty()
    shop.add(ORDERS, order(1))
    assert collect_sorted(tables.read(ORDERS)) == [order(1)]


def test_schema_validation_ignores_dictionary_encoding_and_column_case(shop):
    arrow_table = make_arrow_table(ORDERS.schema, [order(1)])
    shop.add_file(
        ORDERS,
        arrow_table.set_column(3, "STATUS", arrow_table["status"].dictionary_encode()),
    )
    assert collect_sorted(shop.bronze.read(ORDERS)) == [order(1)]


@pytest.mark.parametrize("path", ["", "/", "../elsewhere", "bronze/../../elsewhere"])
def test_lake_path_rejects_root_and_path_traversal(lake, path):
    with pytest.raises(ValueError):
        lake.path(path)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in file for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(OrderlakeError, match=CHECKPOINT_DIR):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_config_defaults_preserve_session_values_and_are_unset_on_exit(
    spark, configure
):
    configure({"spark.orderlake.chosen": "mine"})
    defaults = {"spark.orderlake.chosen": "default", "spark.orderlake.open": "default"}
    with defaulting_to(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["mine", "default"]
    assert [spark.conf.get(key, None) for key in defaults] == ["mine", None]


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(OrderlakeError, match="at most 3 numbers"):
        collect_at_most(spark.range(4), 3, "numbers")
