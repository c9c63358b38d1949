"""Helpers for building small source tables in tests. All names, addresses and corrupted values are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.schemas import TableSpec
from orderlake.settings import DEFAULT_RUN_TIME
from orderlake.silver.tables import Silver
from orderlake.sources.bronze import Bronze

NOW = DEFAULT_RUN_TIME
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
EARLIER = datetime(2026, 3, 15, 12)
ALL_TABLES = (
    *schemas.SOURCE_TABLES,
    *schemas.CONTROL_TABLES,
    schemas.PRINCIPALS,
    schemas.ROLE_MEMBERS,
    schemas.PAYMENT_CHANGES,
)


def money(amount: int | str | None) -> Decimal | None:
    return None if amount is None else Decimal(amount)


def customer(
    customer_id,
    segment="Leisure",
    country="AE",
    email="a@example.com",
    name="A",
    at=EARLIER,
):
    return customer_id, name, email, country, segment, EARLIER, at


def make_product(product_id, price=10, category="Home", name="Lamp", at=EARLIER):
    return product_id, name, category, money(price), EARLIER, at


def order(order_id, customer_id=1, status="PLACED", day=EARLIER, at=EARLIER):
    return order_id, customer_id, day, status, EARLIER, at


def make_item(item_id, order_id, quantity=1, price=10, product_id=1, at=EARLIER):
    return item_id, order_id, product_id, quantity, money(price), at, at


def payment(
    payment_id,
    order_id,
    amount=10,
    status="PAID",
    currency="AED",
    paid_at=None,
    at=EARLIER,
):
    return payment_id, order_id, money(amount), currency, status, paid_at, EARLIER, at


def load(
    audit_id,
    name,
    started_at,
    row_count=100,
    status="SUCCESS",
    after=None,
    until=None,
    error=None,
):
    return (
        audit_id,
        f"run{audit_id}",
        name,
        "INCREMENTAL",
        started_at,
        started_at,
        row_count,
        row_count,
        status,
        error,
        after,
        until,
    )


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=nulls_first)


def nulls_first(row: Iterable) -> list:
    return [(value is not None, value) for value in row]


def same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    return left_df.dtypes == right_df.dtypes and Counter(left_df.collect()) == Counter(
        right_df.collect()
    )


class ShopDataset:
    """A directory of all input tables. Each starts with one empty Parquet file, and every append adds a file."""

    def __init__(self, spark: SparkSession, data_dir: Path):
        self.spark = spark
        self.dir = str(data_dir)
        self.rows: dict[TableSpec, list[tuple]] = {spec: [] for spec in ALL_TABLES}
        for spec in ALL_TABLES:
            self.folder(spec).mkdir(parents=True)
            self.add(spec)

    def folder(self, spec: TableSpec) -> Path:
        return Path(
            self.dir,
            f"{spec.bronze_name if spec in schemas.SOURCE_TABLES else spec.name}.parquet",
        )

    def add(self, spec: TableSpec, *rows: tuple) -> None:
        self.rows[spec] += rows
        self.add_file(spec, make_arrow_table(spec.schema, rows))

    def add_file(self, spec: TableSpec, table: pa.Table) -> None:
        """Add a Parquet file with an atomic rename so that a running stream never reads a partial file."""
        table_dir = self.folder(spec)
        file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(table, table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / file_name)

    @property
    def bronze(self) -> Bronze:
        return Bronze.in_folder(self.spark, self.dir)

    def silver(self, as_of: datetime | None = None) -> Silver:
        return Silver.derived_from(self.bronze.as_of(as_of) if as_of else self.bronze)
