"""Schema definitions for the source, control and entitlement tables, with their constraints and defaults.

Parquet does not enforce these constraints. They are defined once here and shared by the readers,
data quality checks and inserts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)
ITEM_SUM = DecimalType(31, 2)

# Expected values from the source order system.
SEGMENTS = ("Business", "Leisure")
ORDER_STATUSES = ("PLACED", "CONFIRMED", "CANCELLED", "COMPLETED")
PAYMENT_STATUSES = ("PENDING", "PAID", "FAILED", "REFUNDED")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. A `stamped` column defaults to the run timestamp."""

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    domain: tuple[str, ...] = ()
    parent: TableSpec | None = None
    default: str | bool | None = None
    stamped: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's name and columns. The first column is the record key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def bronze_name(self) -> str:
        return f"bronze_{self.name}"

    def arrow_table(self, rows: Iterable[Mapping]) -> pa.Table:
        """Build an Arrow table with this schema from a small set of rows keyed by column name."""
        return pa.Table.from_pylist(list(rows), to_arrow_schema(self.schema))


_TIMESTAMP_FIELDS = (
    Field("created_at", TIME, stamped=True),
    Field("updated_at", TIME, stamped=True),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", BIGINT),
        Field("full_name", TEXT, max_length=100),
        Field("email", TEXT, max_length=150),
        Field("country", TEXT, max_length=50),
        Field("segment", TEXT, max_length=20, domain=SEGMENTS),
        *_TIMESTAMP_FIELDS,
    ),
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", BIGINT),
        Field("product_name", TEXT, max_length=150),
        Field("category", TEXT, max_length=50),
        Field("unit_price", MONEY),
        *_TIMESTAMP_FIELDS,
    ),
)

ORDERS = TableSpec(
    "orders",
    (
        Field("order_id", BIGINT),
        Field("customer_id", BIGINT, parent=CUSTOMERS),
        Field("order_date", TIME),
        Field("status", TEXT, max_length=20, domain=ORDER_STATUSES),
        *_TIMESTAMP_FIELDS,
    ),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        Field("order_item_id", BIGINT),
        Field("order_id", BIGINT, parent=ORDERS),
        Field("product_id", BIGINT, parent=PRODUCTS),
        Field("quantity", IntegerType()),
        Field("unit_price", MONEY),
        *_TIMESTAMP_FIELDS,
    ),
)

PAYMENTS = TableSpec(
    "payments",
    (
        Field("payment_id", BIGINT),
        Field("order_id", BIGINT, parent=ORDERS),
        Field("amount", MONEY),
        Field("currency", TEXT, max_length=5, default="AED"),
        Field("payment_status", TEXT, max_length=20, domain=PAYMENT_STATUSES),
        Field("payment_date", TIME, required=False),
        *_TIMESTAMP_FIELDS,
    ),
)

# Source change log for payments. A null commit time means the write was rolled back.
PAYMENT_CHANGES = TableSpec(
    "payment_changes",
    (
        Field("change_id", BIGINT),
        *PAYMENTS.fields,
        Field("committed_at", TIME, required=False),
    ),
)

SOURCE_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)
# These are loaded incrementally, so Bronze holds one row per version. The other two are loaded as snapshots.
VERSIONED_TABLES = (CUSTOMERS, ORDERS, PAYMENTS)

SOURCE_CONFIG = TableSpec(
    "source_config",
    (
        Field("object_name", TEXT),
        Field("source_table", TEXT),
        Field("target_path", TEXT),
        Field("load_type", TEXT),
        Field("watermark_column", TEXT, required=False),
        Field("enabled", BooleanType(), default=True),
    ),
)

WATERMARKS = TableSpec(
    "watermark_control",
    (
        Field("object_name", TEXT),
        Field("last_watermark", TIME),
        Field("last_run_status", TEXT, required=False),
        Field("last_run_id", TEXT, required=False),
    ),
)

LOAD_AUDIT = TableSpec(
    "load_audit",
    (
        Field("audit_id", BIGINT),
        Field("run_id", TEXT),
        Field("object_name", TEXT),
        Field("load_type", TEXT),
        Field("start_time", TIME),
        Field("end_time", TIME, required=False),
        Field("rows_read", BIGINT, required=False),
        Field("rows_written", BIGINT, required=False),
        Field("status", TEXT),
        Field("error_message", TEXT, required=False),
        Field("watermark_from", TIME, required=False),
        Field("watermark_to", TIME, required=False),
    ),
)

CONTROL_TABLES = (SOURCE_CONFIG, WATERMARKS, LOAD_AUDIT)

PRINCIPALS = TableSpec(
    "db_principals",
    (
        Field("principal_id", BIGINT),
        Field("principal_name", TEXT),
        Field("type_desc", TEXT, required=False),
    ),
)

ROLE_MEMBERS = TableSpec(
    "db_role_members",
    (Field("member_principal_id", BIGINT), Field("role_principal_id", BIGINT)),
)
