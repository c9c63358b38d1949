"""Deduplication and cleaning rules that transform each Bronze table into Silver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.operators.versions import latest_per_key
from orderlake.schemas import TableSpec


@dataclass(frozen=True)
class SilverRule:
    """Deduplicate to the latest row per `key`, or to distinct rows if there is no key, then clean the result.

    Deduplication uses raw values and selects an entire row, so nulls are never filled from older versions.
    `cleaners` maps each column that needs cleaning to its SQL expression.
    """

    source: TableSpec
    key: str | None
    columns: tuple[str, ...]
    cleaners: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"silver_{self.source.name}"

    @property
    def schema(self) -> StructType:
        return StructType([self.source.schema[name] for name in self.columns])

    def clean_values(self, columns: Sequence[str]) -> dict[str, Column]:
        """Return the cleaning expression for each of `columns` that has one."""
        return {
            name: expr(sql_expr)
            for name, sql_expr in self.cleaners.items()
            if name in columns
        }

    def clean(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.clean_values(df.columns))

    def apply(self, bronze_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Deduplicate and clean Bronze rows. Selecting fewer columns returns the same rows with less I/O."""
        columns = columns or self.columns
        if self.key is None:
            deduped_df = bronze_df.selectExpr(*self.columns).distinct()
        else:
            deduped_df = latest_per_key(
                bronze_df.selectExpr(*self.source.columns), [self.key], columns=columns
            )
        return deduped_df.selectExpr(
            *(f"{self.cleaners.get(name, name)} AS {name}" for name in columns)
        )


CUSTOMERS = SilverRule(
    schemas.CUSTOMERS,
    key="customer_id",
    columns=("customer_id", "full_name", "email", "country", "segment", "updated_at"),
    cleaners={
        "full_name": "trim(full_name)",
        "email": "lower(trim(email))",
        "country": "upper(country)",
    },
)

PRODUCTS = SilverRule(
    schemas.PRODUCTS,
    key="product_id",
    columns=("product_id", "product_name", "category", "unit_price"),
    cleaners={"product_name": "trim(product_name)"},
)

ORDERS = SilverRule(
    schemas.ORDERS,
    key="order_id",
    columns=("order_id", "customer_id", "order_date", "status", "updated_at"),
    cleaners={"status": "upper(status)"},
)

# Order items are unversioned. Conflicting snapshot rows are all retained so the key check can report them.
ORDER_ITEMS = SilverRule(
    schemas.ORDER_ITEMS,
    key=None,
    columns=("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
)

# Deduplicate by order_id rather than payment_id, so a retry replaces the earlier attempt. This keeps
# the sales fact grain at one row per order.
PAYMENTS = SilverRule(
    schemas.PAYMENTS,
    key="order_id",
    columns=(
        "payment_id",
        "order_id",
        "amount",
        "currency",
        "payment_status",
        "payment_date",
        "updated_at",
    ),
    cleaners={"payment_status": "upper(payment_status)"},
)

ALL = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)
