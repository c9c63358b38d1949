"""The sales fact at order grain, and the item fact that links sales to products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from orderlake import settings
from orderlake.functions.dates import date_key
from orderlake.functions.measures import line_amount
from orderlake.jobs import job
from orderlake.operators.keys import find_duplicate_keys, require_unique
from orderlake.operators.skew import find_hot_keys, salted_join
from orderlake.silver import rules
from orderlake.silver.rules import SilverRule
from orderlake.silver.tables import Silver
from orderlake.sources.commits import CommitMetadata
from orderlake.sources.lake import Lake
from orderlake.sources.partitioned import Layout, PartitionedTable

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "date_key",
    "amount",
    "currency",
    "order_status",
    "payment_status",
)
PAYMENT_COLUMNS = ("amount", "currency", "payment_status")
# Columns that a merge may update. Customer, date and currency keep their originally inserted values.
MUTABLE_FACT_COLUMNS = ("amount", "order_status", "payment_status")

_ROWS_PER_BUCKET = 5_000_000
_BUCKET_RANGE = (2, 4096)


def order_facts(orders: DataFrame) -> DataFrame:
    """Map Silver orders to fact columns by adding `date_key` and renaming `status` to `order_status`."""
    return orders.withColumn("date_key", date_key("order_date")).withColumnRenamed(
        "status", "order_status"
    )


def sales(silver: Silver, *payment_columns: str) -> DataFrame:
    """Left join orders to the given payment columns, which are null for orders without a payment.

    Both Silver inputs are grouped by the join key, so the join reuses their shuffles.
    """
    orders = order_facts(silver.orders("customer_id", "order_date", "status"))
    return (
        orders.join(silver.payments(*payment_columns), "order_id", "left")
        if payment_columns
        else orders
    )


def sales_facts(silver: Silver) -> DataFrame:
    """The rows of the sales fact."""
    return sales(silver, *PAYMENT_COLUMNS).select(*FACT_COLUMNS)


def item_facts(silver: Silver) -> DataFrame:
    """Join order items to their order's customer, date and status, dropping items with no matching order."""
    hot_orders = find_hot_keys(silver.source(rules.ORDER_ITEMS), "order_id")
    items = (silver if hot_orders else silver.placed_by("order_id")).order_items()
    return salted_join(items, sales(silver), "order_id", "inner", hot_orders).select(
        *rules.ORDER_ITEMS.columns,
        "customer_id",
        "date_key",
        "order_status",
        line_amount().alias("line_amount"),
    )


def _monthly_layout(bucket_column: str, key: str) -> Layout:
    return Layout("order_month", "int(date_key div 100)", bucket_column, key)


def fact_table(lake: Lake) -> PartitionedTable:
    """Return the sales fact table. Merges never update an order's date, so rows never change partition."""
    return lake.partitioned_table(
        "star", "fact_sales", _monthly_layout("customer_id", "order_id")
    )


def require_one_row_per_order(facts: DataFrame) -> None:
    require_unique(facts, "order_id", "the sales fact")


def find_duplicate_orders(facts: DataFrame) -> DataFrame:
    """Return each duplicated `order_id` in a fact table. `distinct_rows` is 1 for exact duplicates."""
    return find_duplicate_keys(facts.select(*FACT_COLUMNS), ["order_id"])


def _choose_bucket_count(silver: Silver, rule: SilverRule) -> int:
    """Return the configured count, or a power of two scaled to rows per month, as each month has its own files."""
    source = silver.source(rule)
    if configured := settings.fact_buckets(source.sparkSession):
        return configured
    (min_buckets, max_buckets), num_rows = _BUCKET_RANGE, source.count()
    if num_rows <= min_buckets * _ROWS_PER_BUCKET:
        return min_buckets
    num_months = (
        silver.source(rules.ORDERS)
        .select(trunc("order_date", "month"))
        .distinct()
        .count()
    )
    return min(
        max(
            1 << (num_rows // max(num_months, 1) // _ROWS_PER_BUCKET).bit_length(),
            min_buckets,
        ),
        max_buckets,
    )


def store_sales_facts(
    silver: Silver, lake: Lake, metadata: CommitMetadata | None = None
) -> DataFrame:
    """Rebuild the sales fact table and return its rows."""
    table = fact_table(lake)
    table.replace(
        sales_facts(silver), _choose_bucket_count(silver, rules.ORDERS), metadata
    )
    return table.read()


@job
def fact_sales(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Store the sales fact: one row per order, with its day and its latest payment.

    Orders of any status and of unknown customers stay, so that each report can make its own choice.
    """
    return store_sales_facts(Silver.over(spark, data_dir), lake or Lake.scratch(spark))


@job
def fact_order_items(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write a fact table at item grain, so that sales can be broken down by product."""
    lake = lake or Lake.scratch(spark)
    silver = Silver.over(spark, data_dir)
    table = lake.partitioned_table(
        "star", "fact_order_items", _monthly_layout("product_id", "order_item_id")
    )
    table.replace(item_facts(silver), _choose_bucket_count(silver, rules.ORDER_ITEMS))
    return table.read()
