"""Sales per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from orderlake.functions.measures import is_active, line_amount
from orderlake.jobs import job
from orderlake.operators.ordered import rank_descending
from orderlake.schemas import ITEM_SUM
from orderlake.session import materialize
from orderlake.silver.tables import Silver
from orderlake.warehouse.facts import item_facts


def product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate active item facts per product, including unknown products, and rank by revenue within each category."""
    totals = (
        items.where(is_active())
        .groupBy("product_id")
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum("line_amount").cast(ITEM_SUM).alias("revenue"),
        )
    )
    enriched_totals = totals.join(products, "product_id", "left").select(
        "product_id", "product_name", "category", "orders", "units", "revenue"
    )
    return rank_descending(
        materialize(enriched_totals, "product_sales"),
        "category",
        "revenue",
        "category_rank",
    )


@job
def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, units and revenue per product, ranked within its category."""
    silver = Silver.over(spark, data_dir)
    return product_sales(
        item_facts(silver), silver.products("product_name", "category")
    )


@job
def product_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products ordered at a price other than their current list price, with the total variance."""
    silver = Silver.over(spark, data_dir)
    totals_by_price = (
        silver.order_items()
        .groupBy("product_id", "unit_price")
        .agg(count("*").alias("items"), F.sum("quantity").alias("quantity"))
    )
    list_prices = silver.products("unit_price").withColumnRenamed(
        "unit_price", "list_price"
    )
    price_diff = col("unit_price") - col("list_price")
    product_totals = (
        totals_by_price.join(list_prices, "product_id")
        .groupBy("product_id", "list_price")
        .agg(
            F.sum("items").alias("items"),
            F.sum(when(price_diff != 0, col("items"))).alias("items_off_list"),
            F.sum(line_amount()).cast(ITEM_SUM).alias("charged"),
            F.sum(col("quantity") * price_diff).cast(ITEM_SUM).alias("variance"),
        )
    )
    return product_totals.where(col("items_off_list") > 0)
