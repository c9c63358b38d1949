"""Reproducible random sampling of customers and product offers for marketing campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import job
from orderlake.operators.sampling import random_lookup, sample_rows
from orderlake.settings import DEFAULT_SEED
from orderlake.silver import rules
from orderlake.silver.tables import Silver


@job
def sample_customers(
    spark: SparkSession, data_dir: str, *, n: int = 25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `n` distinct customers uniformly, regardless of how many versions each has."""
    customers = Silver.over(spark, data_dir).customers("country", "segment")
    return sample_rows(customers, n, "customer_id", seed, "draw_no").select(
        "draw_no", *customers.columns
    )


@job
def random_product_offers(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Offer every customer one randomly selected product at its current price."""
    silver = Silver.over(spark, data_dir)
    return random_lookup(
        silver.ids(rules.CUSTOMERS),
        "customer_id",
        silver.products("unit_price"),
        "product_id",
        seed,
    )
