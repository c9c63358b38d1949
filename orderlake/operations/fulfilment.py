"""Order fulfilment jobs for picking and labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from orderlake.jobs import job
from orderlake.operators.reshape import repeat_rows
from orderlake.silver.tables import Silver


@job
def expand_item_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order item into one numbered, labelled row per unit ordered.

    A label such as 17-42-3 identifies the order, item and unit. Returns and zero-quantity items produce no rows.
    """
    units = repeat_rows(
        Silver.over(spark, data_dir).order_items(), "quantity", "unit_no"
    )
    return units.withColumn(
        "unit_label", concat_ws("-", "order_id", "order_item_id", "unit_no")
    )
