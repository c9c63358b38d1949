"""Identity resolution for customers who registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from orderlake.jobs import job
from orderlake.operators.graph import connected_components
from orderlake.operators.skew import find_hot_keys, salted_join
from orderlake.schemas import CUSTOMERS
from orderlake.silver import rules
from orderlake.sources.bronze import Bronze


def email_links(versions: DataFrame) -> DataFrame:
    """Build edges from each customer with a shared email address to the smallest id that ever used it.

    This connects all customers sharing an address with a linear number of edges; all pairs would be quadratic.
    """
    email = col("email")
    emails = rules.CUSTOMERS.clean(versions.select("email", "customer_id")).where(
        email.contains("@") & ~email.endswith(".invalid")
    )
    shared_emails = (
        emails.groupBy("email")
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .where(col("first_id") != col("last_id"))
    )
    return salted_join(
        emails, shared_emails, "email", "inner", find_hot_keys(emails, "email")
    ).select("customer_id", "first_id")


@job
def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are linked by a shared email address, directly or transitively.

    Historical versions are included; malformed and placeholder addresses are ignored. The group id is the
    smallest customer id in the group, and an unlinked customer forms a singleton group.
    """
    versions = Bronze.in_folder(spark, data_dir).read(CUSTOMERS)
    components = connected_components(email_links(versions), "customer_id", "first_id")
    customers = versions.select("customer_id").distinct()
    return customers.join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("component", "customer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
