"""Row- and column-level security for customer data, implemented as one catalog view per reader.

A view only restricts queries that go through it. Direct access to the underlying tables and their
files must be restricted by platform grants.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, when

from orderlake.functions.measures import money_sum
from orderlake.functions.quoting import string_literal
from orderlake.jobs import job
from orderlake.operators.reshape import union_with_label
from orderlake.operators.skew import find_hot_keys, group_keys_by_salt_count
from orderlake.reports.segments import active_order_totals, segment_totals
from orderlake.session import materialize, run_concurrently
from orderlake.silver.tables import Silver
from orderlake.sources.lake import Lake
from orderlake.warehouse.dimensions import (
    CUSTOMER_ATTRIBUTES,
    customer_table,
    store_customers,
)
from orderlake.warehouse.facts import FACT_COLUMNS, fact_table, store_sales_facts
from orderlake.warehouse.star import Star

# Replaces everything after the first character of a masked email address.
EMAIL_MASK = "XXX@XXXX.com"
PREDICATE_PARAMETERS = "(country STRING, is_owner BOOLEAN)"


class EmailAccess(StrEnum):
    CLEAR = "CLEAR"
    MASKED = "MASKED"
    DENIED = "DENIED"


@dataclass(frozen=True)
class Reader:
    """A principal that queries the warehouse, with its direct and inherited roles."""

    name: str
    roles: frozenset[str] = frozenset()
    principal_id: int | None = None


@dataclass(frozen=True)
class AccessPolicy:
    """Owners have full access. Other readers see one country's customers, with emails masked or omitted."""

    country: str = "AE"
    owner_role: str = "db_owner"
    no_email_role: str = "reporting_role"

    @property
    def country_rule(self) -> str:
        """The SQL predicate that selects the customers visible to non-owners."""
        return f"upper(rtrim(country)) = {string_literal(self.country.upper())}"

    @property
    def predicate(self) -> str:
        """The SQL predicate over `PREDICATE_PARAMETERS` that checks whether a reader may access a country."""
        return f"is_owner OR {self.country_rule}"

    def is_owner(self, reader: Reader) -> bool:
        return self.owner_role in reader.roles

    def row_filter(self, reader: Reader) -> str:
        """Return the SQL predicate that selects the customers visible to a reader."""
        return "true" if self.is_owner(reader) else self.country_rule

    def email_access(self, reader: Reader) -> EmailAccess:
        if self.is_owner(reader):
            return EmailAccess.CLEAR
        return (
            EmailAccess.DENIED
            if self.no_email_role in reader.roles
            else EmailAccess.MASKED
        )

    def customer_columns(self, reader: Reader) -> list[str]:
        """Return the SQL select list for a reader's customer view."""
        columns = {name: name for name in ("customer_id", *CUSTOMER_ATTRIBUTES)}
        access = self.email_access(reader)
        if access is EmailAccess.DENIED:
            del columns["email"]
        elif access is EmailAccess.MASKED:
            columns["email"] = (
                f"concat(left(email, 1), {string_literal(EMAIL_MASK)}) AS email"
            )
        return list(columns.values())


DEFAULT_POLICY = AccessPolicy()
OWNER = Reader("owner", frozenset({DEFAULT_POLICY.owner_role}))
ANALYST = Reader("analyst")
REPORTING = Reader("reporting", frozenset({DEFAULT_POLICY.no_email_role}))


def publish_customer_view(
    lake: Lake, reader: Reader, policy: AccessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Publish the stored customer dimension as `dim_customer_for_<reader>`. The view reflects later reloads."""
    table_name = customer_table(lake).name
    select_list = ", ".join(policy.customer_columns(reader))
    query = f"SELECT {select_list} FROM {lake.database.qualified(table_name)} WHERE {policy.row_filter(reader)}"
    return lake.database.register_view(f"{table_name}_for_{reader.name}", query)


def publish_country_predicate(
    lake: Lake, policy: AccessPolicy = DEFAULT_POLICY
) -> None:
    """Publish the row filter as a SQL table function that can secure any table with a country column.

    `country_predicate(country, is_owner)` returns one row if the reader may access that country, otherwise none.
    Spark resolves table functions only in the current database, so queries must `USE` the lake's database.
    """
    definition = f"{PREDICATE_PARAMETERS} RETURNS TABLE (visible BOOLEAN) RETURN SELECT true WHERE {policy.predicate}"
    lake.database.register_function("country_predicate", definition)


def publish_fact_view(
    lake: Lake, reader: Reader, policy: AccessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Publish the stored fact table as `fact_sales_for_<reader>`, filtered to the customers visible to the reader."""
    table_name = fact_table(lake).name
    query = (
        f"SELECT {', '.join(FACT_COLUMNS)} FROM {lake.database.qualified(table_name)}"
    )
    if not policy.is_owner(reader):
        query += _visible_customers_join_sql(lake, policy)
    return lake.database.register_view(f"{table_name}_for_{reader.name}", query)


def _visible_customers_join_sql(lake: Lake, policy: AccessPolicy) -> str:
    """Build a semi-join to the visible customers, salting the current hot keys.

    The set of hot keys only affects performance. If there are none, join on `customer_id` alone so that
    the fact table's bucketing avoids a shuffle.
    """
    from_clause = f"FROM {lake.database.qualified(customer_table(lake).name)} WHERE {policy.country_rule}"
    hot_keys = find_hot_keys(
        fact_table(lake).read().dropna(subset="customer_id"), "customer_id"
    )
    if not hot_keys:
        return f" WHERE customer_id IN (SELECT customer_id {from_clause})"
    salt_count_sql = "1"
    for salt_count, customer_ids in group_keys_by_salt_count(
        lake.spark, hot_keys
    ).items():
        salt_count_sql = f"if(customer_id IN ({', '.join(map(str, customer_ids))}), {salt_count}, {salt_count_sql})"
    return f"""
        LEFT SEMI JOIN (
            SELECT customer_id AS visible_id, explode(sequence(0, {salt_count_sql} - 1)) AS salt {from_clause}
        ) ON customer_id = visible_id AND pmod(hash(order_id), {salt_count_sql}) = salt
    """


def _ensure_customer_dimension(silver: Silver, lake: Lake) -> None:
    """Register the customer dimension, or build it if missing. Publishing a view never modifies an existing table."""
    if customer_table(lake).exists():
        customer_table(lake).register()
    else:
        store_customers(silver, lake)


def _ensure_fact_table(silver: Silver, lake: Lake) -> None:
    if fact_table(lake).exists():
        fact_table(lake).register()
    else:
        store_sales_facts(silver, lake)


@job
def secure_customer_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    readers: Sequence[Reader] = (OWNER, ANALYST),
) -> DataFrame:
    """Publish the customer dimension under its access policy, and return the rows visible to each reader."""
    lake = lake or Lake.scratch(spark)
    _ensure_customer_dimension(Silver.over(spark, data_dir), lake)
    return union_with_label(
        {reader.name: publish_customer_view(lake, reader) for reader in readers},
        "reader",
    )


@job
def reporting_customer_view(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Publish the customer dimension for the reporting role, without the email column."""
    lake = lake or Lake.scratch(spark)
    _ensure_customer_dimension(Silver.over(spark, data_dir), lake)
    return publish_customer_view(lake, REPORTING)


@job
def secured_fact_sales(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Extend the country rule to the sales fact for owner and analyst, and return the analyst's view."""
    lake, silver = lake or Lake.scratch(spark), Silver.over(spark, data_dir)
    run_concurrently(
        spark,
        [
            lambda: _ensure_fact_table(silver, lake),
            lambda: _ensure_customer_dimension(silver, lake),
        ],
    )
    publish_fact_view(lake, OWNER)
    return publish_fact_view(lake, ANALYST)


@job
def analyst_revenue_report(
    spark: SparkSession,
    data_dir: str,
    *,
    readers: Sequence[Reader] = (OWNER, ANALYST),
    policy: AccessPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the segment report as each reader, alongside the fact table total, which the row filter does not affect."""
    star = Star.over(spark, data_dir)
    totals = materialize(
        active_order_totals(star.sales("amount"), "customer_id"), "customer_totals"
    )
    allowed_readers = array(
        *(when(expr(policy.row_filter(reader)), reader.name) for reader in readers)
    )
    customers = (
        star.customers("country", "segment")
        .withColumn("reader", explode(allowed_readers))
        .dropna(subset="reader")
    )
    total_revenue = totals.agg(money_sum("revenue"))
    return segment_totals(totals, customers, "reader").withColumn(
        "fact_revenue", total_revenue.scalar()
    )
