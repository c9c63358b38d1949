"""Tests for row- and column-level security in the published views."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from orderlake.cli import main
from orderlake.errors import AccessDeniedError
from orderlake.schemas import CUSTOMERS, ORDERS, PAYMENTS, PRINCIPALS, ROLE_MEMBERS
from orderlake.security.callers import warehouse_as_principal
from orderlake.security.policy import (
    ANALYST,
    DEFAULT_POLICY,
    AccessPolicy,
    EmailAccess,
    analyst_revenue_report,
    publish_country_predicate,
    publish_customer_view,
    reporting_customer_view,
    secure_customer_dimension,
    secured_fact_sales,
)
from orderlake.security.roles import resolve_reader, role_memberships, user_rights
from orderlake.sources.lake import read_table
from orderlake.warehouse.dimensions import customer_table, store_customers
from tests.comparison import physical_plan
from tests.shop import NOW, customer, money, order, payment, collect_sorted


@pytest.fixture
def two_countries(shop):
    # These email addresses are synthetic test data.
    emails = ["Ann@example.com", "", None, "😀@example.com"]
    shop.add(
        CUSTOMERS,
        *(
            customer(n, country="ae ", email=email)
            for n, email in enumerate(emails, start=1)
        ),
    )
    shop.add(
        CUSTOMERS,
        customer(5, country="US"),
        customer(6, country=None),
        customer(7, country=" AE"),
    )
    shop.add(
        ORDERS,
        order(1, customer_id=1),
        order(2, customer_id=5),
        order(3, customer_id=99),
    )
    shop.add(PAYMENTS, payment(1, 1, 10), payment(2, 2, 20))
    return shop


def test_analyst_view_filters_rows_masks_emails_and_reflects_reloads(
    spark, two_countries, lake
):
    secure_customer_dimension(spark, two_countries.dir, lake=lake)
    view = lake.database.qualified("dim_customer_for_analyst")
    masked_rows = [
        (1, "aXXX@XXXX.com"),
        (2, "XXX@XXXX.com"),
        (3, None),
        (4, "😀XXX@XXXX.com"),
    ]
    assert collect_sorted(spark.table(view), "customer_id", "email") == masked_rows
    assert spark.table(view).where("email = 'ann@example.com'").isEmpty()
    two_countries.add(CUSTOMERS, customer(1, country="US", at=NOW))
    store_customers(two_countries.silver(), lake)
    assert collect_sorted(spark.table(view), "customer_id", "email") == masked_rows[1:]


def test_publishing_views_does_not_rewrite_existing_dimension(
    spark, two_countries, lake
):
    store_customers(two_countries.silver(), lake)
    version = customer_table(lake).current()
    secure_customer_dimension(spark, two_countries.dir, lake=lake)
    assert customer_table(lake).current() == version


def test_reporting_role_cannot_query_email(spark, two_countries, lake):
    reporting_customer_view(spark, two_countries.dir, lake=lake)
    view = lake.database.qualified("dim_customer_for_reporting")
    for query in (
        f"SELECT email FROM {view}",
        f"SELECT customer_id FROM {view} WHERE email LIKE 'a%'",
    ):
        with pytest.raises(AnalysisException):
            spark.sql(query)


def test_secured_fact_filters_by_country_for_non_owners(spark, two_countries, lake):
    assert collect_sorted(
        secured_fact_sales(spark, two_countries.dir, lake=lake), "order_id"
    ) == [(1,)]
    assert spark.table(lake.database.qualified("fact_sales_for_owner")).count() == 3


def test_customer_row_filter_alone_does_not_restrict_fact_totals(spark, two_countries):
    assert collect_sorted(analyst_revenue_report(spark, two_countries.dir)) == [
        ("analyst", "Leisure", 1, money(10), money(30)),
        ("owner", "Leisure", 2, money(30), money(30)),
    ]


@pytest.mark.usefixtures("tidy_catalog")
@pytest.mark.parametrize(("is_owner", "visible"), [(False, 4), (True, 7)])
def test_country_predicate_applies_row_filter_in_sql(
    spark, two_countries, lake, is_owner, visible
):
    for _ in range(2):
        publish_country_predicate(lake)
    spark.catalog.setCurrentDatabase(lake.database.name)
    query = f"SELECT customer_id FROM {{customers}}, LATERAL country_predicate(country, {is_owner})"
    assert (
        spark.sql(query, customers=two_countries.silver().customers()).count()
        == visible
    )


def test_customer_view_prevents_sql_injection_via_country(two_countries, lake):
    store_customers(two_countries.silver(), lake)
    # This SQL injection payload is synthetic test data.
    assert publish_customer_view(
        lake, ANALYST, AccessPolicy(country="x' OR '1' = '1")
    ).isEmpty()


def test_reader_inherits_permissions_from_nested_roles(spark, shop):
    roles = [(1, "db_owner"), (2, "admins"), (3, "reporting_role")]
    shop.add(
        PRINCIPALS,
        *((*role, "DATABASE_ROLE") for role in roles),
        (10, "kim", None),
        (11, "lee", "SQL_USER"),
    )
    shop.add(ROLE_MEMBERS, (2, 1), (10, 2), (10, 3), (11, 3), (11, 99), (99, 1))
    tables = [read_table(spark, shop.dir, spec) for spec in (ROLE_MEMBERS, PRINCIPALS)]
    access = [
        DEFAULT_POLICY.email_access(resolve_reader(name, user_rights(*tables)))
        for name in ("kim", "lee")
    ]
    assert access == [EmailAccess.CLEAR, EmailAccess.DENIED]
    direct_memberships = collect_sorted(
        role_memberships(spark, shop.dir, user_name="kim")
    )
    assert direct_memberships == [
        ("kim", None, "admins"),
        ("kim", None, "reporting_role"),
    ]


def test_shared_table_names_enforce_per_principal_permissions(
    spark, shop, lake, tmp_path
):
    roles = [(1, "db_owner"), (2, "admins"), (3, "reporting_role")]
    shop.add(PRINCIPALS, *((*role, "DATABASE_ROLE") for role in roles))
    shop.add(PRINCIPALS, (10, "kim", None), (11, "lee", None), (12, "max", None))
    shop.add(ROLE_MEMBERS, (2, 1), (10, 2), (11, 3))
    shop.add(CUSTOMERS, customer(1), customer(2, country="US"))
    shop.add(ORDERS, order(1), order(2, customer_id=2))
    assert collect_sorted(
        warehouse_as_principal(spark, shop.dir, lake=lake),
        "principal_name",
        "customer_id",
        "email",
    ) == [
        ("kim", 1, "a@example.com"),
        ("kim", 2, "a@example.com"),
        ("lee", 1, None),
        ("max", 1, "aXXX@XXXX.com"),
    ]
    with pytest.raises(AccessDeniedError):
        warehouse_as_principal(spark, shop.dir, lake=lake, principal="admins")

    cli_args = ["sql", "--lake", lake.root, "--roles", shop.dir, "--as", "lee"]
    count_query = "SELECT count(*) AS orders, (SELECT count(*) FROM dim_customer) AS customers FROM fact_sales"
    assert main([*cli_args, count_query, "--output", str(tmp_path / "counts")]) == 0
    assert collect_sorted(spark.read.parquet(str(tmp_path / "counts"))) == [(2, 1)]
    assert main([*cli_args, "SELECT email FROM dim_customer"]) == 1
    assert (
        main(
            [
                *cli_args,
                f"SELECT (SELECT max(email) FROM {lake.database.name}.dim_customer)",
            ]
        )
        == 1
    )
    assert main([*cli_args, f"DROP TABLE {lake.database.name}.dim_customer"]) == 1


def test_secured_fact_uses_bucketed_join_without_customer_skew(
    spark, two_countries, lake, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = physical_plan(secured_fact_sales(spark, two_countries.dir, lake=lake))
    assert "Bucketed: true" in plan and "salt" not in plan
