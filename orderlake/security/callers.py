"""Query the persisted star schema as a named principal, with the permissions granted by its roles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lit, min_by

from orderlake.errors import AccessDeniedError
from orderlake.functions.measures import coalesce_zero
from orderlake.jobs import job
from orderlake.operators.reshape import union_all
from orderlake.reports.segments import active_order_totals
from orderlake.security.policy import (
    DEFAULT_POLICY,
    PREDICATE_PARAMETERS,
    AccessPolicy,
    EmailAccess,
    Reader,
)
from orderlake.security.roles import (
    direct_memberships,
    read_entitlements,
    resolve_reader,
    user_rights,
)
from orderlake.session import clone_session
from orderlake.silver.tables import Silver
from orderlake.sources.lake import Lake
from orderlake.warehouse.dimensions import customer_table
from orderlake.warehouse.star import STAR_TABLES, build_star, has_star

_CUSTOMER_SALES_SCHEMA = """
    principal_id long, principal_name string, email_access string,
    customer_id long, country string, segment string, email string, orders long, revenue decimal(20, 2)
"""


@dataclass(frozen=True)
class Caller:
    """A dedicated Spark session for one reader that exposes the star schema tables under their usual names.

    `dim_customer` is a view filtered by `country_predicate`, with the email masked or omitted according to
    the policy. The fact table is not filtered, and no stored data is modified.
    """

    session: SparkSession
    email_access: EmailAccess

    @classmethod
    def connect(
        cls, lake: Lake, reader: Reader, policy: AccessPolicy = DEFAULT_POLICY
    ) -> Caller:
        session = clone_session(lake.spark)
        session.conf.set("spark.sql.runSQLOnFiles", False)
        # As a scalar function the predicate is inlined into the scan. A table function would require a join.
        definition = f"{PREDICATE_PARAMETERS} RETURNS BOOLEAN RETURN {policy.predicate}"
        session.sql(f"CREATE TEMPORARY FUNCTION country_predicate {definition}")
        customer_view_sql = f"""
            SELECT {", ".join(policy.customer_columns(reader))}
            FROM {{customers}} WHERE country_predicate(country, {policy.is_owner(reader)})
        """
        for table_factory in STAR_TABLES:
            table = table_factory(Lake(session, lake.root))
            df = (
                session.sql(customer_view_sql, customers=table.read())
                if table_factory is customer_table
                else table.read()
            )
            df.createTempView(table.name)
        return cls(session, policy.email_access(reader))

    def sql(self, query: str) -> DataFrame:
        """Run a query against the reader's views. Commands and direct file or catalog table access are rejected.

        This prevents accidental policy bypass. It is not a sandbox for code with access to the cluster.
        """
        self.session._jsparkSession.sessionState().sqlParser().parseQuery(query)
        df = self.session.sql(query)
        if (
            "SubqueryAlias spark_catalog."
            in df._jdf.queryExecution().analyzed().treeString()
        ):
            raise AccessDeniedError(
                "a caller may only read the star's tables, by their unqualified names"
            )
        return df

    def customer_sales(self) -> DataFrame:
        """Return the customers visible to the reader, with `orders` and `revenue` totals for their active orders."""
        totals = active_order_totals(
            self.sql("SELECT * FROM fact_sales"), "customer_id"
        )
        email = (
            lit(None).cast("string")
            if self.email_access is EmailAccess.DENIED
            else col("email")
        )
        return (
            self.sql("SELECT * FROM dim_customer")
            .join(totals, "customer_id", "left")
            .select(
                "customer_id",
                "country",
                "segment",
                email.alias("email"),
                coalesce_zero("orders").alias("orders"),
                "revenue",
            )
        )


def _select_representative_users(
    memberships: DataFrame, rights: DataFrame, policy: AccessPolicy
) -> list[str]:
    """Return the names of the lowest-ID direct owner, nested owner, masked user and denied user, where present."""
    direct_owners = memberships.where(col("role_name") == policy.owner_role).select(
        "member_principal_id", lit(True)
    )
    is_owner, is_denied = (
        array_contains("roles", role)
        for role in (policy.owner_role, policy.no_email_role)
    )
    users = rights.join(
        direct_owners.toDF("principal_id", "direct"), "principal_id", "left"
    )
    by_access_type = users.groupBy("direct", is_owner, ~is_owner & is_denied)
    return [
        row.name
        for row in by_access_type.agg(
            min_by("principal_name", "principal_id").alias("name")
        ).collect()
    ]


@job
def warehouse_as_principal(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    principal: str | None = None,
    policy: AccessPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the customers visible to a named principal in the persisted star schema, with their sales.

    If no principal is given, run as one user of each access type to exercise the policy.
    The star schema is built first if it does not exist in the lake.
    """
    entitlements = read_entitlements(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    rights = user_rights(*entitlements, policy)
    if principal is None:
        principal_names = _select_representative_users(
            direct_memberships(*entitlements), rights, policy
        )
    else:
        principal_names = [principal]
    readers = {name: resolve_reader(name, rights) for name in principal_names}
    if not has_star(lake):
        build_star(Silver.over(spark, data_dir), lake)

    results = [spark.createDataFrame([], _CUSTOMER_SALES_SCHEMA).limit(0)]
    for name, reader in readers.items():
        session = Caller.connect(lake, reader, policy)
        principal_attrs = {
            "principal_id": reader.principal_id,
            "principal_name": name,
            "email_access": session.email_access.value,
        }
        results.append(
            session.customer_sales().withColumns(
                {column: lit(value) for column, value in principal_attrs.items()}
            )
        )
    return union_all(results)
