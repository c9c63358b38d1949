"""Direct and nested role memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    struct,
    when,
)

from orderlake.errors import AccessDeniedError
from orderlake.jobs import job
from orderlake.operators.graph import nodes_reaching, shortest_paths
from orderlake.operators.skew import adaptive_skew_join
from orderlake.schemas import PRINCIPALS, ROLE_MEMBERS
from orderlake.security.policy import DEFAULT_POLICY, AccessPolicy, EmailAccess, Reader
from orderlake.session import collect_at_most, materialize
from orderlake.sources.lake import read_table
from orderlake.warehouse.star import Star

_MAX_ROLES = 100_000


def _with_role_names(df: DataFrame, principals: DataFrame) -> DataFrame:
    """Add `role_name` and drop rows with unknown roles. The join key may be heavily skewed towards one role."""
    role_names = principals.select("principal_id", "principal_name").toDF(
        "role_principal_id", "role_name"
    )
    return adaptive_skew_join(df, role_names, "role_principal_id", "inner")


def direct_memberships(members: DataFrame, principals: DataFrame) -> DataFrame:
    """Return direct memberships between known principals, with the member name, member type and role name."""
    users = principals.select(*PRINCIPALS.columns).toDF(
        "member_principal_id", "user_name", "type_desc"
    )
    return _with_role_names(members.join(users, "member_principal_id"), principals)


def held_roles(members: DataFrame, principals: DataFrame) -> DataFrame:
    """Return each principal's direct and inherited roles, with the shortest path length as `depth`."""
    paths = shortest_paths(
        direct_memberships(members, principals), *ROLE_MEMBERS.columns
    )
    memberships = _with_role_names(
        paths.toDF(*ROLE_MEMBERS.columns, "depth"), principals
    )
    return memberships.select(*ROLE_MEMBERS.columns, "role_name", "depth")


def user_rights(
    members: DataFrame, principals: DataFrame, policy: AccessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Materialize every user and group with its direct or inherited `roles`, limited to those the policy uses."""
    policy_roles = principals.where(
        col("principal_name").isin(policy.owner_role, policy.no_email_role)
    )
    policy_role_ids = [
        row.principal_id
        for row in collect_at_most(policy_roles, _MAX_ROLES, "roles of the policy")
    ]
    role_holders = nodes_reaching(
        direct_memberships(members, principals), *ROLE_MEMBERS.columns, policy_role_ids
    )
    memberships = _with_role_names(
        role_holders.toDF("principal_id", "role_principal_id"), policy_roles
    )
    principal_roles = memberships.groupBy("principal_id").agg(
        collect_set("role_name").alias("roles")
    )
    users = principals.where(~col("type_desc").eqNullSafe("DATABASE_ROLE")).join(
        principal_roles, "principal_id", "left"
    )
    return materialize(users.withColumn("roles", coalesce("roles", array())), "rights")


def resolve_reader(principal_name: str, rights: DataFrame) -> Reader:
    """Build a `Reader` for a user or group from the output of `user_rights`. Raise AccessDeniedError if not found."""
    user = rights.where(col("principal_name") == principal_name).first()
    if user is None:
        raise AccessDeniedError(f"there is no user or group {principal_name!r}")
    return Reader(
        f"principal_{user.principal_id}", frozenset(user.roles), user.principal_id
    )


def read_entitlements(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the role members and principals tables from `data_dir`."""
    return read_table(spark, data_dir, ROLE_MEMBERS), read_table(
        spark, data_dir, PRINCIPALS
    )


@job
def role_memberships(
    spark: SparkSession, data_dir: str, *, user_name: str | None = None
) -> DataFrame:
    """List direct role memberships to verify grants, optionally filtered to one member."""
    memberships = direct_memberships(*read_entitlements(spark, data_dir)).select(
        "user_name", "type_desc", "role_name"
    )
    return (
        memberships
        if user_name is None
        else memberships.where(col("user_name") == user_name)
    )


@job
def effective_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve nested memberships into each principal's direct and inherited roles."""
    return held_roles(*read_entitlements(spark, data_dir))


@job
def principal_access_review(
    spark: SparkSession, data_dir: str, *, policy: AccessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report effective access to the customer dimension for every user and group under the policy."""
    users = user_rights(*read_entitlements(spark, data_dir), policy)
    counts_expr = struct(
        count("*").alias("all"), count_if(expr(policy.country_rule)).alias("in_country")
    )
    customer_counts = (
        Star.over(spark, data_dir).customers("country").agg(counts_expr).scalar()
    )
    is_owner = array_contains("roles", policy.owner_role).alias("is_owner")
    email_access = (
        when(is_owner, EmailAccess.CLEAR.value)
        .when(array_contains("roles", policy.no_email_role), EmailAccess.DENIED.value)
        .otherwise(EmailAccess.MASKED.value)
        .alias("email_access")
    )
    visible_count = when(is_owner, col("customers.all")).otherwise(
        col("customers.in_country")
    )
    return users.withColumn("customers", customer_counts).select(
        "principal_id",
        "principal_name",
        is_owner,
        email_access,
        visible_count.alias("visible_customers"),
    )
