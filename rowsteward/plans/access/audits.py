"""Privilege and role audits over exported grants. They report access and do not enforce it."""

import operator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.logic import first_matching_label, is_true
from rowsteward.operators.joins import lookup_join, union_all
from rowsteward.operators.pairs import cross_join_small, salted_join
from rowsteward.operators.rollups import ChildAggregation, roll_up
from rowsteward.plans.access.history import (
    PrivilegeHistory,
    attribute_holders,
    get_active_grants,
    inherited_roles,
    get_known_roles,
)
from rowsteward.plans.access.tables import (
    ACCESS_LOG,
    ATTRIBUTES,
    DB_OBJECTS,
    PRIVILEGES,
)
from rowsteward.session import map_concurrently
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.scratch import materialize
from rowsteward.sources.tables import read_table

_ALL_PRIVILEGES_MASK = 2 ** len(PRIVILEGES) - 1


def _load_privilege_history(spark: SparkSession, input_dir: str) -> PrivilegeHistory:
    log = read_table(spark, input_dir, ACCESS_LOG)
    return PrivilegeHistory(log, read_table(spark, input_dir, DB_OBJECTS))


def access_net_grants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the active direct privileges, one row per grantee, object and privilege.

    The latest statement covering an object takes precedence, so an object-level revoke overrides
    part of a schema-wide grant and a schema-wide revoke overrides object-level grants.
    Memberships and ownership are ignored.
    """
    return _load_privilege_history(spark, input_dir).net_grants()


def access_wildcard_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return objects that a schema-wide grant does not cover because they were created after it.

    These are the likely causes of "permission denied" on new tables. An object is excluded if the
    grantee has had an object-level grant or revoke on it.
    """
    return _load_privilege_history(spark, input_dir).wildcard_gaps()


def access_role_closure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every role each member inherits, with the length of the shortest membership path."""
    return inherited_roles(read_table(spark, input_dir, ACCESS_LOG))


def access_role_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """List non-system roles and users with their attributes, member and owned-object counts."""
    log = read_table(spark, input_dir, ACCESS_LOG)
    objects = read_table(spark, input_dir, DB_OBJECTS)
    owners = objects.withColumnRenamed("owner_role", "role_name")
    members = get_active_grants(log, "membership").withColumnRenamed(
        "granted", "role_name"
    )
    flags = (
        F.bool_or(F.col("granted") == attribute).alias(flag)
        for flag, attribute in ATTRIBUTES.items()
    )
    attributes = (
        get_active_grants(log, "attribute")
        .groupBy(F.col("grantee").alias("role_name"))
        .agg(*flags)
    )
    roles_with_flags = (
        get_known_roles(log, objects)
        .join(attributes, "role_name", "left")
        .withColumns({flag: is_true(F.col(flag)) for flag in ATTRIBUTES})
    )
    return roll_up(
        roles_with_flags,
        "role_name",
        ChildAggregation(members, "direct_members"),
        ChildAggregation(owners, "owned_objects"),
    )


def access_effective_privileges(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each principal's effective privileges on each object, with the source of each.

    ``held_as`` is the first of ``superuser``, ``owner``, ``direct`` and ``inherited`` that
    applies. Members inherit the grants and ownerships of their roles, but not superuser status.
    """
    database = Database(spark, input_dir, output_dir)
    committed = database.apply("audit privileges", _audit_privileges)
    return committed.read("effective_privileges")


def _audit_privileges(draft: Draft) -> None:
    log = draft.read(ACCESS_LOG)
    objects = draft.read(DB_OBJECTS)
    tasks = [
        partial(_get_direct_privileges, log, objects),
        partial(inherited_roles, log),
        partial(attribute_holders, log, ATTRIBUTES["is_superuser"]),
    ]
    direct_privileges, roles, superusers = map_concurrently(
        draft.spark, operator.call, tasks
    )

    inherited_mask = (
        F.when(F.col("is_owner"), _ALL_PRIVILEGES_MASK)
        .otherwise(F.col("direct"))
        .alias("inherited")
    )
    inherited_privileges = salted_join(
        roles.select(F.col("member_name").alias("principal"), "role_name"),
        direct_privileges.select(
            F.col("principal").alias("role_name"), "object_id", inherited_mask
        ),
        ["role_name"],
    )
    combined_privileges = (
        union_all([direct_privileges, inherited_privileges])
        .groupBy("principal", "object_id")
        .agg(
            F.bool_or("is_owner").alias("is_owner"),
            F.bit_or("direct").alias("direct"),
            F.bit_or("inherited").alias("inherited"),
        )
    )
    non_superuser_access = lookup_join(
        combined_privileges, superusers, "principal", "left_anti"
    )
    superuser_access = cross_join_small(objects.select("object_id"), superusers)
    entitlements = union_all(
        [non_superuser_access, superuser_access.withColumn("is_superuser", F.lit(True))]
    )
    draft.write(effective_privileges=_explode_privileges(entitlements))


def _get_direct_privileges(log: DataFrame, objects: DataFrame) -> DataFrame:
    """Return direct grants and ownerships. Privileges stay in a bitmask until the final step."""
    privilege_bits = F.create_map(
        *(F.lit(x) for i, name in enumerate(PRIVILEGES) for x in (name, 1 << i))
    )
    grants = (
        PrivilegeHistory(log, objects)
        .net_grants()
        .groupBy(F.col("grantee").alias("principal"), "object_id")
        .agg(F.bit_or(privilege_bits[F.col("privilege")]).alias("direct"))
    )
    ownerships = objects.select(F.col("owner_role").alias("principal"), "object_id")
    return materialize(
        union_all([grants, ownerships.withColumn("is_owner", F.lit(True))])
    )


def _explode_privileges(entitlements: DataFrame) -> DataFrame:
    def has_bit(mask_column: str) -> Column:
        return F.bit_get(mask_column, F.col("bit")) == 1

    source_conditions = {
        "superuser": F.col("is_superuser"),
        "owner": F.col("is_owner"),
        "direct": has_bit("direct"),
        "inherited": has_bit("inherited"),
    }
    return (
        entitlements.select(
            "*", F.posexplode(F.lit(PRIVILEGES)).alias("bit", "privilege")
        )
        .select(
            "principal",
            "object_id",
            "privilege",
            first_matching_label(source_conditions).alias("held_as"),
        )
        .filter(F.col("held_as").isNotNull())
    )
