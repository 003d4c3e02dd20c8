"""Active grants derived from a grant and revoke log. The latest statement takes precedence."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.functions.logic import is_true
from rowsteward.operators.closure import transitive_closure
from rowsteward.operators.joins import lookup_join
from rowsteward.operators.ordering import last_per_key
from rowsteward.operators.pairs import inequality_join
from rowsteward.plans.access.tables import ALL_PRIVILEGES, PRIVILEGES, SYSTEM_ROLES
from rowsteward.sources.scratch import materialize

_GRANT_KEY = ["grantee", "object_id", "privilege"]


def statements(log: DataFrame, kind: str) -> DataFrame:
    """Return the grant and revoke statements of the given kind, with an ``is_grant`` flag."""
    action = F.col("action")
    filtered = log.filter((F.col("kind") == kind) & action.isin("grant", "revoke"))
    return filtered.withColumn("is_grant", action == "grant")


def get_active_grants(log: DataFrame, kind: str) -> DataFrame:
    """Return each ``grantee`` with the roles or attributes currently ``granted`` to it."""
    history = statements(log, kind).select("grantee", "granted", "seq", "is_grant")
    latest = last_per_key(history, ["grantee", "granted"], "seq")
    return latest.filter("is_grant").select("grantee", "granted")


def attribute_holders(log: DataFrame, attribute: str) -> DataFrame:
    """Return each ``principal`` that currently has the attribute. Attributes are not inherited."""
    holders = get_active_grants(log.filter(F.col("granted") == attribute), "attribute")
    return materialize(holders.select(F.col("grantee").alias("principal")))


def get_known_roles(log: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each non-system ``role_name`` that owns an object or appears in the log."""
    owners = objects.select(F.col("owner_role").alias("role_name"))
    granted_roles = statements(log, "membership").select("granted")
    all_roles = owners.union(log.select("grantee")).union(granted_roles)
    return all_roles.filter(~F.col("role_name").like(SYSTEM_ROLES)).distinct()


def inherited_roles(log: DataFrame) -> DataFrame:
    """Return the transitive memberships as ``member_name``, ``role_name`` and ``depth``."""
    memberships = get_active_grants(log, "membership").toDF("member_name", "role_name")
    return transitive_closure(memberships, "member_name", "role_name")


class PrivilegeHistory:
    """The latest grant or revoke of each privilege, at object level and at schema level.

    A statement covers only the objects created before it. The latest statement for a scope covers
    everything that earlier ones do, so the history is deduplicated before any wildcard is
    expanded. Wildcard revokes are never expanded.
    """

    def __init__(self, log: DataFrame, objects: DataFrame):
        granted = F.col("granted")
        privileges = F.when(granted == ALL_PRIVILEGES, F.lit(PRIVILEGES)).otherwise(
            F.array(granted)
        )
        scope_keys = ["grantee", "privilege", "schema_name", "object_name"]
        exploded = (
            statements(log, "privilege")
            .filter(
                granted.isin(ALL_PRIVILEGES, *PRIVILEGES) & F.isnotnull("schema_name")
            )
            .withColumn("privilege", F.explode(privileges))
            .select(*scope_keys, "seq", "is_grant")
        )
        latest = materialize(last_per_key(exploded, scope_keys, "seq"))
        self._objects = objects.select(
            "object_id", "schema_name", "object_name", "created_seq"
        )
        self._wide = latest.filter(F.isnull("object_name")).drop("object_name")
        is_after_creation = F.col("seq") > F.col("created_seq")
        self._named = latest.join(self._objects, ["schema_name", "object_name"]).filter(
            is_after_creation
        )

    def net_grants(self) -> DataFrame:
        """Return the active direct privileges, with the ``granted_seq`` of the effective grant."""
        wildcard_seq = F.col("seq").alias("wide_seq")
        scope_keys = ["grantee", "privilege", "schema_name"]
        object_statements = lookup_join(
            self._named, self._wide.select(*scope_keys, wildcard_seq), scope_keys
        )
        object_overrides = object_statements.filter(
            ~is_true(F.col("wide_seq") > F.col("seq"))
        )
        wildcard_grants = self._wildcard_objects(">").join(
            object_overrides, _GRANT_KEY, "left_anti"
        )
        columns = (
            *_GRANT_KEY,
            "schema_name",
            "object_name",
            F.col("seq").alias("granted_seq"),
        )
        return (
            object_overrides.filter("is_grant")
            .select(*columns)
            .union(wildcard_grants.select(*columns))
        )

    def wildcard_gaps(self) -> DataFrame:
        """Return objects newer than an active schema-wide grant, with no object-level statement."""
        gaps = self._wildcard_objects("<=").join(self._named, _GRANT_KEY, "left_anti")
        return gaps.select(*_GRANT_KEY, F.col("seq").alias("wildcard_seq"))

    def _wildcard_objects(self, op: Literal[">", "<="]) -> DataFrame:
        """Join active schema-wide grants to older (``>``) or newer (``<=``) objects."""
        grants = self._wide.filter("is_grant")
        comparison = ("seq", op, "created_seq")
        return inequality_join(grants, self._objects, ["schema_name"], comparison)
