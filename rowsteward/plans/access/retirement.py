"""Retirement of dormant roles, which no login or system role can use."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.operators.changes import insert, update
from rowsteward.operators.closure import find_reachable_nodes
from rowsteward.operators.joins import (
    clear_output_partitioning,
    lookup_join,
    union_all,
    where_unreferenced,
    with_parent_flag,
)
from rowsteward.operators.rollups import ChildAggregation, roll_up
from rowsteward.plans import DEFAULT_AS_OF
from rowsteward.plans.access.history import (
    PrivilegeHistory,
    attribute_holders,
    get_active_grants,
    get_known_roles,
)
from rowsteward.plans.access.tables import (
    ACCESS_LOG,
    ALL_PRIVILEGES,
    ATTRIBUTES,
    DB_OBJECTS,
    SYSTEM_ROLES,
)
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.scratch import materialize


def access_retire_dormant_roles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    custodian: str = "custodian",
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Reassign objects owned by dormant roles to ``custodian`` and revoke those roles' grants.

    A role is active if it can log in, is a system role, or has such a member at any depth; all
    others are dormant. Active roles lose no access. The updated catalog and the appended revokes
    are committed together. Returns each affected role with its counts of reassigned objects and
    revokes. The job is idempotent: a run on its own output changes nothing and returns no rows.
    """
    database = Database(spark, input_dir, output_dir)
    committed = database.apply("retire dormant roles", _retire_roles, custodian, as_of)
    return committed.read("retired_roles")


def _retire_roles(draft: Draft, custodian: str, as_of: date) -> None:
    log = draft.table(ACCESS_LOG)
    objects = draft.table(DB_OBJECTS)
    dormant_roles = materialize(
        _find_dormant_roles(log.rows, objects.rows).filter(
            F.col("role_name") != custodian
        )
    )

    flagged = with_parent_flag(
        objects.rows, dormant_roles, {"owner_role": "role_name"}, "abandoned"
    )
    owner_change = update(
        objects.with_rows(flagged), {"owner_role": F.lit(custodian)}, flagged.abandoned
    )

    # A revoke covers only older objects, so its seq must also exceed every created_seq.
    creation_seqs = objects.rows.select(F.col("created_seq").alias("seq"))
    revokes = materialize(
        _build_revoke_statements(log.rows, objects.rows, dormant_roles)
    )
    log_change = insert(log, revokes, reserved=creation_seqs, as_of=as_of)

    former_owners = clear_output_partitioning(owner_change.affected).selectExpr(
        "old.owner_role AS role_name"
    )
    summary = roll_up(
        dormant_roles,
        "role_name",
        ChildAggregation(former_owners, "reassigned_objects"),
        ChildAggregation(
            log_change.affected.selectExpr("grantee AS role_name"), "revokes"
        ),
    )
    draft.write(
        owner_change.table,
        retired_roles=summary.filter("reassigned_objects + revokes > 0"),
    )
    draft.append(log_change.delta)


def _find_dormant_roles(log: DataFrame, objects: DataFrame) -> DataFrame:
    memberships = get_active_grants(log, "membership").toDF("member_name", "role_name")
    system_roles = log.select("grantee").filter(F.col("grantee").like(SYSTEM_ROLES))
    seed_roles = attribute_holders(log, ATTRIBUTES["can_login"]).union(system_roles)
    active_roles = find_reachable_nodes(
        seed_roles, memberships, "member_name", "role_name"
    )
    return where_unreferenced(get_known_roles(log, objects), active_roles, "role_name")


def _build_revoke_statements(
    log: DataFrame, objects: DataFrame, roles: DataFrame
) -> DataFrame:
    """Build one revoke per active membership and attribute, and per schema with active grants."""
    role_log = materialize(
        lookup_join(log, roles, {"grantee": "role_name"}, "left_semi")
    )
    kinds = "membership", "attribute"
    grants = [
        get_active_grants(role_log, kind).withColumn("kind", F.lit(kind))
        for kind in kinds
    ]
    schemas = (
        PrivilegeHistory(role_log, objects)
        .net_grants()
        .select("grantee", "schema_name")
    )
    revoke_all_columns = {"kind": F.lit("privilege"), "granted": F.lit(ALL_PRIVILEGES)}
    grants.append(schemas.distinct().withColumns(revoke_all_columns))
    return union_all(grants).withColumn("action", F.lit("revoke"))
