"""Streaming updates of role memberships from the access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.plans.access.history import statements
from rowsteward.plans.access.tables import ACCESS_LOG
from rowsteward.sources.database import Database, Draft
from rowsteward.streaming.batches import process_available_batches, stream_table
from rowsteward.streaming.deltas import DeltaTable
from rowsteward.streaming.repeats import deduplicate_and_append

MEMBERSHIPS = DeltaTable(
    "role_memberships",
    key=["member_name", "role_name"],
    merged={
        "in_force": "max_by(in_force, last_seq)",
        "last_seq": "max(last_seq)",
        "statements": "sum(statements)",
    },
)


def stream_role_memberships(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the state of each membership from the access log stream.

    The statement with the highest ``seq`` takes precedence, so a late-arriving grant cannot undo
    a newer revoke. Statements are deduplicated no matter how far apart the duplicates arrive.
    """
    database = Database(spark, input_dir, output_dir)
    log = statements(stream_table(database, ACCESS_LOG), "membership")
    process_available_batches(
        database,
        "role_memberships",
        log.select("seq", "grantee", "granted", "is_grant"),
        _update_memberships,
    )
    return database.read(MEMBERSHIPS.name)


def _update_memberships(draft: Draft, batch: DataFrame) -> None:
    membership_updates = (
        deduplicate_and_append(draft, batch, "seq", journal="membership_statements")
        .groupBy(
            F.col("grantee").alias("member_name"), F.col("granted").alias("role_name")
        )
        .agg(
            F.max_by("is_grant", "seq").alias("in_force"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("statements"),
        )
    )
    MEMBERSHIPS.add(draft, membership_updates)
