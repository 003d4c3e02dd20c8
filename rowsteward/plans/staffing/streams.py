"""Streaming jobs that update staffing tables from assignments and employee change events.

Each job processes all available data and stops, then resumes from that point when rerun with the
same ``output_dir``. No job uses watermarks or streaming state, so late data is never dropped.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.operators.changes import conform_to_schema
from rowsteward.operators.feeds import INSERT, summarize_changes, last_set
from rowsteward.operators.joins import union_all, with_parent_flag
from rowsteward.plans.staffing.tables import (
    ASSIGNMENTS,
    EMPLOYEE_CHANGES,
    EMPLOYEE_FEED,
    EMPLOYEES,
    PROJECTS,
    total_hours,
)
from rowsteward.schema import Table, TableSpec
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.scratch import materialize
from rowsteward.streaming.batches import (
    process_available_batches,
    laid_out_by,
    stream_table,
)
from rowsteward.streaming.deltas import DeltaTable
from rowsteward.streaming.repeats import deduplicate_and_append

ACCEPTED = DeltaTable("accepted_assignments")
QUARANTINED = DeltaTable("quarantined_assignments")

PROJECT_HOURS = DeltaTable(
    "monthly_hours",
    key=["project_id", "work_month"],
    merged={
        "project_name": "max(project_name)",
        "entries": "sum(entries)",
        "total_hours": "CAST(sum(total_hours) AS decimal(20,1))",
        "last_recorded_at": "max(last_recorded_at)",
    },
)

PAY_AND_PLACEMENT = ["dept_id", "salary", "status"]

_STATE_AGGREGATES = {"statements": "sum(statements)"} | {
    name: f"max({name})" for name in ("last_delete", *map(last_set, PAY_AND_PLACEMENT))
}
_FINAL_VALUES = (
    f"IF({update}.sequence > birth.sequence, {update}.value, birth.{name}) AS {name}"
    for name, update in zip(PAY_AND_PLACEMENT, map(last_set, PAY_AND_PLACEMENT))
)
# An employee's state is the first insert event after their last delete, with later updates applied.
# ``birth`` holds an insert event, from either the initial snapshot or the feed. All are retained
# because a late-arriving delete can make any of them the effective one. Rebalancing lets Spark
# split skewed partitions when one employee has a large share of the inserts.
EMPLOYEE_STATE = DeltaTable(
    "employee_state",
    key=["emp_id", "birth"],
    merged=_STATE_AGGREGATES,
    shown=f"""
    WITH digests AS (
        SELECT emp_id, {", ".join(f"{expr} AS {name}" for name, expr in _STATE_AGGREGATES.items())}
        FROM {{rows}} WHERE birth IS NULL GROUP BY emp_id
    ), lasting AS (
        SELECT /*+ REBALANCE */ emp_id, birth
        FROM (SELECT emp_id, birth FROM {{rows}} WHERE birth IS NOT NULL)
        JOIN (SELECT /*+ REBALANCE */ emp_id, last_delete FROM digests) USING (emp_id)
        WHERE last_delete IS NULL OR birth.sequence > last_delete
    )
    SELECT emp_id, birth IS NOT NULL AS is_present, {", ".join(_FINAL_VALUES)},
           statements AS changes_seen
    FROM digests
    LEFT JOIN (SELECT emp_id, min(birth) AS birth FROM lasting GROUP BY emp_id) USING (emp_id)
    """,
)

_INITIAL_SEQUENCE = -(2**63)


def stream_assignment_gate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each assignment's employee and project references and return the quarantined rows.

    Null foreign keys are valid. Each assignment is written exactly once, to either
    ``accepted_assignments`` or ``quarantined_assignments``.
    """
    database = Database(spark, input_dir, output_dir)
    employees = database.read(EMPLOYEES).select(F.col("emp_id").alias("employee_id"))
    with (
        laid_out_by(employees, "employee_id") as employee_ids,
        laid_out_by(
            database.read(PROJECTS).select("project_id"), "project_id"
        ) as project_ids,
    ):
        parents = {"unknown_employee": employee_ids, "unknown_project": project_ids}
        validate_batch = partial(_validate_bookings, parents=parents)
        process_available_batches(
            database,
            "assignment_gate",
            stream_table(database, ASSIGNMENTS),
            validate_batch,
        )
    return database.read(QUARANTINED.name).select(
        "assignment_id", "employee_id", "project_id", *parents
    )


def _validate_bookings(
    draft: Draft, bookings: DataFrame, parents: Mapping[str, DataFrame]
) -> None:
    flagged = bookings
    for flag, parent_ids in parents.items():
        join_keys = parent_ids.columns
        unmatched_keys = (
            bookings.select(join_keys)
            .dropna()
            .distinct()
            .join(parent_ids, join_keys, "left_anti")
        )
        flagged = with_parent_flag(flagged, unmatched_keys, join_keys, flag)
    flagged = materialize(flagged)
    is_invalid = F.greatest(*parents)
    ACCEPTED.add(draft, flagged.filter(~is_invalid).drop(*parents))
    QUARANTINED.add(draft, flagged.filter(is_invalid))


def stream_project_hours(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate assignment count, hours and latest entry time by project and month.

    Each batch adds its partial aggregates to ``monthly_hours``. Assignments without a date are
    grouped under a null month, and those with an unknown project are dropped.
    """
    database = Database(spark, input_dir, output_dir)
    projects = database.read(PROJECTS).select("project_id", "project_name")
    with laid_out_by(projects, "project_id") as project_names:
        add_hours = partial(_add_hours, names=project_names)
        process_available_batches(
            database, "project_hours", stream_table(database, ASSIGNMENTS), add_hours
        )
    return database.read(PROJECT_HOURS.name)


def _add_hours(draft: Draft, bookings: DataFrame, names: DataFrame) -> None:
    month = F.trunc("assignment_date", "month").alias("work_month")
    totals = bookings.groupBy("project_id", month).agg(
        F.count("*").alias("entries"),
        total_hours().alias("total_hours"),
        F.max("recorded_at").alias("last_recorded_at"),
    )
    PROJECT_HOURS.add(draft, totals.join(names, "project_id"))


def stream_employee_upserts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the department, salary and status of every employee in the change feed.

    ``employee_state`` reflects the changes applied in sequence order, even with late or duplicate
    events. The initial snapshot is written once. Each batch then adds only its inserts and a
    per-employee change summary, without reading previous state.
    """
    database = Database(spark, input_dir, output_dir)
    feed = EMPLOYEE_FEED
    employee_spec = database.locate(EMPLOYEES).spec
    spec = TableSpec(
        employee_spec.name,
        [employee_spec[name] for name in (feed.key, *PAY_AND_PLACEMENT)],
    )
    changes = (
        stream_table(database, EMPLOYEE_CHANGES)
        .filter(feed.is_keyed_statement())
        .select(feed.sequence, feed.op, feed.given, *spec.columns)
    )
    database.apply("store starting employees", _initialize_state, spec)
    process_available_batches(
        database, "employee_upserts", changes, partial(_add_statements, spec=spec)
    )
    return database.read(EMPLOYEE_STATE.name)


def _initialize_state(draft: Draft, spec: TableSpec) -> None:
    empty_changes = Table.empty(draft.spark, EMPLOYEE_CHANGES).rows
    insert_events = _build_insert_events(
        draft.read(EMPLOYEES), F.lit(_INITIAL_SEQUENCE)
    )
    _add_to_state(draft, empty_changes, insert_events, spec)


def _add_statements(draft: Draft, batch: DataFrame, spec: TableSpec) -> None:
    feed = EMPLOYEE_FEED
    changes = deduplicate_and_append(draft, batch, feed.sequence, "employee_statements")
    inserted = feed.inserted_rows(changes.filter(feed.is_a(INSERT)), spec)
    _add_to_state(
        draft, changes, _build_insert_events(inserted, F.col(feed.sequence)), spec
    )


def _build_insert_events(df: DataFrame, sequence: Column) -> DataFrame:
    insert_event = F.struct(sequence.alias("sequence"), *PAY_AND_PLACEMENT)
    return df.select(EMPLOYEE_FEED.key, insert_event.alias("birth"))


def _add_to_state(
    draft: Draft, changes: DataFrame, insert_events: DataFrame, spec: TableSpec
) -> None:
    change_summaries = summarize_changes(
        conform_to_schema(changes, spec), spec, EMPLOYEE_FEED
    )
    EMPLOYEE_STATE.add(draft, union_all([change_summaries, insert_events]))
