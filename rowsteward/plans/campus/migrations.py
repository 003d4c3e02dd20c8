"""Schema migrations for individual university tables.

Each job loads its table from the dump, then publishes the migrated table as the next version, with
the new lengths and defaults. Use ``Database.after("load <table>")`` to read the previous version.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.dates import seconds_since_midnight, to_utc_timestamp_ntz
from rowsteward.functions.logic import is_true
from rowsteward.operators.changes import insert
from rowsteward.operators.migrations import (
    can_fail_migration,
    migrate,
    dry_run_migration,
)
from rowsteward.plans.campus.tables import (
    CAMPUS_DUMP,
    CLASS_SCHEDULE,
    COURSES,
    MIGRATIONS,
    PROFESSORS,
    STUDENT_RECORDS,
    STUDENTS,
)
from rowsteward.schema import Table, TableSpec
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.dumps import parse_table
from rowsteward.sources.tables import Version

logger = logging.getLogger(__name__)

COURSES_MIGRATED_ON = date(2024, 1, 1)


def migrate_if_possible(draft: Draft, name: str) -> None:
    """Migrate a table. If any rows block it, write them to ``<name>_blocking`` instead."""
    table = draft.table(name)
    actions = MIGRATIONS[name]
    blocking_rows = dry_run_migration(table, actions).filter(
        F.isnotnull("blocking_column")
    )
    blocking_count = (
        blocking_rows.count() if can_fail_migration(table.spec, actions) else 0
    )
    draft.set_note(f"rows blocking {name}", blocking_count)
    if blocking_count:
        logger.warning("%s keeps its old layout; see the table %s_blocking", name, name)
        draft.write(
            Table.of(
                f"{name}_blocking", blocking_rows.select("old.*", "blocking_column")
            )
        )
    else:
        draft.write(migrate(table, actions))


def blocking_rows(version: Version, name: str) -> int | None:
    """Return the number of rows that blocked the migration, or None if it was not attempted."""
    return version.note(f"rows blocking {name}")


def _load_and_migrate(database: Database, spec: TableSpec) -> DataFrame:
    database.apply(f"load {spec.name}", _load, spec)
    return database.apply(f"migrate {spec.name}", migrate_if_possible, spec.name).read(
        spec
    )


def _load(draft: Draft, spec: TableSpec) -> None:
    draft.write(parse_table(draft.read(CAMPUS_DUMP), spec))


def students_migration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate students: add columns, backfill the status and set a default GPA for later loads."""
    return _load_and_migrate(Database(spark, input_dir, output_dir), STUDENTS)


def professors_migration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attempt the professors migration and return its dry-run result with blocking rows flagged.

    ``years_experience`` is narrowed to smallint. An out-of-range value is returned as null and
    prevents the migrated table from being published.
    """
    database = Database(spark, input_dir, output_dir)
    _load_and_migrate(database, PROFESSORS)
    original_table = database.after("load professors").table(PROFESSORS)
    return (
        dry_run_migration(original_table, MIGRATIONS[PROFESSORS.name])
        .withColumn("blocks_migration", F.isnotnull("blocking_column"))
        .drop("old", "blocking_column")
    )


def class_schedule_migration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop the schedule's duration and add room details. Return times as seconds since midnight."""
    schedule = _load_and_migrate(Database(spark, input_dir, output_dir), CLASS_SCHEDULE)
    column_renames = {"start_time": "start_seconds", "end_time": "end_seconds"}
    seconds_exprs = {
        column: seconds_since_midnight(F.col(column)) for column in column_renames
    }
    return schedule.withColumns(seconds_exprs).withColumnsRenamed(column_renames)


def student_records_migration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill extra credit and widen the grade column. Return submission timestamps in UTC."""
    records = _load_and_migrate(Database(spark, input_dir, output_dir), STUDENT_RECORDS)
    renamed = records.withColumnRenamed("submission_timestamp", "submitted_utc")
    return renamed.withColumn(
        "submitted_utc", to_utc_timestamp_ntz(F.col("submitted_utc"))
    )


def courses_migration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load courses in two batches, migrating the table in between.

    Courses created in 2024 or later are loaded after the migration, so only they get the new
    default of three credits when the dump omits the value.
    """
    database = Database(spark, input_dir, output_dir)
    database.apply("load courses", _load_pre_migration_courses)
    database.apply("migrate courses", migrate_if_possible, COURSES.name)
    version = database.apply("load later courses", _load_post_migration_courses)
    return version.read(COURSES).withColumn("loaded_after", _is_post_migration_course())


def _is_post_migration_course() -> Column:
    return is_true(F.col("created_at").cast("date") >= COURSES_MIGRATED_ON)


def _load_pre_migration_courses(draft: Draft) -> None:
    courses = parse_table(draft.read(CAMPUS_DUMP), COURSES)
    draft.write(courses.with_rows(courses.rows.filter(~_is_post_migration_course())))


def _load_post_migration_courses(draft: Draft) -> None:
    target = draft.table(COURSES)
    source = parse_table(draft.read(CAMPUS_DUMP), COURSES.with_defaults_of(target.spec))
    insert_result = insert(target, source.rows.filter(_is_post_migration_course()))
    draft.append(target.with_rows(insert_result.affected))
