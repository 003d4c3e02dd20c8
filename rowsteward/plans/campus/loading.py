"""Jobs that load the university dump and upgrade the whole database in one run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.operators.joins import union_all
from rowsteward.operators.migrations import AddColumn, migrate
from rowsteward.plans.campus.migrations import blocking_rows, migrate_if_possible
from rowsteward.plans.campus.tables import (
    ACADEMIC_DEPARTMENTS,
    CAMPUS_DUMP,
    DUMPED_TABLES,
    GRADE_SCALE,
    LIBRARY_BOOKS,
    MIGRATIONS,
    SEMESTER_CALENDAR,
    STUDENT_BOOK_LOANS,
)
from rowsteward.schema import Table
from rowsteward.session import map_concurrently
from rowsteward.sources.backups import back_up
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.dumps import load_dump, retry_lines
from rowsteward.sources.literals import literal_rows
from rowsteward.sources.scratch import materialize

QUARANTINE = "campus_quarantine"
PERMANENT_NEW_TABLES = [ACADEMIC_DEPARTMENTS, GRADE_SCALE, SEMESTER_CALENDAR]
RETIRED_TABLES = [STUDENT_BOOK_LOANS, LIBRARY_BOOKS]


def campus_typed_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the dump into five typed tables and a quarantine table, and return each line's verdict.

    A line is ``loaded`` unless it has an ``unknown_table``, a ``bad_shape``, a ``bad_value`` in
    ``bad_column``, or a ``duplicate_key``. Referential integrity is not checked.
    """
    database = Database(spark, input_dir, output_dir)
    committed = database.apply("load dump", _load)
    loaded_dfs = (
        committed.read(spec).select(
            "line_no",
            F.lit(spec.name).alias("table_name"),
            F.lit("loaded").alias("verdict"),
            F.col(spec.serial).alias("record_key"),
        )
        for spec in DUMPED_TABLES
    )
    return union_all([committed.read(QUARANTINE).drop("line"), *loaded_dfs])


def _load(draft: Draft) -> None:
    load_dump(draft, draft.read(CAMPUS_DUMP), DUMPED_TABLES, QUARANTINE)


def campus_database_upgrade(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the dump, migrate every table, create and drop tables, and back up the result.

    The backup is written to the ``backup`` subdirectory of the output. Returns one row per
    backed-up table, with its verified statistics and an ``outcome``: ``migrated``, ``created``, or
    ``blocked`` if existing values violate the new schema and the table keeps its old one.
    """
    database = Database(spark, input_dir, output_dir)
    _load_and_migrate(database)
    database.apply("upgrade: add tables", _add_tables)
    database.apply("upgrade: retire and rebuild tables", _drop_and_recreate_tables)
    backup = Database(spark, database.root, f"{database.root}/backup")
    backup_summary = back_up(backup, [*DUMPED_TABLES, *PERMANENT_NEW_TABLES])

    outcomes = [(spec.name, "created", 0) for spec in PERMANENT_NEW_TABLES]
    for spec in DUMPED_TABLES:
        blocking_count = blocking_rows(database, spec.name)
        outcomes.append(
            (spec.name, "blocked" if blocking_count else "migrated", blocking_count)
        )
    schema = {"table_name": "string", "outcome": "string", "blocking_rows": "bigint"}
    return literal_rows(spark, outcomes, schema).join(backup_summary, "table_name")


def _load_and_migrate(database: Database) -> None:
    """Load the dump and migrate its tables, skipping steps that upstream jobs already ran."""
    if not database.origin.has_table(QUARANTINE):
        database.apply("upgrade: load dump", _load)
    pending_tables = [
        name for name in MIGRATIONS if blocking_rows(database.origin, name) is None
    ]
    table_names = (
        MIGRATIONS if database.has_applied("upgrade: load dump") else pending_tables
    )
    database.apply_concurrently(
        {
            f"upgrade: migrate {name}": partial(migrate_if_possible, name=name)
            for name in table_names
        }
    )


def _add_tables(draft: Draft) -> None:
    draft.write(
        *(
            Table.empty(draft.spark, spec)
            for spec in PERMANENT_NEW_TABLES + RETIRED_TABLES
        )
    )


def _drop_and_recreate_tables(draft: Draft) -> None:
    draft.drop(*RETIRED_TABLES, GRADE_SCALE, SEMESTER_CALENDAR)
    draft.write(
        migrate(
            Table.empty(draft.spark, GRADE_SCALE), [AddColumn("description", "string")]
        ),
        Table.empty(draft.spark, SEMESTER_CALENDAR),
    )


def campus_quarantine_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retry quarantined ``bad_value`` lines after migration, and append those that are now valid.

    Widened columns, dropped columns, new defaults and generated keys can each make a line valid.
    Returns each retried line with its verdict. Recovered lines are removed from the quarantine
    table, so a replay on the job's own output recovers nothing.
    """
    database = Database(spark, input_dir, output_dir)
    _load_and_migrate(database)
    return database.apply("replay quarantine", _replay_quarantine).read("campus_replay")


def _replay_quarantine(draft: Draft) -> None:
    quarantine = draft.read(QUARANTINE)
    is_retryable = F.col("verdict") == "bad_value"
    lines = quarantine.filter(is_retryable).select(CAMPUS_DUMP.columns)
    retry_results = map_concurrently(
        draft.spark,
        lambda spec: retry_lines(lines, spec, draft.table(spec)),
        DUMPED_TABLES,
    )
    outcomes = materialize(union_all(outcomes for _, outcomes in retry_results))
    remaining = quarantine.filter(~is_retryable).unionByName(
        outcomes.filter("verdict != 'recovered'")
    )
    draft.append(*(recovered for recovered, _ in retry_results))
    draft.write(Table.of(QUARANTINE, remaining), campus_replay=outcomes.drop("line"))
