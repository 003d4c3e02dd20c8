"""Ingestion of new employees from the change feed's insert statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.operators.changes import Change, insert
from rowsteward.operators.feeds import INSERT
from rowsteward.plans.staffing.tables import EMPLOYEE_CHANGES, EMPLOYEE_FEED, EMPLOYEES
from rowsteward.schema import Field, Table, TableSpec
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.pinning import file_fingerprint
from rowsteward.sources.tables import Version

HIRED_STATEMENTS = TableSpec(
    "hired_statements", [Field("change_no", "bigint"), Field("emp_id", "bigint")]
)


def extract_new_employees(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the employee row for each insert statement, with its ``change_no``."""
    inserts = EMPLOYEE_FEED.statements(changes, INSERT)
    return EMPLOYEE_FEED.inserted_rows(inserts, spec).select("change_no", *spec.columns)


def extract_hires(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return new employees who have not been assigned an ``emp_id``."""
    return extract_new_employees(changes.filter(F.col("emp_id").isNull()), spec).drop(
        "emp_id"
    )


def ingest_hires(database: Database, feed_dir: str) -> Version:
    """Insert unprocessed hires from the feed, and return the version containing ``new_hires``.

    The step is keyed by the feed's file fingerprint, so the feed is read again if data has been
    appended in place.
    """
    feed = Version.newest(database.spark, feed_dir)
    step = f"take in hires of feed {file_fingerprint(feed, [EMPLOYEE_CHANGES])}"
    return database.apply(step, _insert_new_hires, feed.read(EMPLOYEE_CHANGES))


def exclude_stored_hires(draft: Draft, statements: DataFrame) -> DataFrame:
    """Filter out hires already ingested by an earlier batch, in this or an upstream directory."""
    if not draft.has_table(HIRED_STATEMENTS):
        return statements
    return statements.join(draft.read(HIRED_STATEMENTS), "change_no", "left_anti")


def store_hires(draft: Draft, insert_result: Change) -> None:
    """Append the new employees and record their insert statements as processed."""
    draft.append(insert_result.delta, Table(HIRED_STATEMENTS, insert_result.affected))


def _insert_new_hires(draft: Draft, changes: DataFrame) -> None:
    employees = draft.table(EMPLOYEES)
    new_hires = exclude_stored_hires(draft, extract_hires(changes, employees.spec))
    insert_result = insert(employees, new_hires, ["change_no"], reserved=changes)
    store_hires(draft, insert_result)
    draft.write(new_hires=insert_result.affected)
