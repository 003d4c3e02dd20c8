"""Insert new employees from the change feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.logic import all_not_null
from rowsteward.functions.text import full_name
from rowsteward.operators.changes import insert, insert_if_absent
from rowsteward.operators.integrity import find_violations
from rowsteward.operators.joins import lookup_join, union_all
from rowsteward.operators.ordering import first_per_key
from rowsteward.plans.staffing.hiring import (
    extract_hires,
    extract_new_employees,
    store_hires,
    ingest_hires,
    exclude_stored_hires,
)
from rowsteward.plans.staffing.tables import (
    AGE_RANGE,
    DEPARTMENTS,
    EMPLOYEE_CHANGES,
    EMPLOYEES,
    SALARY_POSITIVE,
)
from rowsteward.schema import ForeignKey, Unique, max_length, not_null
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.scratch import materialize

logger = logging.getLogger(__name__)

NAME_COLUMNS = ["first_name", "last_name"]

# Constraints checked within a batch of new employees, before comparing it with existing rows.
BATCH_RULES = [
    not_null("name_required", *NAME_COLUMNS),
    AGE_RANGE,
    SALARY_POSITIVE,
    max_length(
        "too_long", first_name=50, last_name=50, department=50, email=100, status=20
    ),
    Unique("key_repeated", ["emp_id"]),
    ForeignKey("unknown_department", ["dept_id"], "departments", ["dept_id"]),
]


def hire_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Insert the feed's new hires with generated consecutive ids, and return the inserted rows.

    Ids start above the highest ever stored in the table or referenced in the feed. For the next
    batch, pass the same ``output_dir``, plus ``feed_dir`` if the feed is in another directory. The
    id sequence continues, and hires whose ``change_no`` was already ingested are skipped.
    """
    version = ingest_hires(
        Database(spark, input_dir, output_dir), feed_dir or input_dir
    )
    inserted = version.read("new_hires").withColumn("full_name", full_name())
    return inserted.select(
        "change_no",
        "emp_id",
        "full_name",
        "department",
        "dept_id",
        "salary",
        "hire_date",
        "status",
    )


def hire_if_absent(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert and return the feed's earliest hire for each name not already in the table.

    A hire with a null first or last name never matches another row and is always inserted.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("take in unknown hires", _insert_unknown_hires)
    inserted = version.read("unknown_hires")
    return inserted.select(
        "change_no", *NAME_COLUMNS, "department", "salary", "hire_date"
    )


def _insert_unknown_hires(draft: Draft) -> None:
    employees = draft.table(EMPLOYEES)
    changes = draft.read(EMPLOYEE_CHANGES)
    null_name_key = F.when(~all_not_null(NAME_COLUMNS), F.col("change_no"))
    pending_hires = exclude_stored_hires(draft, extract_hires(changes, employees.spec))
    candidates = pending_hires.withColumn("nameless", null_name_key)
    deduplicated = first_per_key(
        candidates, [*NAME_COLUMNS, "nameless"], "change_no"
    ).drop("nameless")
    result = insert_if_absent(
        employees, deduplicated, NAME_COLUMNS, ["change_no"], reserved=changes
    )
    store_hires(draft, result)
    draft.write(unknown_hires=result.affected)


def employee_insert_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the feed's inserts as one batch, and return all constraint violations for each.

    The batch is inserted into the employee table only if there are no violations.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("validate and insert", _validate_and_insert)
    return version.read("insert_violations")


def _validate_and_insert(draft: Draft) -> None:
    employees = draft.table(EMPLOYEES)
    changes = draft.read(EMPLOYEE_CHANGES)
    batch = materialize(
        exclude_stored_hires(draft, extract_new_employees(changes, employees.spec))
    )
    id_conflicts = lookup_join(
        batch, employees.rows.select("emp_id"), "emp_id", "left_semi"
    )
    violations = [
        find_violations(batch, BATCH_RULES, {"departments": draft.read(DEPARTMENTS)}),
        find_violations(
            batch, [Unique("email_taken", ["email"])], stored=employees.rows
        ),
        id_conflicts.withColumn("rule_name", F.lit("key_stored")),
    ]
    draft.write(
        insert_violations=union_all(violations).select("change_no", "rule_name")
    )
    if not draft.read("insert_violations").isEmpty():
        logger.warning("no employee was added; see the table insert_violations")
        return
    has_id = F.col("emp_id").isNotNull()
    draft.append(insert(employees, batch.filter(has_id)).delta)
    hires_without_id = batch.filter(~has_id).drop("emp_id")
    store_hires(
        draft, insert(employees, hires_without_id, ["change_no"], reserved=changes)
    )
