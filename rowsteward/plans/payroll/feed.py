"""Apply keyed statements from the change feed, directly or through a view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.operators.changes import patch
from rowsteward.operators.feeds import INSERT, merge, find_rejected_statements
from rowsteward.operators.history import build_version_history
from rowsteward.operators.ordering import first_per_key
from rowsteward.operators.views import WritableView
from rowsteward.plans.staffing.tables import EMPLOYEE_CHANGES, EMPLOYEE_FEED, EMPLOYEES
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.scratch import materialize
from rowsteward.sources.tables import Version

PAY_COLUMNS = ["emp_id", "first_name", "last_name", "dept_id", "salary"]
VERSIONED_COLUMNS = ["dept_id", "manager_id", "salary", "status"]
SALARY_VIEW = WritableView("employee_salaries", PAY_COLUMNS)
IT_VIEW = WritableView(
    "it_employees", PAY_COLUMNS, where="dept_id = 101", check_option=True
)


def employee_changes_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's keyed inserts, updates and deletes in order, and return the employees.

    Skipped or rejected statements are written to ``rejected_changes``.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("merge changes", _merge_changes)
    return version.read(EMPLOYEES)


def _merge_changes(draft: Draft) -> None:
    employees = draft.table(EMPLOYEES)
    changes = draft.read(EMPLOYEE_CHANGES)
    draft.write(
        merge(employees, changes, EMPLOYEE_FEED),
        rejected_changes=find_rejected_statements(employees, changes, EMPLOYEE_FEED),
    )


def reassign_managers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each employee's latest manager update from the feed; a null clears the manager.

    Returns all employees with their old and new manager ids.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("reassign managers", _reassign_managers)
    is_patched = F.col("old").isNotNull()
    manager = F.col("manager_id")
    return (
        version.read(EMPLOYEES)
        .join(version.read("previous_managers"), "emp_id", "left")
        .select(
            "emp_id",
            F.when(is_patched, F.col("old.manager_id"))
            .otherwise(manager)
            .alias("old_manager_id"),
            manager.alias("new_manager_id"),
            is_patched.alias("patched"),
        )
    )


def _reassign_managers(draft: Draft) -> None:
    updates = materialize(
        EMPLOYEE_FEED.last_updates(draft.read(EMPLOYEE_CHANGES), "manager_id")
    )
    update_result = patch(draft.table(EMPLOYEES), updates, "emp_id")
    previous = update_result.affected.select(
        "emp_id", F.struct("old.manager_id").alias("old")
    )
    draft.write(update_result.table, previous_managers=previous)


def salary_view_write_through(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed's salary updates and new-id inserts through the ``employee_salaries`` view.

    Returns the base table with the ``effect`` on each row. Inserted rows use defaults for
    columns outside the view, even if the statement supplies values for them.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("write through salary view", _write_through_salary_view)
    employees = version.read(EMPLOYEES)
    SALARY_VIEW.publish(employees)
    return (
        employees.join(version.read("salary_view_effects"), "emp_id", "left")
        .select(*PAY_COLUMNS, "status", "hire_date", "effect")
        .fillna({"effect": "unchanged"})
    )


def _write_through_salary_view(draft: Draft) -> None:
    employees = draft.table(EMPLOYEES)
    changes = draft.read(EMPLOYEE_CHANGES)
    feed = EMPLOYEE_FEED
    new_salaries = materialize(feed.last_updates(changes, "salary"))
    update_result = SALARY_VIEW.patch(employees, new_salaries, "emp_id")

    keyed_inserts = changes.filter(feed.is_a(INSERT) & feed.is_keyed_statement())
    incoming = feed.inserted_rows(keyed_inserts, employees.spec).select(
        feed.sequence, *PAY_COLUMNS
    )
    deduplicated = first_per_key(incoming, ["emp_id"], feed.sequence).drop(
        feed.sequence
    )
    new_employees = materialize(
        deduplicated.join(employees.rows, "emp_id", "left_anti")
    )
    insert_result = SALARY_VIEW.insert(update_result.table, new_employees)

    updated = update_result.affected.select("emp_id", F.lit("updated").alias("effect"))
    inserted = insert_result.affected.select(
        "emp_id", F.lit("inserted").alias("effect")
    )
    draft.write(insert_result.table, salary_view_effects=updated.union(inserted))


def it_view_check_option(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether the IT department view would accept each insert and update in the feed."""
    version = Version.newest(spark, input_dir)
    return IT_VIEW.judge(
        version.table(EMPLOYEES), version.read(EMPLOYEE_CHANGES), EMPLOYEE_FEED
    )


def it_view_apply_writes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed's inserts and updates in order through the ``it_employees`` view.

    Only the view's columns are written, and only if the row matches its filter before and after.
    Returns the base table with the number of writes applied to each employee.
    Rejected statements are written to ``refused_it_writes`` with their ``reason``.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("write through IT view", _write_through_it_view)
    employees = version.read(EMPLOYEES)
    IT_VIEW.publish(employees)
    return (
        employees.join(version.read("applied_it_writes"), "emp_id", "left")
        .select(*PAY_COLUMNS, "status", "hire_date", "writes_applied")
        .fillna({"writes_applied": 0})
    )


def _write_through_it_view(draft: Draft) -> None:
    changes = draft.read(EMPLOYEE_CHANGES)
    is_accepted = F.col("verdict") == "accepted"
    employees, outcomes = IT_VIEW.run(draft.table(EMPLOYEES), changes, EMPLOYEE_FEED)
    writes_by_employee = outcomes.filter(is_accepted).groupBy("emp_id")
    rejections = outcomes.filter(~is_accepted).select(
        "change_no", F.col("verdict").alias("reason")
    )
    draft.write(
        employees,
        applied_it_writes=writes_by_employee.agg(F.count("*").alias("writes_applied")),
        refused_it_writes=changes.dropDuplicates(["change_no"]).join(
            rejections, "change_no"
        ),
    )


def employee_version_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each employee's department, manager, salary and status.

    An existing row is the first version and has a null start; a current version has a null end.
    Updates that change no tracked column create no version. Writes to ``employee_versions``.
    """
    database = Database(spark, input_dir, output_dir)
    return database.apply("record employee versions", _record_versions).read(
        "employee_versions"
    )


def _record_versions(draft: Draft) -> None:
    employees = draft.table(EMPLOYEES)
    changes = draft.read(EMPLOYEE_CHANGES)
    versions = build_version_history(
        employees, changes, EMPLOYEE_FEED, VERSIONED_COLUMNS, ["changed_at"]
    )
    draft.write(
        employee_versions=versions.selectExpr(
            "emp_id",
            "version_no",
            *VERSIONED_COLUMNS,
            "began.change_no AS from_change_no",
            "began.changed_at AS valid_from",
            "ended.change_no AS to_change_no",
            "ended.changed_at AS valid_to",
            "ended.op AS ended_by",
        )
    )
