"""Bulk deletes and archiving. Deleted rows are always retained in a separate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.operators.joins import union_all
from rowsteward.plans.payroll import policy
from rowsteward.plans.staffing.tables import DEPARTMENTS, EMPLOYEES, PROJECTS
from rowsteward.sources.database import Database, Draft


def purge_employee_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete terminated, unassigned, incomplete and old records, and return each with its reason.

    A predicate that evaluates to null does not match. Deleted rows go to ``deleted_employees``.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("purge employees", _purge_employees)
    return version.read("deleted_employees").select(
        "emp_id",
        "reason",
        "first_name",
        "last_name",
        "department",
        "salary",
        "hire_date",
        "status",
    )


def _purge_employees(draft: Draft) -> None:
    result = policy.purge(
        draft.table(EMPLOYEES), policy.leaver_reasons() | policy.stale_reasons()
    )
    draft.write(result.table, deleted_employees=result.affected)


def prune_departments_and_projects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete and return departments without projects, then projects that ended before 2023.

    Order matters: a department is retained even if the second delete removes all its projects.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("prune departments and projects", _prune)
    departments = version.read("deleted_departments")
    projects = version.read("deleted_projects")
    return (
        departments.select(F.lit("departments"), "dept_id", "dept_name")
        .union(projects.select(F.lit("projects"), "project_id", "project_name"))
        .toDF("table_name", "removed_id", "removed_name")
    )


def _prune(draft: Draft) -> None:
    departments, projects = policy.prune(
        draft.table(DEPARTMENTS), draft.table(PROJECTS)
    )
    draft.write(
        departments.table,
        projects.table,
        deleted_departments=departments.affected,
        deleted_projects=projects.affected,
    )


def archive_inactive_employees(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive inactive employees and return all employees with their current table name."""
    database = Database(spark, input_dir, output_dir)
    version = database.apply("archive inactive employees", _archive_inactive)
    return union_all(
        version.read(name)
        .withColumn("stored_in", F.lit(name))
        .select(
            "emp_id",
            "stored_in",
            "first_name",
            "last_name",
            "salary",
            "hire_date",
            "status",
        )
        for name in (EMPLOYEES.name, policy.ARCHIVE_TABLE)
    )


def _archive_inactive(draft: Draft) -> None:
    policy.archive_inactive(draft, draft.table(EMPLOYEES))
