"""Periodic payroll maintenance: all raises, reclassifications and cleanup in one run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.logic import first_matching_label
from rowsteward.operators.changes import update
from rowsteward.plans.payroll import policy, reviews
from rowsteward.plans.staffing.tables import DEPARTMENTS, EMPLOYEES, PROJECTS
from rowsteward.schema import Table
from rowsteward.sources.database import Database, Draft

MANAGEMENT = "Management"
SENIOR = "Senior"
JUNIOR = "Junior"
UNASSIGNED = "Unassigned"


def payroll_maintenance_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all maintenance steps and return the remaining employees, including archived ones.

    The steps run in order, each on the previous step's output:

    1. Snapshot the IT staff to ``it_snapshot``.
    2. Apply the general raise and mark long-tenured, high-salary employees as Senior.
    3. Replace each employee's department with a pay band, clearing it for inactive employees.
    4. Recalculate budgets from the mean salary, joining on department name.
    5. Delete leavers, departments without projects and projects past the retention cutoff.
    6. Set missing bands to Unassigned, then delete null-salary and long-tenured employee records.
    7. Apply a raise based on the budget of each employee's band.
    8. Move inactive employees to ``employee_archive``.
    9. Extend deadlines for high-budget projects in departments above the headcount threshold.

    Deleted rows are kept in ``deleted_<table>``, and a resumed run never applies a raise twice.
    """
    database = Database(spark, input_dir, output_dir)
    database.apply("maintenance: snapshot IT staff", reviews.snapshot_it_staff)
    database.apply("maintenance: change pay and clean up", _run_maintenance)
    version = database.apply("maintenance: extend deadlines", reviews.extend_deadlines)

    columns = "emp_id", "department", "salary", "status"
    current = version.read(EMPLOYEES).select(*columns, F.lit(False).alias("archived"))
    return current.union(
        version.read(policy.ARCHIVE_TABLE).select(*columns, F.lit(True))
    )


def _run_maintenance(draft: Draft) -> None:
    """Apply pay changes and cleanup in one plan, so the employee table is written only once."""
    employees = _assign_pay_bands(draft.table(EMPLOYEES))
    updated_departments = policy.reset_budgets(
        draft.table(DEPARTMENTS), employees.rows
    ).table
    departments, projects = policy.prune(updated_departments, draft.table(PROJECTS))

    leaver_purge = policy.purge(employees, policy.leaver_reasons())
    backfill = update(
        leaver_purge.table, {"department": F.lit(UNASSIGNED)}, F.isnull("department")
    )
    stale_purge = policy.purge(backfill.table, policy.stale_reasons())
    draft.write(
        departments.table,
        projects.table,
        deleted_employees=leaver_purge.affected.union(stale_purge.affected),
        deleted_departments=departments.affected,
        deleted_projects=projects.affected,
    )
    raise_result = policy.apply_budget_based_raise(
        stale_purge.table, F.col("department").isin(_get_high_budget_bands(draft))
    )
    policy.archive_inactive(draft, raise_result.table)


def _assign_pay_bands(employees: Table) -> Table:
    """Apply the general raise and set ``department`` to the pay band, clearing it if inactive."""
    employees = policy.mark_seniors(policy.apply_general_raise(employees).table).table
    salary = F.col("salary")
    band = first_matching_label(
        {MANAGEMENT: salary > 80000, SENIOR: salary >= 50000}, JUNIOR
    )
    employees = update(employees, {"department": band}).table
    default_dept = employees.spec["department"].default_value()
    return update(
        employees, {"department": default_dept}, F.col("status") == "Inactive"
    ).table


def _get_high_budget_bands(draft: Draft) -> list[str]:
    """Collect the pay band names (at most four) that match a high-budget department."""
    name = F.col("dept_name")
    high_budget = draft.read(DEPARTMENTS).filter(
        F.col("budget") > policy.HIGH_BUDGET_THRESHOLD
    )
    bands = (
        high_budget.filter(name.isin(MANAGEMENT, SENIOR, JUNIOR, UNASSIGNED))
        .select(name)
        .distinct()
    )
    return [row.dept_name for row in bands.collect()]
