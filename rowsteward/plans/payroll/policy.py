"""Pay, budget and retention rules shared by the standalone jobs and the maintenance run."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.functions.logic import first_matching_label
from rowsteward.functions.numbers import rounded_ratio
from rowsteward.operators.changes import (
    Change,
    delete,
    delete_unreferenced,
    empty_like,
    move_rows,
    update,
)
from rowsteward.operators.joins import lookup_join
from rowsteward.operators.migrations import ChangeType, migrate
from rowsteward.plans.staffing.tables import derive_salary_type
from rowsteward.schema import Table
from rowsteward.sources.database import Draft
from rowsteward.sources.scratch import materialize

GENERAL_RAISE = Decimal("1.10")
SALES_RAISE = Decimal("1.15")
IT_SUPPLEMENT = 5000

# Departments above the budget threshold get HIGH_BUDGET_RAISE; all others get STANDARD_RAISE.
HIGH_BUDGET_THRESHOLD = 100000
HIGH_BUDGET_RAISE = Decimal("1.10")
STANDARD_RAISE = Decimal("1.05")

BUDGET_PER_MEAN_SALARY = Decimal("1.2")
VETERAN_HIRE_CUTOFF = date(2020, 1, 1)
PROJECT_RETENTION_CUTOFF = date(2023, 1, 1)

# A deadline is extended when both project budget and department headcount exceed these thresholds.
EXTENSION_BUDGET_THRESHOLD = 50000
EXTENSION_HEADCOUNT_THRESHOLD = 3
EXTENSION_DAYS = 30

ARCHIVE_TABLE = "employee_archive"


def is_veteran() -> Column:
    return F.col("hire_date") < VETERAN_HIRE_CUTOFF


def leaver_reasons() -> dict[str, Column]:
    """Return purge predicates for terminated employees and unassigned, low-salary recent hires."""
    is_recent_unassigned = F.col("department").isNull() & (
        F.col("hire_date") > date(2023, 1, 1)
    )
    return {
        "terminated": F.col("status") == "Terminated",
        "unplaced_recent": is_recent_unassigned & (F.col("salary") < 40000),
    }


def stale_reasons() -> dict[str, Column]:
    """Return purge predicates for records that are incomplete or predate the hire date cutoff."""
    is_incomplete = F.col("salary").isNull() | F.col("department").isNull()
    return {"incomplete": is_incomplete, "hired_before_2020": is_veteran()}


def purge(employees: Table, predicates: Mapping[str, Column]) -> Change:
    """Delete employees matching any predicate, recording the first match's label in ``reason``."""
    labeled = employees.rows.withColumn("reason", first_matching_label(predicates))
    return delete(employees.with_rows(labeled), F.col("reason").isNotNull())


def widen_salary_column(employees: Table) -> Table:
    """Widen the salary column so that a raise on the maximum salary does not overflow."""
    return migrate(employees, [ChangeType("salary", "decimal(12,2)")])


def apply_general_raise(employees: Table) -> Change:
    return update(
        widen_salary_column(employees), {"salary": F.col("salary") * GENERAL_RAISE}
    )


def apply_budget_based_raise(
    employees: Table, high_budget: Column, exempt: Column | None = None
) -> Change:
    factor = F.when(high_budget, HIGH_BUDGET_RAISE).otherwise(STANDARD_RAISE)
    if exempt is not None:
        factor = F.when(exempt, Decimal(1)).otherwise(factor)
    return update(widen_salary_column(employees), {"salary": F.col("salary") * factor})


def mark_seniors(employees: Table) -> Change:
    return update(
        employees, {"status": F.lit("Senior")}, (F.col("salary") > 60000) & is_veteran()
    )


def reset_budgets(departments: Table, employees: DataFrame) -> Change:
    """Recalculate budgets from the mean salary per department name, using null if there is none."""
    budget = rounded_ratio(
        F.sum("salary") * BUDGET_PER_MEAN_SALARY, F.count("salary"), places=0
    )
    budgets = materialize(
        employees.groupBy("department").agg(budget.alias("derived_budget"))
    )
    joined = lookup_join(departments.rows, budgets, {"dept_name": "department"})
    return update(departments.with_rows(joined), {"budget": F.col("derived_budget")})


def extend_deadlines(
    projects: Table, departments: DataFrame, employees: DataFrame
) -> Change:
    """Extend high-budget projects where headcount by department name exceeds the threshold."""
    headcounts = (
        employees.groupBy("department")
        .agg(F.count("*").alias("staff_count"))
        .filter(F.col("staff_count") > EXTENSION_HEADCOUNT_THRESHOLD)
    )
    eligible_depts = lookup_join(
        departments, headcounts, {"dept_name": "department"}, "inner"
    )
    joined = lookup_join(
        projects.rows,
        materialize(eligible_depts.select("dept_id", "staff_count")),
        "dept_id",
    )
    return update(
        projects.with_rows(joined),
        {"end_date": F.date_add("end_date", EXTENSION_DAYS)},
        where=(F.col("budget") > EXTENSION_BUDGET_THRESHOLD)
        & F.col("staff_count").isNotNull(),
    )


def prune(departments: Table, projects: Table) -> tuple[Change, Change]:
    """Delete departments not referenced by any project, then projects past the retention cutoff."""
    return delete_unreferenced(
        departments, projects.rows, "dept_id"
    ), delete_ended_projects(projects)


def delete_ended_projects(projects: Table) -> Change:
    """Delete projects that ended before the retention cutoff. Keep those with a null end date."""
    return delete(projects, F.col("end_date") < PROJECT_RETENTION_CUTOFF)


def archive_inactive(draft: Draft, employees: Table) -> None:
    """Append inactive employees to the archive and write the employee table without them."""
    if not draft.has_table(ARCHIVE_TABLE):
        draft.write(empty_like(employees, ARCHIVE_TABLE))
    archive = draft.table(ARCHIVE_TABLE)
    if derive_salary_type(employees.rows) != derive_salary_type(archive.rows):
        draft.write(
            migrate(archive, [ChangeType("salary", employees.spec["salary"].type)])
        )
    delete_result, insert_result = move_rows(
        employees, draft.table(ARCHIVE_TABLE), F.col("status") == "Inactive"
    )
    draft.append(insert_result.delta)
    draft.write(delete_result.table)
