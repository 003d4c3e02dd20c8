"""Bulk updates of salaries, budgets and deadlines, each returning the affected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.logic import first_matching_label
from rowsteward.operators.changes import update
from rowsteward.operators.integrity import find_duplicate_keys
from rowsteward.operators.joins import union_all
from rowsteward.operators.subqueries import scalar_lookup
from rowsteward.plans.payroll import policy
from rowsteward.plans.staffing.tables import DEPARTMENTS, EMPLOYEES, PROJECTS
from rowsteward.sources.database import Database, Draft


def snapshot_before_raise(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot IT employees, raise all salaries by 10%, and return snapshot and current pay."""
    database = Database(spark, input_dir, output_dir)
    database.apply("snapshot IT staff", snapshot_it_staff)
    version = database.apply("general raise", _apply_general_raise)
    before = version.read("it_snapshot").select(
        "emp_id", F.col("salary").alias("snapshot_salary")
    )
    after = version.read(EMPLOYEES).select(
        "emp_id", F.col("salary").alias("current_salary")
    )
    return before.join(after, "emp_id")


def snapshot_it_staff(draft: Draft) -> None:
    draft.write(it_snapshot=draft.read(EMPLOYEES).filter(F.col("department") == "IT"))


def _apply_general_raise(draft: Draft) -> None:
    draft.write(policy.apply_general_raise(draft.table(EMPLOYEES)).table)


def pay_review_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the senior, Sales and IT updates in order, and return the old and new values.

    Employees with high pay and long tenure become Senior, Sales gets a 15% raise and the status
    Promoted, and IT gets a raise of 5000. An employee appears once per matching update, even if
    no value changes.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("pay review", _review_pay)
    return version.read("pay_review_changes")


def _review_pay(draft: Draft) -> None:
    salary = F.col("salary")
    department = F.col("department")
    promotion = {"salary": salary * policy.SALES_RAISE, "status": F.lit("Promoted")}
    senior = policy.mark_seniors(policy.widen_salary_column(draft.table(EMPLOYEES)))
    sales = update(senior.table, promotion, department == "Sales")
    it = update(
        sales.table, {"salary": salary + policy.IT_SUPPLEMENT}, department == "IT"
    )
    changes = union_all(
        change.affected.select(
            F.lit(name).alias("update_name"),
            "emp_id",
            F.col("old.salary").alias("old_salary"),
            salary.alias("new_salary"),
            F.col("old.status").alias("old_status"),
            F.col("status").alias("new_status"),
        )
        for name, change in {"senior": senior, "sales": sales, "it": it}.items()
    )
    draft.write(it.table, pay_review_changes=changes)


def raise_by_department_budget(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise each salary by a factor based on the budget of the employee's department.

    If the department name matches multiple departments, the salary is unchanged and the outcome
    is ``ambiguous``. These names are written to ``ambiguous_department_names``.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("raise by budget", _apply_budget_based_raise)
    return version.read("budget_raises")


def _apply_budget_based_raise(draft: Draft) -> None:
    employees = draft.table(EMPLOYEES)
    departments = draft.read(DEPARTMENTS)
    conditions = {
        "ambiguous": F.col("matches") > 1,
        "high": F.col("budget") > policy.HIGH_BUDGET_THRESHOLD,
    }
    labeled_df = scalar_lookup(
        employees.rows,
        departments,
        {"department": "dept_name"},
        "budget",
        matches="matches",
    ).withColumns(
        {
            "outcome": first_matching_label(conditions, "standard"),
            "old_salary": F.col("salary"),
        }
    )
    outcome = F.col("outcome")
    change = policy.apply_budget_based_raise(
        employees.with_rows(labeled_df),
        high_budget=outcome == "high",
        exempt=outcome == "ambiguous",
    )
    draft.write(
        change.table,
        budget_raises=change.affected.select(
            "emp_id", "outcome", "old_salary", F.col("salary").alias("new_salary")
        ),
        ambiguous_department_names=find_duplicate_keys(departments, ["dept_name"]),
    )


def department_budget_reset(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set each department's budget to 1.2 times its average salary, and return old and new values.

    Employees are matched on department name, regardless of ``dept_id``. If none of them has a
    salary, the budget becomes null.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("reset budgets", _reset_budgets)
    return version.read("budget_changes")


def _reset_budgets(draft: Draft) -> None:
    change = policy.reset_budgets(draft.table(DEPARTMENTS), draft.read(EMPLOYEES))
    old = F.col("old.budget").alias("old_budget")
    new = F.col("budget").alias("new_budget")
    budgets = change.affected.select("dept_id", "dept_name", old, new)
    draft.write(change.table, budget_changes=budgets)


def extend_project_deadlines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend deadlines by 30 days for large projects in departments with over three employees.

    Employees are counted by department name. Returns the extended projects with their old and
    new end dates.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("extend deadlines", extend_deadlines)
    return version.read("deadline_changes")


def extend_deadlines(draft: Draft) -> None:
    change = policy.extend_deadlines(
        draft.table(PROJECTS), draft.read(DEPARTMENTS), draft.read(EMPLOYEES)
    )
    old = F.col("old.end_date").alias("old_end_date")
    new = F.col("end_date").alias("new_end_date")
    extended_projects = change.affected.select("project_id", "staff_count", old, new)
    draft.write(change.table, deadline_changes=extended_projects)
