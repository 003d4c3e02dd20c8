"""Employee reports: directories, standard selections and rankings."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.dates import completed_years
from rowsteward.functions.logic import descending, explode_matching_labels
from rowsteward.functions.numbers import rounded_mean
from rowsteward.functions.text import full_name
from rowsteward.operators.joins import lookup_join, where_referenced, where_unreferenced
from rowsteward.operators.ordering import rank_within, top_per_group, top_rows
from rowsteward.operators.subqueries import where_any
from rowsteward.plans import DEFAULT_AS_OF
from rowsteward.plans.staffing.tables import (
    ASSIGNMENTS,
    EMPLOYEES,
    PROJECTS,
    derive_salary_type,
)
from rowsteward.sources.tables import read_table

HIGH_SALARY_THRESHOLD = 65000
RECENT_HIRE_CUTOFF = date(2020, 1, 1)


def _read_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, EMPLOYEES).withColumn("full_name", full_name())


def employee_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build an employee directory with full names, search fields and a fallback for null emails."""
    return _read_employees(spark, input_dir).select(
        "emp_id",
        "full_name",
        "department",
        "salary",
        F.upper("full_name").alias("full_name_upper"),
        F.length("last_name").alias("last_name_length"),
        F.substring("email", 1, 3).alias("email_prefix"),
        F.coalesce("email", F.lit("No email provided")).alias("contact_email"),
    )


def salary_and_tenure(
    spark: SparkSession, input_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute salary metrics and completed years of service for each employee.

    The table does not specify whether salaries are monthly or annual, so both conversions are
    returned. Years of service are counted as negative for a future hire date.
    """
    salary = F.col("salary")
    employees = read_table(spark, input_dir, EMPLOYEES)
    return employees.select(
        "emp_id",
        (salary * 12).cast(derive_salary_type(employees, 14, 2)).alias("annual_salary"),
        (salary / 12).cast(derive_salary_type(employees)).alias("monthly_salary"),
        (salary * Decimal("0.10"))
        .cast(derive_salary_type(employees, 12, 4))
        .alias("raise_amount"),
        completed_years(F.col("hire_date"), F.lit(as_of)).alias("years_with_company"),
    )


def employee_selections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per employee and matching selection, using a single scan.

    The five selections are recent hires, mid-range salaries, last names that start with S or equal
    J, IT employees with a manager, and inactive or terminated employees.
    """
    last_name = F.col("last_name")
    selections = {
        "recent_hire": F.col("hire_date") > RECENT_HIRE_CUTOFF,
        "mid_salary": F.col("salary").between(60000, 70000),
        "surname": last_name.like("S%") | last_name.like("J"),
        "managed_it": F.col("manager_id").isNotNull() & (F.col("department") == "IT"),
        "departed": F.col("status").isin("Inactive", "Terminated"),
    }
    return _read_employees(spark, input_dir).select(
        explode_matching_labels(selections).alias("selection"), "emp_id", "full_name"
    )


def well_paid_or_recent_staff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees who have a high salary or were hired recently.

    Both sets come from one table with a unique key, so a filter gives the union without a shuffle.
    """
    predicate = (F.col("salary") > HIGH_SALARY_THRESHOLD) | (
        F.col("hire_date") > RECENT_HIRE_CUTOFF
    )
    return (
        _read_employees(spark, input_dir)
        .filter(predicate)
        .select("emp_id", "full_name", "salary")
    )


def well_paid_it_staff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return IT employees with a high salary, using a single pushed-down filter."""
    predicate = (F.col("department") == "IT") & (
        F.col("salary") > HIGH_SALARY_THRESHOLD
    )
    return (
        _read_employees(spark, input_dir)
        .filter(predicate)
        .select("emp_id", "full_name", "salary")
    )


def employees_never_assigned(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees with no project assignments."""
    employees = _read_employees(spark, input_dir).select("emp_id", "full_name")
    assignments = read_table(spark, input_dir, ASSIGNMENTS)
    return where_unreferenced(employees, assignments, {"emp_id": "employee_id"})


def employees_with_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row for each employee with at least one assignment."""
    employees = _read_employees(spark, input_dir).select("emp_id", "full_name")
    assignments = read_table(spark, input_dir, ASSIGNMENTS)
    return where_referenced(employees, assignments, {"emp_id": "employee_id"})


def employees_on_active_projects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees with an assignment on a project whose status is Active."""
    employees = _read_employees(spark, input_dir).select("emp_id", "full_name")
    active_projects = read_table(spark, input_dir, PROJECTS).filter(
        F.col("status") == "Active"
    )
    assignments = lookup_join(
        read_table(spark, input_dir, ASSIGNMENTS),
        active_projects,
        "project_id",
        "left_semi",
    )
    return where_referenced(employees, assignments, {"emp_id": "employee_id"})


def paid_above_any_in_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees who earn more than at least one employee in Sales."""
    employees = _read_employees(spark, input_dir)
    sales_salaries = employees.filter(F.col("department") == "Sales").select("salary")
    return where_any(employees, "salary", ">", sales_salaries).select(
        "emp_id", "full_name", "salary"
    )


def top_paid_employees(
    spark: SparkSession, input_dir: str, count: int = 100
) -> DataFrame:
    """Return the top ``count`` employees ranked by non-null salary, breaking ties by lowest ID."""
    with_salary = _read_employees(spark, input_dir).filter(F.col("salary").isNotNull())
    top_earners = top_rows(with_salary, [F.desc("salary"), "emp_id"], count, "sort_no")
    return top_earners.select("emp_id", "sort_no", "full_name", "salary")


def top_paid_per_department(
    spark: SparkSession, input_dir: str, count: int = 3
) -> DataFrame:
    """Return the top earners per department name for pay reviews, excluding null salaries."""
    with_salary = _read_employees(spark, input_dir).filter(F.col("salary").isNotNull())
    top_earners = top_per_group(
        with_salary, ["department"], [F.desc("salary"), "emp_id"], count, "place"
    )
    return top_earners.select("department", "place", "emp_id", "full_name", "salary")


def salary_rank_with_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank employees by salary per department name and add their average hours per assignment.

    Null salaries rank first so they are easy to spot.
    """
    employees = _read_employees(spark, input_dir).select(
        "emp_id", "full_name", "department", "salary"
    )
    avg_hours = (
        read_table(spark, input_dir, ASSIGNMENTS)
        .groupBy(F.col("employee_id").alias("emp_id"))
        .agg(
            rounded_mean("hours_worked").cast("decimal(7,2)").alias("avg_hours_worked")
        )
    )
    return (
        rank_within(employees, ["department"], "salary", "salary_rank", descending)
        .join(avg_hours, "emp_id", "left")
        .select("emp_id", "full_name", "department", "avg_hours_worked", "salary_rank")
    )
