"""Aggregate reports on headcount, salaries, budgets and hours worked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.logic import first_matching_label
from rowsteward.functions.numbers import (
    exact_sum,
    zero_if_null,
    rounded_mean,
    rounded_ratio,
)
from rowsteward.functions.text import format_text, full_name
from rowsteward.operators.joins import lookup_join
from rowsteward.operators.ordering import number_rows
from rowsteward.operators.rollups import ChildAggregation, roll_up
from rowsteward.plans.staffing.tables import (
    ASSIGNMENTS,
    DEPARTMENTS,
    EMPLOYEES,
    PROJECTS,
    derive_salary_type,
    total_hours,
)
from rowsteward.sources.tables import read_table

HIGH_MEAN_SALARY_THRESHOLD = 50000
BUSY_HOURS_THRESHOLD = 150


def payroll_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a single row with the maximum salary, minimum salary and total payroll."""
    return read_table(spark, input_dir, EMPLOYEES).agg(
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        exact_sum("salary", 24, 2).alias("total_payroll"),
    )


def department_names_in_use(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct department names on employee records, without normalization."""
    return read_table(spark, input_dir, EMPLOYEES).select("department").distinct()


def departments_with_several_staff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the headcount for each department name with more than one employee."""
    return (
        read_table(spark, input_dir, EMPLOYEES)
        .groupBy("department")
        .agg(F.count("*").alias("employee_count"))
        .filter(F.col("employee_count") > 1)
    )


def department_pay_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return headcount, mean, min and max salary, and the top earner per department name.

    Null salaries rank highest and ties are broken by lowest ID. Employees with a null
    department form their own group, for which no top earner is reported.
    """
    salary = F.col("salary")
    salary_desc_key = F.struct(
        salary.isNotNull(), -salary, "emp_id", full_name().alias("name")
    )
    top_earner = F.when(F.col("department").isNotNull(), F.min(salary_desc_key))
    employees = read_table(spark, input_dir, EMPLOYEES)
    return employees.groupBy("department").agg(
        F.count("*").alias("total_employees"),
        rounded_mean("salary").cast(derive_salary_type(employees)).alias("avg_salary"),
        top_earner["emp_id"].alias("highest_paid_id"),
        top_earner["name"].alias("highest_paid_employee"),
        F.max(salary).alias("greatest_salary"),
        F.min(salary).alias("least_salary"),
    )


def department_headcount(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all departments, including empty ones, numbered by descending headcount."""
    departments = read_table(spark, input_dir, DEPARTMENTS).select(
        "dept_id", "dept_name"
    )
    employee_agg = ChildAggregation(
        read_table(spark, input_dir, EMPLOYEES), "employee_count"
    )
    headcounts = roll_up(departments, "dept_id", employee_agg)
    return number_rows(headcounts, [F.desc("employee_count"), "dept_id"], "sort_no")


def well_paid_departments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return departments whose unrounded mean salary is above 50000."""
    salary_sum = F.col("total")
    salary_count = F.col("paid")
    avg_salaries = (
        read_table(spark, input_dir, EMPLOYEES)
        .groupBy("dept_id")
        .agg(F.sum("salary").alias("total"), F.count("salary").alias("paid"))
        .filter(salary_sum > salary_count * HIGH_MEAN_SALARY_THRESHOLD)
        .select(
            "dept_id", (salary_sum / salary_count).cast("double").alias("avg_salary")
        )
    )
    departments = read_table(spark, input_dir, DEPARTMENTS).select(
        "dept_id", "dept_name"
    )
    return departments.join(avg_salaries, "dept_id")


def department_true_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total employees, payroll, projects, budget and hours per department without double counting.

    ``own_staff_hours`` is the portion of the hours worked by the department's own employees.
    """
    employees = read_table(spark, input_dir, EMPLOYEES)
    projects = read_table(spark, input_dir, PROJECTS)
    assignments = read_table(spark, input_dir, ASSIGNMENTS)
    assignments = lookup_join(
        assignments, projects.select("project_id", "dept_id"), "project_id", "inner"
    )
    employee_depts = employees.select("emp_id", F.col("dept_id").alias("home_dept"))
    assignments = lookup_join(
        assignments, employee_depts, {"employee_id": "emp_id"}
    ).withColumn(
        "own_hours",
        F.when(F.col("home_dept") == F.col("dept_id"), F.col("hours_worked")),
    )
    hours_aggs = {
        "total_hours": total_hours(),
        "own_staff_hours": total_hours("own_hours"),
    }
    totals = roll_up(
        read_table(spark, input_dir, DEPARTMENTS).select("dept_id"),
        "dept_id",
        ChildAggregation(
            employees, "employee_count", {"total_salaries": exact_sum("salary", 24, 2)}
        ),
        ChildAggregation(
            projects,
            "project_count",
            {"total_project_budget": exact_sum("budget", 26, 2)},
        ),
        ChildAggregation(assignments, "booking_count", hours_aggs),
    )
    budget_per_employee = zero_if_null(
        rounded_ratio(F.col("total_project_budget"), F.col("employee_count"))
    )
    return totals.drop("booking_count").withColumn(
        "budget_per_employee", budget_per_employee.cast("decimal(26,2)")
    )


def project_budget_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each project's budget category and a one-line summary. A null budget is Small."""
    budget = F.col("budget")
    category = first_matching_label(
        {"Large": budget > 150000, "Medium": budget >= 100000}, "Small"
    )
    summary = format_text(
        "Project: %s - Budget: $%s - Status: %s", "project_name", "budget", "status"
    )
    return read_table(spark, input_dir, PROJECTS).select(
        "project_id",
        category.alias("budget_category"),
        summary.alias("project_summary"),
    )


def project_hours_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum hours worked per project name. Assignments are pre-aggregated before the join."""
    project_hours = (
        read_table(spark, input_dir, ASSIGNMENTS)
        .groupBy("project_id")
        .agg(total_hours().alias("hours"))
    )
    return (
        project_hours.join(read_table(spark, input_dir, PROJECTS), "project_id")
        .groupBy("project_name")
        .agg(F.sum("hours").cast("decimal(20,1)").alias("total_hours"))
    )


def busy_projects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return project names with over 150 hours worked and their exact distinct employee counts."""
    project_names = read_table(spark, input_dir, PROJECTS).select(
        "project_id", "project_name"
    )
    return (
        lookup_join(
            read_table(spark, input_dir, ASSIGNMENTS),
            project_names,
            "project_id",
            "inner",
        )
        .groupBy("project_name")
        .agg(
            total_hours().alias("total_hours"),
            F.count_distinct("employee_id").alias("employee_count"),
        )
        .filter(F.col("total_hours") > BUSY_HOURS_THRESHOLD)
    )
