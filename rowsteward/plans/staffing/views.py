"""Staffing reports registered as temporary views in the Spark session."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.logic import first_matching_label
from rowsteward.functions.numbers import exact_sum, zero_if_null, rounded_ratio
from rowsteward.functions.text import full_name
from rowsteward.operators.joins import lookup_join, union_all
from rowsteward.operators.migrations import AddColumn, migrate
from rowsteward.operators.ordering import number_rows
from rowsteward.operators.rollups import ChildAggregation, roll_up
from rowsteward.operators.views import publish_view
from rowsteward.plans import DEFAULT_AS_OF
from rowsteward.plans.staffing.tables import DEPARTMENTS, EMPLOYEES, PROJECTS
from rowsteward.schema import NOW
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.tables import read_table

HR_DEPT_ID = 102


def dept_dashboard(
    spark: SparkSession, input_dir: str, fan_out: bool = True
) -> DataFrame:
    """Publish headcount, salary, project and budget metrics by department name and location.

    By default, the metrics reflect the join fan-out between a department's employees and projects:
    each budget is counted once per employee and each salary once per project. Pass
    ``fan_out=False`` to count each once. ``active_projects`` counts projects of any status.
    """
    salary_aggs = {"payroll": exact_sum("salary", 24, 2), "salaries": F.count("salary")}
    budget_aggs = {"project_budget": exact_sum("budget", 26, 2)}
    departments = roll_up(
        read_table(spark, input_dir, DEPARTMENTS),
        "dept_id",
        ChildAggregation(
            read_table(spark, input_dir, EMPLOYEES), "employees", salary_aggs
        ),
        ChildAggregation(
            read_table(spark, input_dir, PROJECTS), "projects", budget_aggs
        ),
        fan_out=fan_out,
    )
    headcount = F.sum("employees")
    budget = F.sum("project_budget")
    avg_salary = rounded_ratio(F.sum("payroll"), F.sum("salaries"))
    budget_per_employee = rounded_ratio(budget, headcount)
    dashboard = departments.groupBy("dept_name", "location").agg(
        headcount.alias("employee_count"),
        zero_if_null(avg_salary).cast("decimal(12,2)").alias("avg_salary"),
        F.sum("projects").alias("active_projects"),
        budget.cast("decimal(38,2)").alias("total_project_budget"),
        zero_if_null(budget_per_employee)
        .cast("decimal(38,2)")
        .alias("budget_per_employee"),
    )
    return publish_view("dept_dashboard", dashboard)


def dept_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish headcount and average, max and min salary by department name. Nulls become zero."""
    dept_aggregates = (
        read_table(spark, input_dir, EMPLOYEES)
        .groupBy("dept_id")
        .agg(
            F.count("*").alias("employees"),
            F.count("salary").alias("salaries"),
            F.sum("salary").alias("payroll"),
            F.max("salary").alias("highest"),
            F.min("salary").alias("lowest"),
        )
    )
    avg_salary = F.try_divide(F.sum("payroll").cast("decimal(22,2)"), F.sum("salaries"))
    statistics = (
        read_table(spark, input_dir, DEPARTMENTS)
        .join(dept_aggregates, "dept_id", "left")
        .groupBy("dept_name")
        .agg(
            zero_if_null(F.sum("employees")).alias("employee_count"),
            zero_if_null(avg_salary.cast("double")).alias("avg_salary"),
            zero_if_null(F.max("highest")).alias("max_salary"),
            zero_if_null(F.min("lowest")).alias("min_salary"),
        )
    )
    return publish_view("dept_statistics", statistics)


def project_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish projects with their department's name, location and headcount (``team_size``).

    Projects with the same name, budget, department name and location are grouped into one row,
    and their team sizes are summed.
    """
    departments = roll_up(
        read_table(spark, input_dir, DEPARTMENTS).select(
            "dept_id", "dept_name", "location"
        ),
        "dept_id",
        ChildAggregation(read_table(spark, input_dir, EMPLOYEES), "employees"),
    )
    overview = (
        lookup_join(read_table(spark, input_dir, PROJECTS), departments, "dept_id")
        .groupBy("project_name", "budget", "dept_name", "location")
        .agg(zero_if_null(F.sum("employees")).alias("team_size"))
    )
    return publish_view("project_overview", overview)


def employee_details_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Create the ``employee_details`` view, then replace it with one that adds a salary grade."""
    employees = read_table(spark, input_dir, EMPLOYEES)
    departments = read_table(spark, input_dir, DEPARTMENTS)
    details = lookup_join(employees, departments, "dept_id", "inner").select(
        "emp_id", full_name().alias("emp_name"), "salary", "dept_name", "location"
    )
    publish_view("employee_details", details)
    salary = F.col("salary")
    grade = first_matching_label(
        {"high": salary > 60000, "medium": salary > 50000}, "Standard"
    )
    return publish_view("employee_details", details.withColumn("salary_grade", grade))


def audience_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish a row- and column-restricted view per audience and return the union of the views.

    Columns that a view omits are null in the union. ``temp_view`` is dropped after it is read.
    """
    staff = read_table(spark, input_dir, EMPLOYEES).withColumn("emp_name", full_name())
    joined = lookup_join(
        staff, read_table(spark, input_dir, DEPARTMENTS), "dept_id", "inner"
    )
    salary = F.col("salary")
    common = ["emp_id", "emp_name", "salary"]
    views = {
        "hr_employee_view": staff.filter(F.col("dept_id") == HR_DEPT_ID).select(
            *common, "dept_id"
        ),
        "finance_employee_view": staff.select(*common),
        "high_earners": joined.filter(salary > 55000).select(*common, "dept_name"),
        "temp_view": staff.filter(salary < 50000).select(*common, "dept_id"),
    }
    combined = union_all(
        publish_view(name, df).select(F.lit(name).alias("view_name"), "*")
        for name, df in views.items()
    )
    spark.catalog.dropTempView("temp_view")
    return combined


def budget_approval_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Add ``created_date`` to all projects, then rank those with a budget above 75000.

    The report includes each project's approval tier and is published as the
    ``high_budget_projects`` view.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("add created_date", _add_created_date, as_of)
    budget = F.col("budget")
    tiers = {
        "Critical Review Required": budget > 150000,
        "Management Approval Needed": budget > 100000,
    }
    depts = version.read(DEPARTMENTS).select("dept_id", "dept_name")
    projects = lookup_join(
        version.read(PROJECTS).filter(budget > 75000), depts, "dept_id", "inner"
    )
    report = projects.select(
        "project_id",
        "project_name",
        "budget",
        "dept_name",
        "created_date",
        first_matching_label(tiers, "Standard Process").alias("approval_status"),
    )
    ranked = number_rows(report, [budget.desc(), "project_id"], "sort_no")
    return publish_view("high_budget_projects", ranked)


def _add_created_date(draft: Draft, as_of: date) -> None:
    migration = AddColumn("created_date", "timestamp_ntz", default=NOW)
    draft.write(migrate(draft.table(PROJECTS), [migration], as_of))
