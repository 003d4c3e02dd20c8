"""Joins of employees and projects to departments, including unmatched rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.logic import ascending, explode_matching_labels
from rowsteward.functions.text import full_name
from rowsteward.operators.joins import lookup_join, outer_join, find_unmatched_rows
from rowsteward.operators.ordering import number_rows
from rowsteward.operators.pairs import natural_join, cross_join_small, salted_join
from rowsteward.plans.staffing.tables import DEPARTMENTS, EMPLOYEES, PROJECTS
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.tables import Version, read_table

EMPLOYEE_DEPT_JOIN_KEYS = {"emp_dept": "dept_id"}
PROJECT_DEPT_JOIN_KEYS = {"project_dept": "dept_id"}
ROSTER_ORDER = ["dept_name", "emp_name", "dept_id", "emp_id", "project_id"]


def _select_employee_columns(employees: DataFrame) -> DataFrame:
    emp_name = full_name().alias("emp_name")
    emp_dept = F.col("dept_id").alias("emp_dept")
    return employees.select("emp_id", emp_name, emp_dept, "salary")


def _select_project_columns(projects: DataFrame) -> DataFrame:
    project_dept = F.col("dept_id").alias("project_dept")
    return projects.select("project_id", "project_name", project_dept, "budget")


def _read_employees_and_departments(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    employees = read_table(spark, input_dir, EMPLOYEES)
    return _select_employee_columns(employees), read_table(
        spark, input_dir, DEPARTMENTS
    )


def _select_with_both_dept_ids(joined: DataFrame) -> DataFrame:
    matched_dept_id = F.col("dept_id").alias("dept_dept")
    return joined.select("emp_id", "emp_name", "emp_dept", matched_dept_id, "dept_name")


def employee_department_natural(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join employees to departments on all shared column names (a natural join)."""
    version = Version.newest(spark, input_dir)
    return natural_join(
        version.read_as_found(EMPLOYEES), version.read_as_found(DEPARTMENTS)
    ).select(
        "emp_id", "dept_id", full_name().alias("emp_name"), "dept_name", "location"
    )


def employees_with_department(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join employees to departments, keeping the department ID from both sides."""
    employees, departments = _read_employees_and_departments(spark, input_dir)
    return _select_with_both_dept_ids(
        outer_join(employees, departments, EMPLOYEE_DEPT_JOIN_KEYS, "left")
    )


def departments_with_staff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every department with its employees. A department with none appears once."""
    employees, departments = _read_employees_and_departments(spark, input_dir)
    joined = outer_join(employees, departments, EMPLOYEE_DEPT_JOIN_KEYS, "right")
    return joined.select("dept_id", "emp_id", "dept_name", "emp_name")


def staff_department_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the full outer join of employees and departments."""
    employees, departments = _read_employees_and_departments(spark, input_dir)
    return _select_with_both_dept_ids(
        outer_join(employees, departments, EMPLOYEE_DEPT_JOIN_KEYS, "full")
    )


def unmatched_staff_and_departments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees without a department and departments without employees."""
    employees, departments = _read_employees_and_departments(spark, input_dir)
    labels = "Employees without department", "Department without employees"
    return find_unmatched_rows(
        employees, departments, EMPLOYEE_DEPT_JOIN_KEYS, "record_status", labels
    ).select("emp_id", "dept_id", "record_status", "emp_name", "dept_name")


def department_project_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the full outer join of departments and projects."""
    projects = _select_project_columns(read_table(spark, input_dir, PROJECTS))
    departments = read_table(spark, input_dir, DEPARTMENTS).select(
        "dept_id", "dept_name"
    )
    return outer_join(projects, departments, PROJECT_DEPT_JOIN_KEYS, "full").select(
        "dept_id", "project_id", "dept_name", "project_name", "budget"
    )


def building_staff_lists(
    spark: SparkSession, input_dir: str, building: str = "Building A"
) -> DataFrame:
    """Build two lists from a single join: all employees, and only those in ``building``.

    In both lists, the department name is populated only for employees in that building.
    """
    employees, departments = _read_employees_and_departments(spark, input_dir)
    building_departments = departments.filter(F.col("location") == building)
    list_conditions = {
        "all_staff": F.lit(True),
        "building_only": F.col("dept_id").isNotNull(),
    }
    return outer_join(
        employees, building_departments, EMPLOYEE_DEPT_JOIN_KEYS, "left"
    ).select(
        explode_matching_labels(list_conditions).alias("list_name"),
        "emp_id",
        "emp_name",
        "dept_name",
        "salary",
    )


def employee_location_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross join employees with locations for planning, flagging each current location."""
    employees, departments = _read_employees_and_departments(spark, input_dir)
    dept_locations = departments.select("dept_id", F.col("location").alias("home"))
    locations = departments.select("location").dropna().distinct()
    return cross_join_small(
        lookup_join(employees, dept_locations, EMPLOYEE_DEPT_JOIN_KEYS), locations
    ).select(
        "emp_id",
        "location",
        "emp_name",
        F.equal_null("home", "location").alias("is_current"),
    )


def employee_project_options(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair each employee with every project in their department as a candidate assignment."""
    employees, departments = _read_employees_and_departments(spark, input_dir)
    projects = read_table(spark, input_dir, PROJECTS).drop("budget")
    dept_projects = lookup_join(projects, departments, "dept_id", "inner").select(
        "dept_id", "dept_name", "project_id", "project_name"
    )
    employees = employees.select(
        "emp_id", "emp_name", F.col("emp_dept").alias("dept_id")
    )
    return salted_join(employees, dept_projects, ["dept_id"]).select(
        "emp_id", "project_id", "emp_name", "dept_name", "project_name"
    )


def department_roster_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a sorted roster of every employee-project combination in each department.

    A department with no employees or no projects gets nulls for that side. Rows are written to
    the ``department_roster`` table's files in ``sort_no`` order.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("export roster", _export_roster)
    return version.read("department_roster")


def _export_roster(draft: Draft) -> None:
    departments = draft.read(DEPARTMENTS).select("dept_id", "dept_name")
    employees = _select_employee_columns(draft.read(EMPLOYEES))
    projects = _select_project_columns(draft.read(PROJECTS))
    employees = outer_join(
        employees, departments.select("dept_id"), EMPLOYEE_DEPT_JOIN_KEYS, "right"
    )
    projects = outer_join(projects, departments, PROJECT_DEPT_JOIN_KEYS, "right")
    columns = ["dept_id", "emp_id", "project_id", "dept_name"]
    columns += ["emp_name", "salary", "project_name", "budget"]
    combinations = salted_join(employees, projects, ["dept_id"]).select(columns)
    roster = number_rows(
        combinations, [ascending(name) for name in ROSTER_ORDER], "sort_no"
    )
    draft.write(department_roster=roster.select("sort_no", *columns))
