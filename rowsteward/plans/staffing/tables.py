"""Staffing table definitions and expressions shared across jobs."""

from pyspark.sql import Column, DataFrame

from rowsteward.functions.numbers import exact_sum
from rowsteward.operators.feeds import ChangeFeedSpec
from rowsteward.schema import Check, Field, ForeignKey, PrimaryKey, TableSpec

SALARY_DIGITS = 10

DEPARTMENTS = TableSpec(
    "departments",
    [
        Field("dept_id", "bigint"),
        Field("dept_name", "string"),
        Field("location", "string"),
        Field("budget", "bigint"),
        Field("head_emp_id", "bigint"),
    ],
    rules=[PrimaryKey("departments_key", ["dept_id"])],
    serial="dept_id",
)

# ``department`` is a free-text name and ``dept_id`` is a foreign key; they can be inconsistent.
EMPLOYEES = TableSpec(
    "employees",
    [
        Field("emp_id", "bigint"),
        Field("first_name", "string"),
        Field("last_name", "string"),
        Field("email", "string"),
        Field("department", "string"),
        Field("dept_id", "bigint"),
        Field("salary", f"decimal({SALARY_DIGITS},2)", default="40000"),
        Field("hire_date", "date"),
        Field("status", "string", default="'Active'"),
        Field("manager_id", "bigint"),
        Field("age", "int"),
    ],
    rules=[PrimaryKey("employees_key", ["emp_id"])],
    serial="emp_id",
)

PROJECTS = TableSpec(
    "projects",
    [
        Field("project_id", "bigint"),
        Field("project_name", "string"),
        Field("dept_id", "bigint"),
        Field("budget", "decimal(12,2)"),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("status", "string"),
    ],
    rules=[PrimaryKey("projects_key", ["project_id"])],
    serial="project_id",
)

ASSIGNMENTS = TableSpec(
    "assignments",
    [
        Field("assignment_id", "bigint"),
        Field("employee_id", "bigint"),
        Field("project_id", "bigint"),
        Field("hours_worked", "decimal(5,1)"),
        Field("assignment_date", "date"),
        Field("recorded_at", "timestamp_ntz"),
    ],
    rules=[PrimaryKey("assignments_key", ["assignment_id"])],
    serial="assignment_id",
)

EMPLOYEE_CHANGES = TableSpec(
    "employee_changes",
    [
        Field("change_no", "bigint"),
        Field("changed_at", "timestamp_ntz"),
        Field("op", "string"),
        Field("emp_id", "bigint"),
        Field("set_columns", "array<string>"),
        *(Field(column.name, column.type) for column in EMPLOYEES.fields[1:]),
    ],
)
EMPLOYEE_FEED = ChangeFeedSpec(key="emp_id", sequence="change_no")

STAFFING_TABLES = [DEPARTMENTS, EMPLOYEES, PROJECTS, ASSIGNMENTS]

AGE_RANGE = Check("age_range", "age BETWEEN 18 AND 65")
SALARY_POSITIVE = Check("salary_positive", "salary > 0")

# Foreign keys by child table. They are used to audit stored rows and are not enforced.
FOREIGN_KEYS = {
    "departments": [
        ForeignKey("departments.head_emp_id", ["head_emp_id"], "employees", ["emp_id"]),
    ],
    "employees": [
        ForeignKey("employees.dept_id", ["dept_id"], "departments", ["dept_id"]),
        ForeignKey("employees.manager_id", ["manager_id"], "employees", ["emp_id"]),
    ],
    "projects": [
        ForeignKey("projects.dept_id", ["dept_id"], "departments", ["dept_id"]),
    ],
    "assignments": [
        ForeignKey("assignments.employee_id", ["employee_id"], "employees", ["emp_id"]),
        ForeignKey(
            "assignments.project_id", ["project_id"], "projects", ["project_id"]
        ),
    ],
}


def derive_salary_type(
    employees: DataFrame, precision: int = SALARY_DIGITS, scale: int = 2
) -> str:
    """Return the decimal type for a salary-derived value, widened as much as ``salary`` was."""
    extra_precision = employees.schema["salary"].dataType.precision - SALARY_DIGITS
    return f"decimal({min(precision + max(extra_precision, 0), 38)},{scale})"


def total_hours(column: str = "hours_worked") -> Column:
    """Sum hours worked. Precision 18 is the highest that Spark can accumulate as a long."""
    return exact_sum(column, 18, 1).cast("decimal(20,1)")
