"""Management hierarchy queries, from direct managers to full reporting chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.text import full_name
from rowsteward.operators.hierarchies import aggregate_descendants, find_roots
from rowsteward.operators.joins import outer_join, union_all
from rowsteward.operators.subqueries import scalar_lookup, where_not_in
from rowsteward.plans.staffing.tables import DEPARTMENTS, EMPLOYEES
from rowsteward.sources.scratch import materialize
from rowsteward.sources.tables import read_table


def employee_managers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee with their direct manager, or nulls if no manager matches."""
    employees = read_table(spark, input_dir, EMPLOYEES)
    staff = employees.select("emp_id", full_name().alias("emp_name"), "manager_id")
    managers = employees.select(
        F.col("emp_id").alias("manager_emp_id"), full_name().alias("manager_name")
    )
    return outer_join(staff, managers, {"manager_id": "manager_emp_id"}, "left").drop(
        "manager_id"
    )


def individual_contributors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees with no direct reports."""
    employees = read_table(spark, input_dir, EMPLOYEES)
    staff = employees.select("emp_id", full_name().alias("full_name"), "department")
    return where_not_in(staff, "emp_id", employees.select("manager_id").dropna())


def leadership_roles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return everyone who is a department head, a manager or both.

    The two roles are stored in different tables and can get out of sync. Ids missing from the
    employees table are returned with a null name.
    """
    employees = read_table(spark, input_dir, EMPLOYEES)
    managers = _get_referenced_employee_ids(employees, "manager_id")
    heads = _get_referenced_employee_ids(
        read_table(spark, input_dir, DEPARTMENTS), "head_emp_id"
    )
    ids_by_role = {
        "head_and_manager": heads.intersect(managers),
        "head_only": heads.subtract(managers),
        "manager_only": managers.subtract(heads),
    }
    leaders = union_all(
        ids.withColumn("role", F.lit(role)) for role, ids in ids_by_role.items()
    )
    names = employees.withColumn("full_name", full_name())
    return scalar_lookup(leaders, names, "emp_id", "full_name")


def _get_referenced_employee_ids(df: DataFrame, column: str) -> DataFrame:
    return materialize(df.select(F.col(column).alias("emp_id")).dropna().distinct())


def management_chain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace each employee's reporting chain to a root, an unknown manager id or a cycle.

    ``chain_state`` is ``rooted``, ``broken`` or ``cyclic`` respectively; the last two indicate data
    that needs fixing. For acyclic chains, ``top_emp_id`` is the last employee reached and ``depth``
    is the number of hops to them.
    """
    chains = find_roots(read_table(spark, input_dir, EMPLOYEES), "emp_id", "manager_id")
    return chains.select(
        "emp_id",
        "chain_state",
        F.col("top").alias("top_emp_id"),
        F.col("depth").cast("int"),
    )


def manager_span_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each manager's direct report count, and total headcount and payroll at all levels.

    A manager's own salary is excluded, even if they are part of a cycle.
    """
    widened_salary = F.col("salary").cast("decimal(14,2)")
    employees = read_table(spark, input_dir, EMPLOYEES).withColumn(
        "salary", widened_salary
    )
    return aggregate_descendants(employees, "emp_id", "manager_id", "salary").select(
        "emp_id",
        F.col("children").alias("direct_reports"),
        F.col("descendants").alias("total_reports"),
        F.col("total").cast("decimal(24,2)").alias("total_salary"),
    )
