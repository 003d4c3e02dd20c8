"""Audits of uniqueness, referential integrity and row-level constraints in the staffing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.operators.integrity import audit, find_orphan_keys, find_duplicate_keys
from rowsteward.operators.joins import union_all
from rowsteward.plans.staffing.tables import (
    AGE_RANGE,
    ASSIGNMENTS,
    FOREIGN_KEYS,
    SALARY_POSITIVE,
    STAFFING_TABLES,
)
from rowsteward.schema import Check, ForeignKey, Unique, not_null, one_of
from rowsteward.sources.tables import read_table

ALLOWED_STATUSES = ["Active", "Inactive", "Terminated", "Senior", "Promoted"]

# Proposed constraints, keyed by table name.
PROPOSED_RULES = {
    "employees": [
        AGE_RANGE,
        SALARY_POSITIVE,
        not_null("email_not_null", "email"),
        Unique("email_unique", ["email"]),
        one_of("status_allowed", "status", ALLOWED_STATUSES),
        ForeignKey("department_exists", ["dept_id"], "departments", ["dept_id"]),
    ],
    "departments": [not_null("dept_name_not_null", "dept_name")],
    "projects": [Check("end_after_start", "end_date > start_date")],
}


def _read_staffing_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    return {spec.name: read_table(spark, input_dir, spec) for spec in STAFFING_TABLES}


def staffing_constraint_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows that violate each proposed constraint, and flag whether it can be added."""
    tables = _read_staffing_tables(spark, input_dir)
    audit_dfs = (
        audit(tables[name], rules, tables) for name, rules in PROPOSED_RULES.items()
    )
    return union_all(audit_dfs).withColumn("can_add", F.col("violations") == 0)


def orphan_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its row count."""
    tables = _read_staffing_tables(spark, input_dir)
    return union_all(
        find_orphan_keys(tables[child], rule, tables).select(
            F.lit(rule.name).alias("child_column"),
            F.col(rule.columns[0]).alias("missing_id"),
            "row_count",
        )
        for child, rules in FOREIGN_KEYS.items()
        for rule in rules
    )


def duplicate_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each combination of employee, project and date with more than one assignment."""
    return find_duplicate_keys(
        read_table(spark, input_dir, ASSIGNMENTS),
        ["employee_id", "project_id", "assignment_date"],
        F.min("assignment_id").alias("first_assignment_id"),
    )
