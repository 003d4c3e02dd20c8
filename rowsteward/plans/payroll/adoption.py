"""Add constraints to the employee table when existing rows may violate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.logic import first_matching_label
from rowsteward.operators.changes import delete_by_keys, insert
from rowsteward.operators.claims import find_rejected_claims
from rowsteward.operators.feeds import INSERT, UPDATE, apply_updates
from rowsteward.operators.integrity import find_rejections
from rowsteward.operators.joins import union_all, with_parent_flag
from rowsteward.operators.migrations import add_rules
from rowsteward.plans.staffing.hiring import HIRED_STATEMENTS, exclude_stored_hires
from rowsteward.plans.staffing.tables import (
    AGE_RANGE,
    DEPARTMENTS,
    EMPLOYEE_CHANGES,
    EMPLOYEE_FEED,
    EMPLOYEES,
    SALARY_POSITIVE,
)
from rowsteward.schema import ForeignKey, Table, Unique
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.scratch import materialize

EMAIL_UNIQUE = Unique("email_unique", ["email"])
NEW_RULES = [
    AGE_RANGE,
    SALARY_POSITIVE,
    ForeignKey("department_exists", ["dept_id"], "departments", ["dept_id"]),
    EMAIL_UNIQUE,
]


def employee_rule_adoption(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid employee rows, add the new constraints and enforce them on the feed.

    The constraints check age and salary ranges, the department foreign key and email uniqueness
    (the lowest id is kept among duplicates). They are stored with the table, so no later job can
    publish a change that violates them. The feed's updates and hires are then applied as if run
    sequentially. A violation is marked ``refused``, and an unmatched update ``no_target``.

    Returns every existing employee and each of these statements with its outcome and first
    violated rule. Rejected rows are written to ``set_aside_employees`` and ``refused_statements``.
    """
    database = Database(spark, input_dir, output_dir)
    rules_version = database.apply("adopt employee rules", _adopt_rules)
    final_version = database.apply("run statements under the rules", _run_statements)
    valid = rules_version.read(EMPLOYEES).withColumn("outcome", F.lit("kept"))
    invalid = rules_version.read("set_aside_employees").withColumn(
        "outcome", F.lit("set_aside")
    )
    sources = {
        EMPLOYEES.name: (union_all([valid, invalid]), "emp_id"),
        EMPLOYEE_CHANGES.name: (final_version.read("statement_outcomes"), "change_no"),
    }
    return union_all(
        df.select(
            F.lit(name).alias("source_table"),
            F.col(key).alias("source_id"),
            "outcome",
            "rule_name",
        )
        for name, (df, key) in sources.items()
    )


def _adopt_rules(draft: Draft) -> None:
    employees = draft.table(EMPLOYEES)
    parents = {DEPARTMENTS.name: draft.read(DEPARTMENTS)}
    violations = find_rejections(employees.rows, NEW_RULES, "emp_id", parents).toDF(
        "emp_id", "rule_name"
    )
    draft.write(
        delete_by_keys(employees, violations, "emp_id").table,
        set_aside_employees=employees.rows.join(violations, "emp_id"),
    )
    missing_rules = [rule for rule in NEW_RULES if rule not in employees.spec.rules]
    draft.declare(add_rules(draft.table(EMPLOYEES), missing_rules, parents).spec)
    draft.vouch_for(EMPLOYEES.name)


def _run_statements(draft: Draft) -> None:
    employees = draft.table(EMPLOYEES)
    changes = draft.read(EMPLOYEE_CHANGES)
    feed = EMPLOYEE_FEED
    writes = feed.statements(
        changes.filter(feed.is_a(UPDATE) | F.isnull("emp_id")), INSERT, UPDATE
    )
    with_defaults = feed.inserted_rows(
        exclude_stored_hires(draft, writes), employees.spec
    )
    # Each rule covers one column and existing values already satisfy it, so an update only needs
    # its assigned values validated. Unassigned columns are set to null, which passes every rule.
    values = {
        column: F.when(feed.is_a(INSERT) | feed.updates(column), F.col(column))
        for column in employees.spec.columns
        if column != feed.key
    }
    flagged = with_parent_flag(
        with_defaults.withColumns(values), employees.rows, feed.key, "runs"
    )
    statements = materialize(
        flagged.withColumn("runs", F.col("runs") | feed.is_a(INSERT))
    )

    violations = _find_rule_violations(draft, employees, statements.filter("runs"))
    outcomes = {"no_target": ~F.col("runs"), "refused": F.isnotnull("rule_name")}
    results = statements.join(violations, feed.sequence, "left")
    results = results.withColumn(
        "outcome", first_matching_label(outcomes, "applied")
    ).drop("runs")
    accepted = results.filter("outcome = 'applied'")
    hires = accepted.filter(feed.is_a(INSERT)).drop(feed.key)
    insert_result = insert(employees, hires, [feed.sequence], reserved=changes)
    draft.append(Table(HIRED_STATEMENTS, insert_result.affected))
    draft.write(
        apply_updates(insert_result.table, accepted.filter(feed.is_a(UPDATE)), feed),
        refused_statements=results.filter("outcome = 'refused'").drop("outcome"),
        statement_outcomes=results.select(feed.sequence, "outcome", "rule_name"),
    )


def _find_rule_violations(
    draft: Draft, employees: Table, statements: DataFrame
) -> DataFrame:
    """Return ``change_no`` and ``rule_name`` for statements that violate a table constraint."""
    spec, feed = employees.spec, EMPLOYEE_FEED
    row_level_rules = [rule for rule in spec.rules if not isinstance(rule, Unique)]
    invalid = find_rejections(
        statements, row_level_rules, feed.sequence, draft.parents(spec)
    )
    email_writes = (
        statements.filter(feed.is_a(INSERT) | feed.updates("email"))
        .join(invalid, feed.sequence, "left_anti")
        .select(feed.key, "email", feed.sequence)
    )
    email_conflicts = find_rejected_claims(
        employees.rows.select(feed.key, "email").toDF("owner", "value"),
        email_writes.toDF("owner", "value", "sequence"),
    )
    violations = invalid.union(
        email_conflicts.withColumn("verdict", F.lit(EMAIL_UNIQUE.name))
    )
    return violations.toDF(feed.sequence, "rule_name")
