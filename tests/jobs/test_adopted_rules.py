"""Tests that rule adoption matches sequential execution and that later jobs enforce the rules."""

from decimal import Decimal

import pytest

from rowsteward.errors import IntegrityError
from rowsteward.plans import payroll
from rowsteward.plans.staffing.tables import EMPLOYEES
from rowsteward.sources.tables import Version, read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    to_multiset,
    read_records,
    make_records,
    make_employee_change,
    values,
    write_inputs,
)

NEW_ROW = dict.fromkeys(EMPLOYEES.columns) | {
    "salary": Decimal(40000),
    "status": "Active",
}


def run_statements_sequentially(input_dir):
    """Apply the statements one at a time and return the outcomes and final employee rows."""
    valid_dept_ids = {
        None,
        *(row["dept_id"] for row in read_records(input_dir, "departments")),
    }
    existing_rows, changes = (
        read_records(input_dir, name) for name in ("employees", "employee_changes")
    )
    last_id = max(
        row["emp_id"] for row in existing_rows + changes if row["emp_id"] is not None
    )
    employees_by_id, emails, outcomes = {}, set(), []

    def upsert_if_valid(row):
        current_email = employees_by_id.get(row["emp_id"], NEW_ROW)["email"]
        violations = {
            "age_range": row["age"] is not None and not 18 <= row["age"] <= 65,
            "salary_positive": row["salary"] is not None and row["salary"] <= 0,
            "department_exists": row["dept_id"] not in valid_dept_ids,
            "email_unique": row["email"] in emails
            and row["email"] not in (None, current_email),
        }
        violated_rule = next(
            (name for name, is_violated in violations.items() if is_violated), None
        )
        if not violated_rule:
            employees_by_id[row["emp_id"]] = row
            emails.discard(current_email)
            emails.add(row["email"])
        return violated_rule

    for row in sorted(existing_rows, key=lambda row: row["emp_id"]):
        violated_rule = upsert_if_valid(row)
        outcomes.append(
            (
                "employees",
                row["emp_id"],
                "set_aside" if violated_rule else "kept",
                violated_rule,
            )
        )
    for change_no, change in sorted({row["change_no"]: row for row in changes}.items()):
        set_values = {
            c: change[c]
            for c in EMPLOYEES.columns[1:]
            if c in (change["set_columns"] or [])
        }
        if change["op"] == "update" and change["emp_id"] not in employees_by_id:
            outcomes.append(("employee_changes", change_no, "no_target", None))
        elif change["op"] == "update" or (change["op"], change["emp_id"]) == (
            "insert",
            None,
        ):
            violated_rule = upsert_if_valid(
                employees_by_id.get(change["emp_id"], NEW_ROW | {"emp_id": last_id + 1})
                | set_values
            )
            last_id += last_id + 1 in employees_by_id
            outcomes.append(
                (
                    "employee_changes",
                    change_no,
                    "refused" if violated_rule else "applied",
                    violated_rule,
                )
            )
    return outcomes, [row.values() for row in employees_by_id.values()]


@pytest.mark.parametrize("awkward", [False, True])
def test_rule_adoption_matches_sequential_execution(
    spark, sample_dir, tmp_path, awkward
):
    input_dir = (
        write_inputs(tmp_path / "in", **generate_edge_case_tables(seed=5))
        if awkward
        else sample_dir
    )
    expected_outcomes, expected_employees = run_statements_sequentially(input_dir)
    assert to_multiset(
        payroll.employee_rule_adoption(spark, input_dir, tmp_path / "out")
    ) == to_multiset(expected_outcomes)
    assert to_multiset(read_table(spark, tmp_path / "out", EMPLOYEES)) == to_multiset(
        expected_employees
    )


def test_downstream_job_does_not_commit_on_rule_violation(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in",
        departments=[{"dept_id": 1}],
        employees=make_records("emp_id dept_id", (1, 1)),
        employee_changes=[make_employee_change(1, age=12)],
    )
    adopted_dir = tmp_path / "adopted"
    downstream_dir = tmp_path / "later"
    payroll.employee_rule_adoption(spark, input_dir, adopted_dir)
    with pytest.raises(IntegrityError, match="age_range"):
        payroll.hire_intake(spark, adopted_dir, downstream_dir)
    with pytest.raises(IntegrityError, match="department_exists"):
        payroll.prune_departments_and_projects(spark, adopted_dir, downstream_dir)
    assert Version.newest(spark, downstream_dir).manifest.number == 0
    assert values(
        payroll.reassign_managers(spark, adopted_dir, downstream_dir), "emp_id"
    ) == [1]
