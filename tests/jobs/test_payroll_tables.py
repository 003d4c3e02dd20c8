"""Tests for the tables that payroll jobs write in addition to their returned results."""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from rowsteward.plans import payroll, staffing
from rowsteward.plans.staffing.tables import DEPARTMENTS, EMPLOYEES, PROJECTS
from rowsteward.sources.tables import read_table
from tests.support import (
    to_multiset,
    index_by_key,
    make_employee_change,
    values,
    write_inputs,
)


@pytest.fixture
def before(spark, small_dir):
    return partial(read_table, spark, small_dir)


@pytest.fixture
def after(spark, tmp_path):
    return partial(read_table, spark, tmp_path / "out")


@pytest.fixture
def run(spark, small_dir, tmp_path):
    return lambda job, input_dir=small_dir, **options: job(
        spark, input_dir, tmp_path / "out", **options
    )


def test_hires_are_written_with_returned_ids(run, before, after):
    hires_df = run(payroll.hire_intake)
    inserted_df = after(EMPLOYEES).exceptAll(before(EMPLOYEES))
    assert after(EMPLOYEES).count() == before(EMPLOYEES).count() + hires_df.count()
    assert index_by_key(inserted_df, "emp_id", "salary") == index_by_key(
        hires_df, "emp_id", "salary"
    )


def test_hire_id_sequence_continues_after_deleted_ids(run, after, tmp_path):
    feed = [
        make_employee_change(1, status="Terminated"),
        make_employee_change(2, "delete", emp_id=50),
    ]
    january_dir = write_inputs(tmp_path / "january", employee_changes=feed)
    february_dir = write_inputs(
        tmp_path / "february", employee_changes=[make_employee_change(3)]
    )
    assert values(run(payroll.hire_intake, january_dir), "emp_id") == [51]
    run(payroll.purge_employee_records, january_dir)
    assert values(
        run(payroll.hire_intake, january_dir, feed_dir=february_dir), "emp_id"
    ) == [52]
    assert values(run(payroll.hire_intake, january_dir), "emp_id") == [51]
    assert values(after(EMPLOYEES), "emp_id") == [52]


def test_hire_if_absent_assigns_unused_ids(run, before, after):
    inserted_count = run(payroll.hire_if_absent).count()
    assert (
        len(index_by_key(after(EMPLOYEES), "emp_id", "status"))
        == before(EMPLOYEES).count() + inserted_count
    )


@pytest.mark.parametrize(("age", "stored_ids"), [(30, [1, 7, 8]), (17, [1])])
def test_batch_append_is_atomic(run, after, tmp_path, age, stored_ids):
    name_fields = {"first_name": "A", "last_name": "B"}
    feed = [
        make_employee_change(1, **name_fields, age=age),
        make_employee_change(2, emp_id=7, **name_fields),
    ]
    input_dir = write_inputs(
        tmp_path / "in", employees=[{"emp_id": 1}], employee_changes=feed
    )
    violations = run(payroll.employee_insert_validation, input_dir).collect()
    assert violations == ([] if age == 30 else [(1, "age_range")])
    assert values(after(EMPLOYEES), "emp_id") == stored_ids


def test_merge_quarantines_skipped_and_rejected_changes(run, after, tmp_path):
    feed = [
        make_employee_change(1, emp_id=1),
        make_employee_change(2, "delete", 1),
        make_employee_change(3, emp_id=1, age=30),
        make_employee_change(4, "UPDATE", 1),
        make_employee_change(5),
    ]
    input_dir = write_inputs(
        tmp_path / "in", employees=[{"emp_id": 1}], employee_changes=feed * 2
    )
    assert index_by_key(
        run(payroll.employee_changes_merge, input_dir), "emp_id", "age"
    ) == {1: 30}
    reasons = index_by_key(after("rejected_changes"), "change_no", "reason")
    assert reasons == {1: "key_present", 4: "unknown_op", 5: "missing_key"}


@pytest.mark.parametrize(
    ("job", "spec", "column"),
    [
        (payroll.raise_by_department_budget, EMPLOYEES, "salary"),
        (payroll.reassign_managers, EMPLOYEES, "manager_id"),
        (payroll.department_budget_reset, DEPARTMENTS, "budget"),
        (payroll.extend_project_deadlines, PROJECTS, "end_date"),
    ],
    ids=["raise", "managers", "budgets", "deadlines"],
)
def test_update_writes_only_returned_changes(run, before, after, job, spec, column):
    key_column = spec.serial
    updates = index_by_key(run(job), key_column, f"new_{column}")
    assert (
        index_by_key(after(spec), key_column, column)
        == index_by_key(before(spec), key_column, column) | updates
    )
    assert to_multiset(after(spec).drop(column)) == to_multiset(
        before(spec).drop(column)
    )


def test_pay_review_writes_latest_change_per_employee(run, before, after):
    expected = index_by_key(before(EMPLOYEES), "emp_id", "salary", "status")
    changes_df = run(payroll.pay_review_changes)
    for update_name in ("senior", "sales", "it"):
        update_df = changes_df.filter(F.col("update_name") == update_name)
        expected |= index_by_key(update_df, "emp_id", "new_salary", "new_status")
    assert index_by_key(after(EMPLOYEES), "emp_id", "salary", "status") == expected


def test_ambiguous_department_names_are_reported(run, after, tmp_path):
    departments = [
        {"dept_id": n, "dept_name": name} for n, name in enumerate([*"AAB", None, None])
    ]
    run(
        payroll.raise_by_department_budget,
        write_inputs(tmp_path / "in", departments=departments),
    )
    assert after("ambiguous_department_names").collect() == [("A", 2)]


def test_snapshot_preserves_full_rows_before_raise(run, before, after):
    run(payroll.snapshot_before_raise)
    assert to_multiset(after("it_snapshot")) == to_multiset(
        before(EMPLOYEES).filter("department = 'IT'")
    )
    assert after(EMPLOYEES).count() == before(EMPLOYEES).count()


@pytest.mark.parametrize(
    ("job", "spec", "elsewhere"),
    [
        (payroll.purge_employee_records, EMPLOYEES, "deleted_employees"),
        (payroll.archive_inactive_employees, EMPLOYEES, "employee_archive"),
        (payroll.prune_departments_and_projects, DEPARTMENTS, "deleted_departments"),
        (payroll.prune_departments_and_projects, PROJECTS, "deleted_projects"),
    ],
    ids=["purge", "archive", "departments", "projects"],
)
def test_retained_and_removed_rows_reconcile_with_input(
    run, before, after, job, spec, elsewhere
):
    run(job)
    removed_rows = to_multiset(after(elsewhere).select(spec.columns))
    assert removed_rows and to_multiset(after(spec)) + removed_rows == to_multiset(
        before(spec)
    )


def test_maintenance_run_writes_all_tables(run, after, tmp_path):
    hire_date = date(2024, 1, 1)
    end_date = date(2026, 1, 1)
    managers = [
        {"emp_id": n, "salary": Decimal(80000), "hire_date": hire_date}
        for n in range(4)
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        employees=[
            *managers,
            {
                "emp_id": 5,
                "salary": Decimal(40000),
                "status": "Inactive",
                "department": "IT",
            },
            {
                "emp_id": 6,
                "salary": Decimal(100),
                "status": "Inactive",
                "hire_date": hire_date,
            },
            {"emp_id": 7, "salary": Decimal(1000), "status": "Terminated"},
            {"emp_id": 8},
        ],
        departments=[
            {"dept_id": n, "dept_name": name, "budget": 1}
            for n, name in enumerate(["Management", "Junior", "IT", "Idle"])
        ],
        projects=[
            {
                "project_id": 0,
                "dept_id": 0,
                "budget": Decimal(60000),
                "end_date": end_date,
            },
            {
                "project_id": 1,
                "dept_id": 1,
                "budget": Decimal(60000),
                "end_date": end_date,
            },
            {"project_id": 2, "dept_id": 2, "end_date": date(2022, 12, 31)},
        ],
    )
    run(payroll.payroll_maintenance_run, input_dir)
    assert index_by_key(after(EMPLOYEES), "emp_id", "salary") == dict.fromkeys(
        range(4), 96800
    )
    assert index_by_key(after("employee_archive"), "emp_id", "salary") == {5: 46200}
    assert index_by_key(after("it_snapshot"), "emp_id", "salary") == {5: 40000}
    assert index_by_key(after(DEPARTMENTS), "dept_id", "budget") == {
        0: 105600,
        1: 1320,
        2: None,
    }
    assert index_by_key(after(PROJECTS), "project_id", "end_date") == {
        0: end_date + timedelta(30),
        1: end_date,
    }
    assert values(after("deleted_projects"), "project_id") == [2]
    reasons = index_by_key(after("deleted_employees"), "emp_id", "reason")
    assert reasons == {6: "unplaced_recent", 7: "terminated", 8: "incomplete"}


def test_rerun_returns_original_result_after_other_jobs(run):
    purged_rows = to_multiset(run(payroll.purge_employee_records))
    run(payroll.payroll_maintenance_run)
    assert to_multiset(run(payroll.purge_employee_records)) == purged_rows


def test_reports_read_output_of_chained_jobs(spark, run, after, tmp_path):
    run(payroll.snapshot_before_raise)
    run(payroll.hire_intake)
    merged_count = run(payroll.employee_changes_merge).count()
    removed_count = run(payroll.purge_employee_records).count()
    assert (
        staffing.employee_directory(spark, tmp_path / "out").count()
        == merged_count - removed_count
    )
