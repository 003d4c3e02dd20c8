"""Tests for rerunning jobs, reusing output directories and chaining job outputs."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rowsteward.errors import ConflictError, SchemaMismatchError
from rowsteward.operators import materialized
from rowsteward.plans import DEFAULT_AS_OF, campus, payroll, shop, staffing
from rowsteward.plans.campus.tables import STUDENTS
from rowsteward.plans.shop.loading import load_batch
from rowsteward.plans.shop.tables import SHOP_TABLES
from rowsteward.plans.staffing.tables import EMPLOYEES
from rowsteward.sources.database import Database
from rowsteward.sources.tables import Version, read_table
from tests.support import (
    to_multiset,
    index_by_key,
    make_records,
    make_employee_change,
    values,
    write_inputs,
)


def test_hire_intake_processes_appended_feed_incrementally(spark, tmp_path):
    for last_change_no in (1, 2):
        feed = [
            make_employee_change(change_no, age=change_no)
            for change_no in range(1, last_change_no + 1)
        ]
        input_dir = write_inputs(tmp_path / "in", employee_changes=feed)
        assert values(
            payroll.hire_intake(spark, input_dir, tmp_path / "out"), "change_no"
        ) == [last_change_no]
    assert payroll.hire_intake(spark, tmp_path / "out", tmp_path / "next").isEmpty()
    assert index_by_key(
        read_table(spark, tmp_path / "next", EMPLOYEES), "emp_id", "age"
    ) == {1: 1, 2: 2}


@pytest.mark.parametrize(
    "removal",
    [
        payroll.archive_inactive_employees,
        payroll.purge_employee_records,
        payroll.employee_changes_merge,
    ],
)
def test_removed_employee_id_is_not_reused(spark, tmp_path, removal):
    input_dir = write_inputs(
        tmp_path / "in",
        employees=make_records("emp_id status", (1, "Active"), (2, "Inactive")),
        employee_changes=[make_employee_change(1, "delete", 2)],
    )
    removal(spark, input_dir, tmp_path / "out")
    assert 2 not in values(read_table(spark, tmp_path / "out", EMPLOYEES), "emp_id")
    next_feed_dir = write_inputs(
        tmp_path / "feed", employee_changes=[make_employee_change(2)]
    )
    hires_df = payroll.hire_intake(spark, tmp_path / "out", feed_dir=next_feed_dir)
    assert values(hires_df, "emp_id") == [3]


def test_resume_with_different_options_raises_conflict(spark, tmp_path):
    job_dirs = write_inputs(tmp_path / "in"), tmp_path / "out"
    shop.customer_cascade_delete(spark, *job_dirs)
    with pytest.raises(ConflictError, match="2024-01-01"):
        shop.customer_cascade_delete(
            spark, *job_dirs, registered_until=date(2024, 1, 1)
        )


def test_summary_refresh_handles_already_ingested_hires(spark, tmp_path):
    tables = {
        "departments": [{"dept_id": 1}],
        "employee_changes": [make_employee_change(1, dept_id=1)],
    }
    job_dirs = write_inputs(tmp_path / "in", **tables), tmp_path / "out"
    payroll.hire_intake(spark, *job_dirs)
    summary_df = staffing.dept_summary_refresh(spark, *job_dirs)
    assert index_by_key(
        summary_df, "dept_id", "stale_employees", "total_employees"
    ) == {1: (1, 1)}


def test_missing_input_column_raises_schema_mismatch(spark, tmp_path):
    input_dir = write_inputs(tmp_path)
    path = tmp_path / "employees.parquet"
    pq.write_table(pq.read_table(path).rename_columns({"salary": "pay"}), path)
    for job in (payroll.department_budget_reset, staffing.payroll_totals):
        with pytest.raises(SchemaMismatchError, match="salary"):
            job(spark, input_dir)


def test_reports_and_archive_accept_widened_salary_precision(spark, tmp_path):
    max_salary = Decimal("99999999.99")
    raised_salary = Decimal("109999999.99")
    input_dir = write_inputs(
        tmp_path / "in",
        employees=[{"emp_id": 1, "salary": max_salary}],
        employee_changes=[make_employee_change(1, "update", 1, status="Inactive")],
    )
    output_dir = tmp_path / "out"
    payroll.archive_inactive_employees(spark, input_dir, output_dir)
    payroll.snapshot_before_raise(spark, input_dir, output_dir)
    assert values(staffing.department_pay_profile(spark, output_dir), "avg_salary") == [
        raised_salary
    ]
    assert values(staffing.salary_and_tenure(spark, output_dir), "annual_salary") == [
        12 * raised_salary
    ]
    payroll.employee_changes_merge(spark, input_dir, output_dir)
    archived_df = payroll.archive_inactive_employees(spark, output_dir)
    assert index_by_key(archived_df, "stored_in", "salary") == {
        "employee_archive": raised_salary
    }


def test_period_close_propagates_tables_and_summary_downstream(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in",
        departments=[{"dept_id": 1}],
        employees=make_records(
            "emp_id dept_id status", (1, 1, "Active"), (8, 1, "Inactive")
        ),
        projects=make_records(
            "project_id end_date", (1, date(2022, 12, 31)), (2, None)
        ),
        employee_changes=[
            make_employee_change(1, "delete", 1),
            make_employee_change(2, dept_id=1),
        ],
    )
    payroll.staffing_period_close(spark, input_dir, tmp_path / "closed")
    payroll.reassign_managers(spark, tmp_path / "closed", tmp_path / "later")
    downstream_version = Version.newest(spark, tmp_path / "later")
    assert values(downstream_version.read("employees"), "emp_id") == [9]
    assert values(downstream_version.read("employee_archive"), "emp_id") == [8]
    assert values(downstream_version.read("projects"), "project_id") == [2]
    assert values(
        materialized.read(downstream_version, "dept_summary"), "total_salaries"
    ) == [40000]


def test_quarantine_replay_applies_new_defaults_and_recovers_rows_once(spark, tmp_path):
    def make_student_line(key, phone="1"):
        return "\t".join([key, *["\\D"] * 3, phone, *["\\D"] * 5])

    # Synthetic lines: valid, too long before the migration (twice), default key, and unrecoverable.
    lines = [
        make_student_line("5"),
        *[make_student_line("7", "1" * 16)] * 2,
        make_student_line("\\D"),
        make_student_line("\\N"),
    ]
    dump = make_records(
        "line_no table_name line",
        *((n, "students", line) for n, line in enumerate(lines))
    )
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    campus.campus_quarantine_replay(
        spark, write_inputs(tmp_path / "in", campus_dump=dump), first_dir
    )
    students_df = read_table(spark, first_dir, STUDENTS)
    assert index_by_key(students_df, "student_id", "gpa") == {5: None, 7: 0, 8: 0}
    assert values(students_df, "student_status") == ["ACTIVE"] * 3
    quarantined = index_by_key(
        read_table(spark, first_dir, "campus_quarantine"), "line_no", "verdict"
    )
    assert quarantined == {2: "duplicate_key", 4: "bad_value"}

    assert values(
        campus.campus_quarantine_replay(spark, first_dir, second_dir), "verdict"
    ) == ["bad_value"]
    assert to_multiset(read_table(spark, second_dir, STUDENTS)) == to_multiset(
        students_df
    )
    assert Version.newest(spark, second_dir).locate(STUDENTS).spec.last_id == 8


def test_incremental_shop_batch_is_validated_against_loaded_tables(spark, tmp_path):
    columns = "row_no customer_id name email"
    first_dir = write_inputs(
        tmp_path / "first", shop_customers=make_records(columns, (1, 1, "A", "a"))
    )
    incoming_records = make_records(
        columns, (2, 1, "B", "b"), (3, 3, "C", "a"), (4, 4, "D", "d")
    )
    second_dir = write_inputs(tmp_path / "second", shop_customers=incoming_records)
    shop.shop_constrained_load(spark, first_dir, tmp_path / "loaded")

    batch = {spec.name: read_table(spark, second_dir, spec) for spec in SHOP_TABLES}
    database = Database(spark, tmp_path / "loaded")
    run_date = date(2026, 3, 1)
    version = database.apply("load March", load_batch, batch, 2, run_date)
    verdicts = index_by_key(
        version.read("shop_customers_batch_quarantine"), "row_no", "verdict"
    )
    assert verdicts == {2: "key_stored", 3: "email_stored"}
    customers = index_by_key(
        version.read("shop_customers"), "name", "registration_date"
    )
    assert customers == {"A": DEFAULT_AS_OF, "D": run_date}
