"""Tests for the views, exports and report tables that staffing jobs create."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowsteward.errors import ConflictError, SchemaMismatchError
from rowsteward.plans import payroll, staffing
from rowsteward.plans.staffing import runs
from rowsteward.plans.staffing.tables import EMPLOYEES
from rowsteward.sources.database import Database
from rowsteward.sources.tables import Version
from tests.support import (
    assert_matches_sql,
    to_multiset,
    index_by_key,
    session_settings,
    write_inputs,
    write_parquet,
)


@pytest.mark.parametrize(
    ("job", "view"),
    [
        (staffing.dept_dashboard, "dept_dashboard"),
        (staffing.dept_statistics, "dept_statistics"),
        (staffing.project_overview, "project_overview"),
        (staffing.employee_details_view, "employee_details"),
        (staffing.budget_approval_report, "high_budget_projects"),
        (payroll.salary_view_write_through, "employee_salaries"),
    ],
)
def test_result_is_registered_as_view(spark, small_dir, job, view):
    result_df = job(spark, small_dir)
    assert to_multiset(spark.table(view)) == to_multiset(
        result_df.select(spark.table(view).columns)
    )


def test_audience_views_restrict_columns_and_drop_temp_view(spark, small_dir):
    staffing.audience_views(spark, small_dir)
    assert spark.table("finance_employee_view").columns == [
        "emp_id",
        "emp_name",
        "salary",
    ]
    assert not spark.catalog.tableExists("temp_view")


def test_roster_export_is_sorted_across_files(spark, small_dir, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roster_df = staffing.department_roster_export(spark, small_dir, tmp_path)
    files = sorted(Path(tmp_path, "department_roster").rglob("*.parquet"))
    sort_numbers = [
        sort_no
        for file in files
        for sort_no in pq.read_table(file)["sort_no"].to_pylist()
    ]
    assert len(files) > 1 and sort_numbers == list(range(1, roster_df.count() + 1))


def test_applying_refresh_diff_reproduces_new_summary(spark, sample_dir, tmp_path):
    changes_df = staffing.dept_summary_refresh_diff(spark, sample_dir, tmp_path)
    database = Database(spark, sample_dir, tmp_path)
    measure_columns = changes_df.columns[2:]
    old_summary, new_summary = (
        index_by_key(version.read("working_dept_summary"), "dept_id", *measure_columns)
        for version in (database.after("store baseline summary"), database)
    )
    for dept_id, change_type, *measure_values in changes_df.collect():
        if change_type == "removed":
            del old_summary[dept_id]
        else:
            old_summary[dept_id] = tuple(measure_values)
    assert old_summary == new_summary


def test_report_run_writes_every_report(spark, small_dir, tmp_path):
    staffing.staffing_report_run(spark, small_dir, tmp_path)
    version = Version.newest(spark, tmp_path)
    for report in runs.REPORTS:
        assert_matches_sql(report, version.read(report.__name__), small_dir)


@pytest.mark.parametrize(
    "alter",
    [
        lambda table: table.drop_columns("age"),
        lambda table: table.append_column("extra", table["age"]),
        lambda table: table.drop_columns("age").append_column(
            "age", table["age"].cast(pa.int64())
        ),
    ],
    ids=["missing", "extra", "retyped"],
)
def test_report_run_rejects_schema_mismatch(spark, tmp_path, alter):
    input_dir = write_inputs(tmp_path)
    path = tmp_path / "employees.parquet"
    pq.write_table(alter(pq.read_table(path)), path)
    with pytest.raises(SchemaMismatchError):
        staffing.staffing_report_run(spark, input_dir)


def test_report_run_does_not_resume_on_changed_inputs(spark, tmp_path, monkeypatch):
    input_dir = write_inputs(tmp_path / "in")
    with monkeypatch.context() as patch:
        patch.setattr(runs, "REPORTS", [staffing.payroll_totals])
        staffing.staffing_report_run(spark, input_dir, tmp_path / "out")
    write_parquet(tmp_path / "in" / "employees.parquet", EMPLOYEES, [{"emp_id": 1}])
    with pytest.raises(ConflictError, match="employees"):
        staffing.staffing_report_run(spark, input_dir, tmp_path / "out")
    assert Version.newest(spark, tmp_path / "out").manifest.tables.keys() == {
        "payroll_totals"
    }
