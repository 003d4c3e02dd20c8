from datetime import date

import pytest

from rowsteward.cli import main
from rowsteward.plans import staffing
from rowsteward.plans.catalog import JOBS
from rowsteward.sources.tables import read_table
from tests.support import to_multiset


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_prints_result(spark, small_dir, capsys):
    main(["payroll_totals", small_dir])
    assert "total_payroll" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "flags", "options"),
    [
        (
            staffing.salary_and_tenure,
            ["--as-of", "2031-05-06"],
            {"as_of": date(2031, 5, 6)},
        ),
        (staffing.top_paid_employees, ["--count", "7"], {"count": 7}),
        (staffing.dept_dashboard, ["--no-fan-out"], {"fan_out": False}),
    ],
)
def test_forwards_options_and_saves_result(
    spark, small_dir, tmp_path, job, flags, options
):
    output_path = str(tmp_path / "result")
    main([job.__name__, small_dir, *flags, "--save", output_path])
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        job(spark, small_dir, **options)
    )


def test_writes_to_output_dir(spark, small_dir, tmp_path):
    main(["purge_employee_records", small_dir, "--output-dir", str(tmp_path)])
    assert not read_table(spark, tmp_path, "deleted_employees").isEmpty()


def test_error_prints_message_and_exits_nonzero(spark, small_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["purge_employee_records", small_dir, "--output-dir", small_dir])
    assert exc_info.value.code == 1
    assert "both input and output" in capsys.readouterr().err
