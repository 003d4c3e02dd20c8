"""Resumable jobs that run over the entire staffing database."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.operators.joins import union_all
from rowsteward.plans import DEFAULT_AS_OF
from rowsteward.plans.staffing import people, totals
from rowsteward.plans.staffing.tables import (
    ASSIGNMENTS,
    EMPLOYEES,
    PROJECTS,
    STAFFING_TABLES,
)
from rowsteward.schema import Table
from rowsteward.sources.backups import back_up
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.pinning import pin_inputs, require_pinned_inputs

REPORT_INPUTS = [EMPLOYEES, PROJECTS, ASSIGNMENTS]
REPORTS = [
    people.salary_rank_with_hours,
    people.employee_directory,
    people.salary_and_tenure,
    people.employees_never_assigned,
    totals.department_pay_profile,
    totals.payroll_totals,
    totals.project_budget_summary,
    totals.project_hours_totals,
    totals.busy_projects,
]


def staffing_report_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the main staffing reports as separate tables and return their row counts.

    Inputs that do not match their declared schemas are rejected. Reports run concurrently, and a
    resumed run writes only the missing ones. No report is published if the input files have
    changed since the run started, so all reports reflect the same snapshot.
    """
    database = Database(spark, input_dir, output_dir)
    database.apply("pin inputs", pin_inputs, REPORT_INPUTS)
    database.apply_concurrently(
        {
            f"write {report.__name__}": partial(_write_report, report, as_of)
            for report in REPORTS
        }
    )
    return union_all(
        database.read(report.__name__).agg(
            F.lit(report.__name__).alias("report"), F.count("*").alias("row_count")
        )
        for report in REPORTS
    )


def _write_report(report: Callable[..., DataFrame], as_of: date, draft: Draft) -> None:
    options = {"as_of": as_of} if report is people.salary_and_tenure else {}
    draft.write(Table.of(report.__name__, report(draft.spark, draft.root, **options)))
    require_pinned_inputs(draft, REPORT_INPUTS)


def database_backup_clone(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the four staffing tables, verify each copy, and return the backup statistics.

    The backup is complete once its ``backup_contents`` table exists. To restore from it, pass its
    directory as the input of any job.
    """
    return back_up(Database(spark, input_dir, output_dir), STAFFING_TABLES)
