"""Staffing period-close pipeline, in which each job reads the previous job's output."""

from pyspark.sql import DataFrame, SparkSession

from rowsteward.operators import materialized
from rowsteward.plans.payroll import policy
from rowsteward.plans.payroll.cleanup import archive_inactive_employees
from rowsteward.plans.payroll.feed import employee_changes_merge
from rowsteward.plans.payroll.hires import hire_intake
from rowsteward.plans.staffing.summaries import DEPT_SUMMARY, refresh_summary
from rowsteward.plans.staffing.tables import PROJECTS
from rowsteward.sources import scratch
from rowsteward.sources.database import Database, Draft

CLOSING_JOBS = [employee_changes_merge, archive_inactive_employees, hire_intake]
MEASURES = ["employees", "salaries", "projects", "project_budget"]


def staffing_period_close(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the merge, archive, hire and project cleanup steps, then refresh the department summary.

    The summary is materialized first and stays stale until the end. Returns each department's
    measures before (``stale_``) and after (``total_``) the refresh. Intermediate jobs publish to
    directories under ``stages``; all final tables can be read by name from ``output_dir``.
    """
    root = output_dir or scratch.new_scratch_path(spark, "database")
    initial_db = Database(spark, input_dir, f"{root}/stages/summary")
    stage_dir = initial_db.apply("store dept_summary", _store_summary).root
    for job in CLOSING_JOBS:
        source_dir = stage_dir
        stage_dir = f"{root}/stages/{job.__name__}"
        job(spark, source_dir, stage_dir)

    final_db = Database(spark, stage_dir, root)
    name = DEPT_SUMMARY.name
    stale = materialized.read(
        final_db.apply("delete ended projects", _delete_ended), name
    )
    refreshed = materialized.read(
        final_db.apply("close dept_summary", refresh_summary, name), name
    )
    return stale.selectExpr(
        "dept_id", *(f"total_{m} AS stale_{m}" for m in MEASURES)
    ).join(refreshed.drop("dept_name"), "dept_id")


def _store_summary(draft: Draft) -> None:
    materialized.define(draft, DEPT_SUMMARY)
    refresh_summary(draft, DEPT_SUMMARY.name)


def _delete_ended(draft: Draft) -> None:
    delete_result = policy.delete_ended_projects(draft.table(PROJECTS))
    draft.write(delete_result.table, deleted_projects=delete_result.affected)
