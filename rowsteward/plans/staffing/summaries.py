"""Materialized views over the staffing tables, and the jobs that refresh them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.logic import is_true
from rowsteward.operators import materialized
from rowsteward.operators.materialized import MaterializedView
from rowsteward.plans.staffing.hiring import ingest_hires
from rowsteward.plans.staffing.tables import DEPARTMENTS, EMPLOYEES, PROJECTS
from rowsteward.sources.database import Database, Draft

# The summary is defined over the Cartesian product of each department's employees and projects.
# Multiplying each side's sum by the other side's count gives the same totals without join fan-out.
DEPT_SUMMARY = MaterializedView(
    "dept_summary",
    """
    SELECT dept_id,
           dept_name,
           coalesce(staff.size, 0) AS total_employees,
           CAST(coalesce(staff.total, 0) * coalesce(work.size, 1) AS decimal(38,2))
               AS total_salaries,
           coalesce(work.size, 0) AS total_projects,
           CAST(coalesce(work.total, 0) * coalesce(staff.size, 1) AS decimal(38,2))
               AS total_project_budget
    FROM {departments}
    LEFT JOIN (SELECT dept_id, count(*) AS size, sum(salary) AS total
               FROM {employees} GROUP BY dept_id) AS staff USING (dept_id)
    LEFT JOIN (SELECT dept_id, count(*) AS size, sum(budget) AS total
               FROM {projects} GROUP BY dept_id) AS work USING (dept_id)
    """,
    key=["dept_id"],
)

WORKING_DEPT_SUMMARY = MaterializedView(
    "working_dept_summary",
    f"SELECT * FROM ({DEPT_SUMMARY.query}) WHERE total_projects > 0",
    key=["dept_id"],
)

# Rebalancing departments lets Spark split skewed partitions when one owns many of the projects.
PROJECT_STATS = MaterializedView(
    "project_stats",
    """
    WITH staffed AS (
        SELECT /*+ REBALANCE */ dept_id, dept_name, headcount
        FROM {departments}
        LEFT JOIN (SELECT dept_id, count(*) AS headcount
                   FROM {employees} GROUP BY dept_id) USING (dept_id)
    )
    SELECT project_name, budget, dept_name, coalesce(sum(headcount), 0) AS employee_count
    FROM {projects} LEFT JOIN staffed USING (dept_id)
    GROUP BY project_name, budget, dept_name
    """,
)


def _read_source_tables(draft: Draft) -> dict[str, DataFrame]:
    return {spec.name: draft.read(spec) for spec in (DEPARTMENTS, EMPLOYEES, PROJECTS)}


def refresh_summary(draft: Draft, name: str) -> None:
    """Recompute a materialized view from its stored definition and the current staffing tables."""
    materialized.refresh(draft, name, **_read_source_tables(draft))


def dept_summary_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the department summary, ingest new hires, and run a full refresh.

    ``stale_employees`` is the headcount that readers saw between the ingestion and the refresh.
    """
    database = Database(spark, input_dir, output_dir)
    database.apply("define dept_summary", materialized.define, DEPT_SUMMARY)
    database.apply("fill dept_summary", refresh_summary, DEPT_SUMMARY.name)
    ingest_hires(database, input_dir)
    refreshed = database.apply(
        "refresh dept_summary", refresh_summary, DEPT_SUMMARY.name
    )

    stale = materialized.read(
        database.before("refresh dept_summary"), DEPT_SUMMARY.name
    ).select("dept_id", "dept_name", F.col("total_employees").alias("stale_employees"))
    return stale.join(
        materialized.read(refreshed, DEPT_SUMMARY.name).drop("dept_name"), "dept_id"
    )


def dept_summary_refresh_diff(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    baseline: date = date(2025, 1, 1),
    ended_before: date = date(2023, 1, 1),
) -> DataFrame:
    """Refresh the summary of departments with projects and return the diff.

    The baseline view covers employees hired and projects started before ``baseline``. The
    refreshed view covers all employees, and all projects except those that ended before
    ``ended_before``.
    """
    database = Database(spark, input_dir, output_dir)
    database.apply("store baseline summary", _store_baseline, baseline)
    version = database.apply(
        "refresh baseline summary", _refresh_baseline, ended_before
    )
    return version.read("working_dept_summary_changes").drop("dept_name")


def _store_baseline(draft: Draft, baseline: date) -> None:
    sources = _read_source_tables(draft)
    sources["employees"] = sources["employees"].filter(F.col("hire_date") < baseline)
    sources["projects"] = sources["projects"].filter(F.col("start_date") < baseline)
    materialized.define(draft, WORKING_DEPT_SUMMARY)
    materialized.refresh(draft, WORKING_DEPT_SUMMARY.name, **sources)


def _refresh_baseline(draft: Draft, ended_before: date) -> None:
    sources = _read_source_tables(draft)
    sources["projects"] = sources["projects"].filter(
        ~is_true(F.col("end_date") < ended_before)
    )
    changes = materialized.refresh_with_changes(
        draft, WORKING_DEPT_SUMMARY.name, **sources
    )
    draft.write(working_dept_summary_changes=changes)


def project_stats_deferred(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the ``project_stats`` materialized view with no data, then refresh to populate it.

    The view reports each project's department headcount. Reads before the first refresh fail.
    """
    database = Database(spark, input_dir, output_dir)
    database.apply("define project_stats", materialized.define, PROJECT_STATS)
    version = database.apply("fill project_stats", refresh_summary, PROJECT_STATS.name)
    return materialized.read(version, PROJECT_STATS.name)
