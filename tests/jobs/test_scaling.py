"""Tests for job execution with broadcast joins disabled and a hot key in a third of the rows."""

import json
import re
import subprocess
import sys
from collections import defaultdict
from dataclasses import dataclass, field
from pathlib import Path

import pytest

from rowsteward.plans import staffing
from rowsteward.plans.catalog import JOBS
from tests.jobs.hot_key_run import BATCH_ROWS, JOB_PROPERTY, SMALL_BATCHES
from tests.support import INPUT_TABLES, read_records, write_parquet

FILES_PER_TABLE = 24
# Values assigned to every third row of each table to create skew.
HOT_VALUES = {
    "employees": {"department": "IT", "dept_id": 101, "manager_id": 1, "email": "same"},
    "projects": {"dept_id": 105, "project_name": "same"},
    "assignments": {"employee_id": 2, "project_id": 1},
    "employee_changes": {"emp_id": 2, "dept_id": 101, "email": "same"},
    "shop_customers": {"email": "same"},
    "shop_orders": {"customer_id": 1},
    "order_details": {"order_detail_id": 1, "order_id": 1, "product_id": 1},
    "campus_dump": {"table_name": "class_schedule", "line": "1" + "\t\\N" * 7},
    "db_objects": {"owner_role": "platform_owner"},
    "access_log": {"kind": "membership", "granted": "all_staff"},
}
# Tables that also simulate redelivery: duplicates of one row make up a third of all rows.
REDELIVERED = {
    "employee_changes": {"op": "insert"},
    "access_log": {"kind": "membership"},
}
# Stages that shuffle fewer rows than this are too small to measure skew.
MIN_STAGE_ROWS = 1000
MAX_TASK_SHARE = 0.25


@dataclass
class Execution:
    """A job's physical plans and its per-task shuffle read and write row counts, by stage."""

    plans: list[str] = field(default_factory=list)
    stages: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))
    written: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))
    scanned_rows: int = 0


def read_event_log(path: Path) -> dict[str, Execution]:
    executions = defaultdict(Execution)
    job_by_stage = {}
    job_by_query = {}
    plans = {}
    with path.open() as log_file:
        for event in map(json.loads, log_file):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_name = event["Properties"][JOB_PROPERTY]
                job_by_stage[event["Stage Info"]["Stage ID"]] = job_name
                job_by_query[event["Properties"].get("spark.sql.execution.id")] = (
                    job_name
                )
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                stage_id, metrics = event["Stage ID"], event["Task Metrics"]
                execution = executions[job_by_stage[stage_id]]
                execution.stages[stage_id].append(
                    metrics["Shuffle Read Metrics"]["Total Records Read"]
                )
                execution.written[stage_id].append(
                    metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
                    + metrics["Output Metrics"]["Records Written"]
                )
                execution.scanned_rows += metrics["Input Metrics"]["Records Read"]
            elif "physicalPlanDescription" in event:
                plans[str(event["executionId"])] = event["physicalPlanDescription"]
    for query_id in plans.keys() & job_by_query.keys():
        executions[job_by_query[query_id]].plans.append(plans[query_id])
    return executions


@pytest.fixture(scope="module")
def executions(spark, sample_dir, tmp_path_factory, pytestconfig):
    input_dir = tmp_path_factory.mktemp("hot")
    work_dir = tmp_path_factory.mktemp("work")
    for name, spec in INPUT_TABLES.items():
        records = read_records(sample_dir, name)
        for part in range(FILES_PER_TABLE):
            rows = records[part::FILES_PER_TABLE]
            for row in rows[::3]:
                row.update(HOT_VALUES.get(name, {}))
            if name in REDELIVERED:
                records[0].update(REDELIVERED[name])
                rows += [records[0]] * (len(rows) // 2)
            write_parquet(input_dir / f"{name}.parquet" / f"{part}.parquet", spec, rows)
    command = [sys.executable, "-m", "tests.jobs.hot_key_run", input_dir, work_dir]
    subprocess.run(command, cwd=pytestconfig.rootpath, check=True, timeout=1800)
    (log_path,) = (work_dir / "events").glob("local-*")
    return read_event_log(log_path)


@pytest.mark.parametrize("name", [*JOBS, "many_chains_of_inserts"])
def test_hot_key_does_not_skew_shuffle_reads(executions, name):
    assert executions[name].stages
    for rows_per_task in executions[name].stages.values():
        total_rows = sum(rows_per_task)
        assert (
            total_rows < MIN_STAGE_ROWS
            or max(rows_per_task) <= MAX_TASK_SHARE * total_rows
        )


def test_hot_role_join_output_is_distributed_across_tasks(executions):
    peak_stage_row_counts = max(
        executions["role_that_is_hot_on_both_sides"].written.values(), key=max
    )
    assert max(peak_stage_row_counts) <= MAX_TASK_SHARE * 400**2


def test_batch_scan_size_does_not_grow_with_history(executions):
    early_scan_rows, late_scan_rows = (
        executions[f"delivery {batch_id}"].scanned_rows
        for batch_id in (2, SMALL_BATCHES - 1)
    )
    assert (
        0
        < late_scan_rows
        <= early_scan_rows + BATCH_ROWS
        < SMALL_BATCHES * BATCH_ROWS / 2
    )


@pytest.mark.parametrize("name", JOBS)
def test_plans_avoid_broadcasts_cartesian_products_and_python_udfs(executions, name):
    assert executions[name].plans
    for plan in executions[name].plans:
        assert not re.findall(
            r"BroadcastExchange|NestedLoop|Cartesian|EvalPython", plan
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    staffing.well_paid_it_staff(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(department,IT), GreaterThan(salary,65000.00)" in plan
    assert "email" not in plan and "Exchange" not in plan
