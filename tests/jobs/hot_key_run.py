"""Runs every job in a session that treats small tables like huge ones, and records an event log.

Usage: python -m tests.jobs.hot_key_run INPUT_DIR WORK_DIR
"""

import sys
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowsteward.operators.admission import find_rejected_inserts
from rowsteward.operators.closure import transitive_closure
from rowsteward.plans.catalog import JOBS
from rowsteward.plans.staffing import stream_employee_upserts
from rowsteward.plans.staffing.tables import EMPLOYEE_CHANGES, EMPLOYEES
from rowsteward.schema import Unique
from rowsteward.session import build_session, map_concurrently
from tests.support import read_records, make_employee_change, write_parquet

JOB_PROPERTY = "rowsteward.job"
SMALL_BATCHES = 21
BATCH_ROWS = 100

# Nothing is small enough to broadcast, and a partition of a few kilobytes counts as oversized.
SCALED_DOWN_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.shuffle.compress": "false",
}


def role_that_is_hot_on_both_sides(spark: SparkSession) -> DataFrame:
    others = spark.range(1, 401)
    edges = others.selectExpr("id AS a", "0L AS b").union(
        others.selectExpr("0L", "-id")
    )
    return transitive_closure(edges, "a", "b")


def many_chains_of_inserts(spark: SparkSession) -> DataFrame:
    """Within each run of eight, a row shares one key with the row before and one with the next."""
    rows = spark.range(8000).selectExpr(
        "id", "id div 2 AS a", "(id + 1) div 2 + id div 8 AS b"
    )
    return find_rejected_inserts(
        rows, [Unique(name, [name]) for name in "ab"], "id", block_rows=10_000
    )


def deliver_small_batches(spark: SparkSession, input_dir: str, folder: Path) -> None:
    """Each delivery has new statements, and one late copy of the very first."""
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    spark.conf.set("parquet.page.row.count.limit", BATCH_ROWS)
    write_parquet(
        folder / "in/employees.parquet", EMPLOYEES, read_records(input_dir, "employees")
    )
    for batch in range(SMALL_BATCHES):
        numbers = [0, *range(batch * BATCH_ROWS, (batch + 1) * BATCH_ROWS)]
        feed = [
            make_employee_change(number, "update", number, status="Moved")
            for number in numbers
        ]
        write_parquet(
            folder / f"in/employee_changes.parquet/{batch}.parquet",
            EMPLOYEE_CHANGES,
            feed,
        )
        spark.sparkContext.setLocalProperty(JOB_PROPERTY, f"delivery {batch}")
        stream_employee_upserts(spark, folder / "in", folder / "out")


def main(input_dir: str, work_dir: str) -> None:
    events = Path(work_dir, "events")
    events.mkdir()
    logging = {
        "spark.checkpoint.dir": f"{work_dir}/checkpoints",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(events),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.scheduler.listenerbus.eventqueue.capacity": "1000000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    spark = build_session("local[*]", SCALED_DOWN_SETTINGS | logging)
    spark.sparkContext.setLogLevel("ERROR")
    runs = {name: partial(job, spark, input_dir) for name, job in JOBS.items()}
    for case in (role_that_is_hot_on_both_sides, many_chains_of_inserts):
        runs[case.__name__] = partial(case, spark)

    def run(name: str) -> None:
        spark.sparkContext.setLocalProperty(JOB_PROPERTY, name)
        runs[name]().write.format("noop").mode("append").save()

    map_concurrently(spark, run, runs)
    deliver_small_batches(spark, input_dir, Path(work_dir, "stream"))
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
