"""Intermediate results persisted to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rowsteward.errors import RowstewardError
from rowsteward.session import is_local
from rowsteward.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_paths: ContextVar[list[str]] = ContextVar("intermediate results")


def scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RowstewardError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="rowsteward-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


@contextmanager
def freed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete the data materialized inside the block on exit. It must not be read afterwards."""
    paths: list[str] = []
    token = _cleanup_paths.set(paths)
    try:
        yield
    finally:
        _cleanup_paths.reset(token)
    # Cleanup is skipped on failure, because the exception may reference the data.
    for path in paths:
        files.remove_folder(spark, path)


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so that it is computed only once.

    Downstream joins are planned from the actual file sizes. This matters in loops, where the
    size estimate that a checkpoint inherits would be squared by every self-join. ``split_by``
    names a low-cardinality partition column; filters on it benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path, partitionBy=split_by)
    _cleanup_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of the DataFrame, preserving its partitioning and row order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_root(spark))
    return rows.checkpoint()
