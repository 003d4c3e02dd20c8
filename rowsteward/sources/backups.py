"""Full database backups with checksum verification."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.errors import CopyMismatchError
from rowsteward.functions.numbers import exact_sum, zero_if_null
from rowsteward.schema import Table, TableSpec
from rowsteward.schema.types import INTEGER_KINDS
from rowsteward.session import map_concurrently
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.literals import literal_rows

CONTENTS_TABLE = "backup_contents"


def back_up(backup: Database, tables: Sequence[TableSpec]) -> DataFrame:
    """Copy tables and their specs from the input of ``backup`` to its output.

    Each table is copied in a separate step and published only if the copy matches its source.
    ``backup_contents`` is written last to mark the backup as complete. Returns that table, with
    one row per copied table holding its ``row_count``, ``key_sum`` and ``null_cells``.
    """
    backup.apply_concurrently(
        {f"copy {spec.name}": partial(_copy_table, spec=spec) for spec in tables}
    )
    backup.apply("complete backup", _write_contents, [spec.name for spec in tables])
    return backup.read(CONTENTS_TABLE)


def measure(rows: DataFrame) -> dict[str, int]:
    """Compute order-independent table statistics in a single scan, without shuffling the rows.

    ``key_sum`` is the sum of the first column if it has an integer type. ``checksum`` is the sum
    of the row hashes. Spark's hash skips nulls, so per-column null flags are hashed as well.
    """
    key, key_type = rows.dtypes[0]
    null_flags = [F.isnull(column).cast("int") for column in rows.columns]
    row_stats = rows.select(
        (F.col(key) if key_type in INTEGER_KINDS else F.lit(0)).alias("key"),
        sum(null_flags).alias("nulls"),
        F.xxhash64(*rows.columns, *null_flags).alias("hash"),
    )
    table_stats = row_stats.agg(
        F.count("*").alias("row_count"),
        zero_if_null(exact_sum("key", 38, 0)).alias("key_sum"),
        zero_if_null(F.sum("nulls")).alias("null_cells"),
        zero_if_null(exact_sum("hash", 38, 0)).alias("checksum"),
    )
    return {name: int(value) for name, value in table_stats.first().asDict().items()}


def _copy_table(draft: Draft, spec: TableSpec) -> None:
    source = draft.table(spec)
    draft.write(source)
    draft.require_layout(spec)
    expected, actual = map_concurrently(
        draft.spark, measure, [source.rows, draft.read(spec)]
    )
    if actual != expected:
        raise CopyMismatchError(
            f"the copy of {spec.name} has {actual} instead of {expected}"
        )
    draft.set_note(_stats_note_key(spec.name), actual)


def _write_contents(draft: Draft, names: Sequence[str]) -> None:
    dtypes = {"row_count": "bigint", "key_sum": "decimal(38,0)", "null_cells": "bigint"}
    entries = [
        (name, *(Decimal(draft.note(_stats_note_key(name))[stat]) for stat in dtypes))
        for name in names
    ]
    contents = literal_rows(draft.spark, entries, {"table_name": "string"} | dtypes)
    draft.write(Table.of(CONTENTS_TABLE, contents))


def _stats_note_key(name: str) -> str:
    return f"figures of {name}"
