"""Bulk inserts, updates and deletes, implemented as table transformations.

Each operator returns the new table and the affected rows, which a step of a
:class:`~rowsteward.sources.database.Database` then publishes. Both are lazily evaluated, so
materialize any expensive input if both will be written.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.functions.casts import assign
from rowsteward.functions.logic import is_true
from rowsteward.operators.joins import (
    JoinKeys,
    lookup_join,
    union_all,
    where_not_exists,
    where_referenced,
    where_unreferenced,
)
from rowsteward.operators.ordering import Order, number_rows_with_next_start
from rowsteward.schema import Table, TableSpec


@dataclass(frozen=True)
class Change:
    """The table after a change, and the rows that were inserted, updated or deleted.

    ``affected`` retains any helper columns from the input. After an update it contains the new
    values, with the original row in the struct column ``old``.
    """

    table: Table
    affected: DataFrame

    @property
    def delta(self) -> Table:
        """The affected rows with the new table spec. After an insert, these are the rows to append."""
        return self.table.with_rows(self.affected)


def is_provided(provided_col: str, column: str) -> Column:
    """Check whether the array column ``provided_col`` contains ``column``; false for a null array."""
    return is_true(F.array_contains(provided_col, column))


def conform_to_schema(
    df: DataFrame,
    spec: TableSpec,
    provided_col: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Cast provided columns to the table's types and fill omitted columns with their defaults.

    A column is omitted if it is missing from ``df`` or, per row, from the array column
    ``provided_col``. Explicit nulls are preserved.
    """
    input_types = dict(df.dtypes)
    values = {}
    for field in spec.fields:
        if field.name not in input_types:
            values[field.name] = field.default_value(as_of)
            continue
        value = F.col(field.name)
        if input_types[field.name] != field.type:
            value = assign(value, field.type)
        if provided_col:
            value = F.when(is_provided(provided_col, field.name), value).otherwise(
                field.default_value(as_of)
            )
        values[field.name] = value
    return df.withColumns(values)


def insert(
    table: Table,
    df: DataFrame,
    order: Order = (),
    reserved: DataFrame | None = None,
    as_of: date | None = None,
) -> Change:
    """Insert rows, matching columns by name and using defaults for omitted columns.

    If the serial column is missing, consecutive ids are assigned in ``order``. They start above
    every existing or previously issued id, and above those in the same column of ``reserved``.
    """
    spec = table.spec
    if spec.serial and spec.serial not in df.columns:
        first_id = (_get_id_high_water_mark(table, reserved) or 0) + 1
        df, next_id = number_rows_with_next_start(
            df, order or df.columns, spec.serial, first_id
        )
        spec = replace(spec, last_id=next_id - 1)
    inserted_df = conform_to_schema(df, spec, as_of=as_of)
    combined_df = table.rows.select(spec.columns).union(
        inserted_df.select(spec.columns)
    )
    return Change(Table(spec, combined_df), inserted_df)


def with_remaining_rows(table: Table, remaining_df: DataFrame) -> Table:
    """Replace the table's rows, recording the id high-water mark so deleted ids are not reused."""
    spec = table.spec
    return Table(
        replace(spec, last_id=_get_id_high_water_mark(table)) if spec.serial else spec,
        remaining_df,
    )


def _get_id_high_water_mark(
    table: Table, reserved: DataFrame | None = None
) -> int | None:
    serial_col = table.spec.serial
    ids_df = union_all(
        df.select(serial_col) for df in (table.rows, reserved) if df is not None
    )
    max_ids = ids_df.agg(F.max(serial_col)).first()[0], table.spec.last_id
    return max((max_id for max_id in max_ids if max_id is not None), default=None)


def insert_if_absent(
    table: Table,
    df: DataFrame,
    key: JoinKeys,
    order: Order = (),
    reserved: DataFrame | None = None,
    as_of: date | None = None,
) -> Change:
    """:func:`insert` the rows whose ``key`` is not in the table. Null keys are always inserted."""
    return insert(table, where_not_exists(df, table.rows, key), order, reserved, as_of)


def update(
    table: Table, values: Mapping[str, Column], where: Column | None = None
) -> Change:
    """Update the rows matching ``where``, evaluating all values against the original row."""
    spec, df = table.spec, table.rows
    condition = F.lit(True) if where is None else where
    new_values = {
        name: assign(value, spec[name].type) for name, value in values.items()
    }
    update_exprs = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    return Change(
        table.with_rows(df.withColumns(update_exprs).select(spec.columns)),
        df.filter(condition).withColumns(new_values | {"old": F.struct(*spec.columns)}),
    )


def patch(table: Table, patches_df: DataFrame, key: str) -> Change:
    """Update rows by key from ``patches_df``, including null values. Patch keys must be unique."""
    columns = [name for name in patches_df.columns if name != key]
    packed_df = patches_df.select(key, F.struct(*columns).alias("_patch"))
    change = update(
        table.with_rows(lookup_join(table.rows, packed_df, key)),
        {name: F.col("_patch")[name] for name in columns},
        where=F.col("_patch").isNotNull(),
    )
    return replace(change, affected=change.affected.drop("_patch"))


def delete(table: Table, where: Column) -> Change:
    """Delete the rows matching ``where``. Rows for which the condition is null are kept."""
    remaining_df = table.rows.filter(~is_true(where)).select(table.spec.columns)
    return Change(with_remaining_rows(table, remaining_df), table.rows.filter(where))


def delete_by_keys(table: Table, keys_df: DataFrame, on: JoinKeys) -> Change:
    """Delete the rows that match ``keys_df``, which must contain distinct keys."""
    remaining_df = lookup_join(table.rows, keys_df, on, "left_anti")
    return Change(
        with_remaining_rows(table, remaining_df),
        lookup_join(table.rows, keys_df, on, "left_semi"),
    )


def delete_unreferenced(table: Table, child_df: DataFrame, on: JoinKeys) -> Change:
    """Delete the rows whose unique key is not referenced by ``child_df``."""
    remaining_df = where_referenced(table.rows, child_df, on)
    return Change(
        with_remaining_rows(table, remaining_df),
        where_unreferenced(table.rows, child_df, on),
    )


def empty_like(table: Table, name: str) -> Table:
    """Create an empty table with the same columns and types, but no defaults, rules or id counter."""
    fields = [replace(field, default=None) for field in table.spec.fields]
    return Table.empty(table.rows.sparkSession, TableSpec(name, fields))


def move_rows(source: Table, target: Table, where: Column) -> tuple[Change, Change]:
    """Move matching rows from ``source`` to ``target`` and return the delete and insert changes."""
    deletion = delete(source, where)
    return deletion, insert(target, deletion.affected)
