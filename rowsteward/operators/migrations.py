"""Schema migrations. Any number of actions collapse into one projection over the existing rows."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.errors import SchemaMismatchError
from rowsteward.functions.casts import assign, fits, try_assign
from rowsteward.functions.logic import first_matching_label
from rowsteward.operators.integrity import Parents, enforce
from rowsteward.schema import Check, Field, Rule, Table, TableSpec
from rowsteward.schema.types import BOUNDED_TEXT_KINDS, get_base_type, get_type_length


@dataclass(frozen=True)
class AddColumn:
    """Append a column, backfilling existing rows with its default (evaluated once) or null."""

    name: str
    type: str
    default: str | None = None


@dataclass(frozen=True)
class DropColumn:
    """Drop a column that no rule references."""

    name: str


@dataclass(frozen=True)
class ChangeType:
    """Widen or narrow a column's data type."""

    name: str
    type: str


@dataclass(frozen=True)
class SetDefault:
    """Change a column's default for future loads. Existing rows are unchanged."""

    name: str
    default: str | None


Action = AddColumn | DropColumn | ChangeType | SetDefault


def migrate(
    table: Table, actions: Sequence[Action], as_of: date | None = None
) -> Table:
    """Apply the actions in order. Writing the result fails if a value does not fit its new type."""
    for action in actions:
        table = _apply_action(table, action, as_of)
    return table


def dry_run_migration(
    table: Table, actions: Sequence[Action], as_of: date | None = None
) -> DataFrame:
    """Preview the result of :func:`migrate` without failing on invalid values.

    Values that do not fit their new type become null. ``blocking_column`` names the first such
    column in each row, and the ``old`` struct holds the original row.
    """
    diagnostic_cols = {
        "old": F.struct(*table.spec.columns),
        "blocking_column": F.lit(None).cast("string"),
    }
    table = table.with_rows(table.rows.withColumns(diagnostic_cols))
    for action in actions:
        if isinstance(action, ChangeType):
            value = F.col(action.name)
            blocking_col = first_matching_label(
                {action.name: ~fits(value, action.type)}
            )
            column_updates = {
                action.name: try_assign(value, action.type),
                "blocking_column": F.coalesce("blocking_column", blocking_col),
            }
            table = Table(
                _alter_spec(table.spec, action), table.rows.withColumns(column_updates)
            )
        else:
            table = _apply_action(table, action, as_of)
    return table.rows.select(*table.spec.columns, *diagnostic_cols)


def add_rules(
    table: Table, rules: Sequence[Rule], parents: Parents | None = None
) -> Table:
    """Return the table with ``rules`` added and enforcement enabled for all of its rules.

    Raises ``IntegrityError`` if an existing row violates a rule that was not previously enforced.
    """
    spec = replace(table.spec, rules=[*table.spec.rules, *rules], enforced=True)
    rules_to_validate = rules if table.spec.enforced else spec.rules
    enforce(Table(replace(spec, rules=rules_to_validate), table.rows), parents)
    return Table(spec, table.rows)


def can_fail_migration(spec: TableSpec, actions: Sequence[Action]) -> bool:
    """Return whether the actions could fail on existing values. Widening a text type is safe."""
    for action in actions:
        if isinstance(action, ChangeType):
            old_type = spec[action.name].type
            new_type = action.type
            both_bounded_text = {
                get_base_type(old_type),
                get_base_type(new_type),
            } <= BOUNDED_TEXT_KINDS
            if not both_bounded_text or get_type_length(new_type) < get_type_length(
                old_type
            ):
                return True
        spec = _alter_spec(spec, action)
    return False


def _apply_action(table: Table, action: Action, as_of: date | None) -> Table:
    spec = _alter_spec(table.spec, action)
    df = table.rows
    match action:
        case AddColumn(name):
            df = df.withColumn(name, spec[name].default_value(as_of))
        case DropColumn(name):
            df = df.drop(name)
        case ChangeType(name, data_type):
            df = df.withColumn(name, assign(F.col(name), data_type))
    return Table(spec, df)


def _alter_spec(spec: TableSpec, action: Action) -> TableSpec:
    match action:
        case AddColumn(name, data_type, default):
            if name in spec.columns:
                raise SchemaMismatchError(
                    f"table {spec.name} already has a column {name}"
                )
            return replace(spec, fields=[*spec.fields, Field(name, data_type, default)])
        case DropColumn(name):
            if name == spec.serial or any(
                _references_column(rule, name) for rule in spec.rules
            ):
                raise SchemaMismatchError(
                    f"a key or rule of table {spec.name} needs {name}"
                )
            return replace(
                spec, fields=[field for field in spec.fields if field != spec[name]]
            )
        case ChangeType(name, data_type):
            new_field = replace(spec[name], type=data_type)
        case SetDefault(name, default):
            new_field = replace(spec[name], default=default)
    return replace(
        spec, fields=[new_field if f.name == action.name else f for f in spec.fields]
    )


def _references_column(rule: Rule, column: str) -> bool:
    if isinstance(rule, Check):
        return (
            re.search(rf"\b{re.escape(column)}\b", rule.condition, re.IGNORECASE)
            is not None
        )
    return column in rule.columns
