"""Deletes with ON DELETE CASCADE and ON DELETE RESTRICT foreign key semantics."""

from collections.abc import Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column

from rowsteward.errors import IntegrityError
from rowsteward.operators.changes import Change, delete, delete_by_keys
from rowsteward.operators.joins import union_all, where_exists
from rowsteward.schema import ForeignKey, Table
from rowsteward.sources.scratch import materialize


def cascade_delete(
    tables: Sequence[Table], root_name: str, where: Column
) -> dict[str, Change]:
    """Delete matching rows from table ``root_name`` and return the change for each affected table.

    A child row is deleted if it references a deleted row through a cascading foreign key. If a
    remaining row references a deleted row through a restricting foreign key, the whole delete
    fails with :class:`IntegrityError`. Cascades must not form a cycle.
    """
    tables_by_name = {table.spec.name: table for table in tables}
    dependencies = {
        name: {
            fk.parent
            for fk in _get_foreign_keys(table, "cascade")
            if fk.parent in tables_by_name
        }
        for name, table in tables_by_name.items()
    }
    changes = {root_name: delete(tables_by_name[root_name], where)}
    for name in TopologicalSorter(dependencies).static_order():
        table, deleted_dfs = tables_by_name[name], []
        for fk in _get_foreign_keys(table, "cascade"):
            if fk.parent in changes:
                # Materialize the keys so that each level does not recompute the upstream joins.
                keys_df = (
                    changes[fk.parent].affected.select(*fk.parent_columns).distinct()
                )
                change = delete_by_keys(table, materialize(keys_df), fk.on)
                table = change.table
                deleted_dfs.append(change.affected)
        if deleted_dfs:
            changes[name] = Change(table, union_all(deleted_dfs))
    for name, table in tables_by_name.items():
        _raise_if_restricted(changes[name].table if name in changes else table, changes)
    return changes


def _raise_if_restricted(table: Table, changes: dict[str, Change]) -> None:
    for fk in _get_foreign_keys(table, "restrict"):
        if fk.parent in changes:
            violations_df = where_exists(table.rows, changes[fk.parent].affected, fk.on)
            if not violations_df.isEmpty():
                message = (
                    f"{table.spec.name} still refers to rows deleted from {fk.parent}"
                )
                raise IntegrityError(message, violations_df)


def _get_foreign_keys(table: Table, on_delete: str) -> list[ForeignKey]:
    foreign_keys = (rule for rule in table.spec.rules if isinstance(rule, ForeignKey))
    return [fk for fk in foreign_keys if fk.on_delete == on_delete]
