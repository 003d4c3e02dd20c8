"""Merge a change feed of single-row statements into a table in bulk, as if applied sequentially.

Per-key history is never replayed. A key's final state depends only on its last delete, the first
insert after that, and the last update of each column. All three are aggregates, so skewed keys are
partially aggregated before the shuffle, and arrival order does not matter.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.functions.logic import first_matching_label, is_true
from rowsteward.operators.changes import (
    with_remaining_rows,
    conform_to_schema,
    is_provided,
)
from rowsteward.operators.joins import (
    clear_output_partitioning,
    lookup_join,
    union_all,
    with_parent_flag,
)
from rowsteward.operators.ordering import (
    first_per_key,
    last_per_key,
    with_preceding_aggregate,
)
from rowsteward.schema import Table, TableSpec

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


@dataclass(frozen=True)
class ChangeFeedSpec:
    """Names of a change feed's control columns. All other columns match the target table.

    ``sequence`` orders the statements; rows with the same sequence number are duplicates. ``given``
    lists the columns a statement provides; the rest are treated as omitted regardless of value.
    """

    key: str
    sequence: str
    op: str = "op"
    given: str = "set_columns"

    def is_a(self, *ops: str) -> Column:
        return F.col(self.op).isin(*ops)

    def updates(self, column: str) -> Column:
        return self.is_a(UPDATE) & is_provided(self.given, column)

    def is_keyed_statement(self) -> Column:
        """Check whether a statement is an insert, update or delete with a non-null key."""
        return self.is_a(INSERT, UPDATE, DELETE) & F.col(self.key).isNotNull()

    def statements(self, changes_df: DataFrame, *ops: str) -> DataFrame:
        """Return the statements matching ``ops``, deduplicated by sequence number."""
        return changes_df.filter(self.is_a(*ops)).dropDuplicates([self.sequence])

    def inserted_rows(self, inserts_df: DataFrame, spec: TableSpec) -> DataFrame:
        """Convert insert statements to table rows, using defaults for omitted columns."""
        provided_with_key = F.array_append(F.coalesce(self.given, F.array()), self.key)
        return conform_to_schema(
            inserts_df.withColumn(self.given, provided_with_key), spec, self.given
        )

    def last_updates(self, changes_df: DataFrame, column: str) -> DataFrame:
        """Return the value from the latest update to ``column`` for each key."""
        sets_column = self.updates(column) & F.col(self.key).isNotNull()
        updates_df = changes_df.filter(sets_column).select(
            self.key, self.sequence, column
        )
        return last_per_key(updates_df, [self.key], self.sequence).drop(self.sequence)


def merge(table: Table, changes_df: DataFrame, feed: ChangeFeedSpec) -> Table:
    """Apply all inserts, updates and deletes with a non-null key and return the new table.

    An insert applies only if its key does not exist at that point, and an update or delete only if
    it does. A deleted key can be reinserted and retains none of its previous values.
    """
    changes_df = changes_df.filter(feed.is_keyed_statement())
    summary_df = summarize_changes(changes_df, table.spec, feed)
    inserts_df = changes_df.filter(feed.is_a(INSERT))
    return with_remaining_rows(
        table, apply_change_summaries(table, summary_df, inserts_df, feed).rows
    )


def apply_updates(table: Table, updates_df: DataFrame, feed: ChangeFeedSpec) -> Table:
    """Like :func:`merge`, but for an update-only feed whose keys are all known to exist."""
    values = {
        column: F.when(F.isnull(last_set(column)), F.col(column)).otherwise(
            F.col(last_set(column))["value"]
        )
        for column in _value_columns(table.spec, feed)
        if column in updates_df.columns
    }
    update_spec = replace(table.spec, fields=[table.spec[column] for column in values])
    df = table.rows.join(
        summarize_changes(updates_df, update_spec, feed), feed.key, "left"
    ).withColumns(values)
    return table.with_rows(conform_to_schema(df.select(table.spec.columns), table.spec))


def summarize_changes(
    changes_df: DataFrame,
    spec: TableSpec,
    feed: ChangeFeedSpec,
    existing_summary_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each key's statement count, last delete and last update per column.

    ``existing_summary_df`` is merged in; its statements may be sequenced before or after these.
    """
    sequence = F.col(feed.sequence)
    latest_exprs = {"last_delete": F.when(feed.is_a(DELETE), sequence)}
    for column in _value_columns(spec, feed):
        update_struct = F.struct(
            sequence.alias("sequence"), F.col(column).alias("value")
        )
        latest_exprs[last_set(column)] = F.when(feed.updates(column), update_struct)
    partials_df = changes_df.select(
        feed.key,
        F.lit(1).alias("statements"),
        *(expr.alias(name) for name, expr in latest_exprs.items()),
    )
    if existing_summary_df is not None:
        partials_df = partials_df.union(existing_summary_df.select(partials_df.columns))
    return partials_df.groupBy(feed.key).agg(
        F.sum("statements").alias("statements"),
        *(F.max(name).alias(name) for name in latest_exprs),
    )


def apply_change_summaries(
    table: Table, summary_df: DataFrame, inserts_df: DataFrame, feed: ChangeFeedSpec
) -> Table:
    """Apply the statements summarized in ``summary_df``; ``inserts_df`` has the inserts among them."""
    spec = table.spec
    # Existing rows have a null sequence number and predate every statement.
    insert_sequence = F.col(feed.sequence)

    def resolve_value(column: str) -> Column:
        update = F.col(last_set(column))
        is_newer = update.isNotNull() & (
            insert_sequence.isNull() | (insert_sequence < update["sequence"])
        )
        return F.when(is_newer, update["value"]).otherwise(F.col(column))

    merged_df = (
        union_all(
            [table.rows, _find_effective_inserts(table, summary_df, inserts_df, feed)]
        )
        .join(summary_df, feed.key, "left")
        .filter(insert_sequence.isNotNull() | F.isnull("last_delete"))
        .withColumns(
            {column: resolve_value(column) for column in _value_columns(spec, feed)}
        )
    )
    return table.with_rows(conform_to_schema(merged_df.select(spec.columns), spec))


def _find_effective_inserts(
    table: Table, summary_df: DataFrame, inserts_df: DataFrame, feed: ChangeFeedSpec
) -> DataFrame:
    """Return each key's first insert after its last delete, skipping existing keys never deleted."""
    last_delete = F.col("last_delete")
    columns = [*table.spec.columns, feed.sequence]
    deletes_df = summary_df.select(feed.key, last_delete).filter(
        last_delete.isNotNull()
    )
    candidates_df = (
        lookup_join(
            clear_output_partitioning(feed.inserted_rows(inserts_df, table.spec)),
            deletes_df,
            feed.key,
        )
        .filter(last_delete.isNull() | (last_delete < F.col(feed.sequence)))
        .select(*columns, last_delete)
    )
    first_inserts_df = first_per_key(
        clear_output_partitioning(candidates_df), [feed.key], feed.sequence
    )
    return (
        with_parent_flag(first_inserts_df, table.rows, feed.key, "_stored")
        .filter(last_delete.isNotNull() | ~F.col("_stored"))
        .select(columns)
    )


def find_rejected_statements(
    table: Table, changes_df: DataFrame, feed: ChangeFeedSpec
) -> DataFrame:
    """Return the deduplicated statements that :func:`merge` skips or rejects, with a ``reason``."""
    reason = first_matching_label(
        {
            "unknown_op": ~is_true(feed.is_a(INSERT, UPDATE, DELETE)),
            "missing_key": F.col(feed.key).isNull(),
        },
        otherwise="key_present",
    )
    skipped_df = changes_df.filter(~is_true(feed.is_keyed_statement())).dropDuplicates(
        [feed.sequence]
    )
    rejected_df = feed.statements(
        changes_df.filter(feed.is_keyed_statement()), INSERT
    ).join(_find_duplicate_inserts(table, changes_df, feed), feed.sequence, "left_semi")
    return skipped_df.unionByName(rejected_df).withColumn("reason", reason)


def _find_duplicate_inserts(
    table: Table, changes_df: DataFrame, feed: ChangeFeedSpec
) -> DataFrame:
    """Find inserts whose key already exists, based on its previous insert or delete, else the table."""
    events_df = changes_df.filter(
        feed.is_a(INSERT, DELETE) & F.col(feed.key).isNotNull()
    )
    inserts_df = with_preceding_aggregate(
        events_df.select(feed.key, feed.sequence, feed.op).distinct(),
        by=[feed.key],
        order=[feed.sequence],
        value=F.struct(feed.sequence, feed.op),
        combine=F.max,
        name="_previous",
    ).filter(feed.is_a(INSERT))
    previous = F.col("_previous")
    feed_conflicts_df = inserts_df.filter(previous[feed.op] == INSERT)
    table_conflicts_df = lookup_join(
        inserts_df.filter(previous.isNull()), table.rows, feed.key, "left_semi"
    )
    return feed_conflicts_df.union(table_conflicts_df).select(feed.sequence)


def _value_columns(spec: TableSpec, feed: ChangeFeedSpec) -> list[str]:
    return [column for column in spec.columns if column != feed.key]


def last_set(column: str) -> str:
    """Return the name of the summary column holding the last update's ``sequence`` and ``value``."""
    return f"last_set_{column}"
