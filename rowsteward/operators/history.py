"""Build a type 2 slowly changing dimension (SCD2) from a table and its change feed.

Every step is a running maximum or sum over sorted range partitions, so a skewed key is spread
across many tasks.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.functions.logic import is_true
from rowsteward.functions.numbers import zero_if_null
from rowsteward.operators.feeds import DELETE, INSERT, UPDATE, ChangeFeedSpec, last_set
from rowsteward.operators.joins import union_all
from rowsteward.operators.ordering import (
    with_preceding_aggregates,
    with_preceding_aggregate,
)
from rowsteward.schema import Table
from rowsteward.sources.scratch import materialize


def build_version_history(
    table: Table,
    changes: DataFrame,
    feed: ChangeFeedSpec,
    columns: Sequence[str],
    metadata_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per continuous interval in which a key exists with unchanged ``columns``.

    Statements are applied as in ``feeds.merge``. ``version_no`` starts at 1 for each key and
    continues across deletes. The ``began`` and ``ended`` structs hold the sequence number, op and
    ``metadata_cols`` of the statements that opened and closed the version. These are all null in
    ``began`` for a pre-existing row, and in ``ended`` for a current version.
    """
    key_cols = [feed.key]
    order = [F.asc_nulls_first(feed.sequence)]
    control_cols = [feed.sequence, feed.op, *metadata_cols]
    spec = replace(
        table.spec, fields=[table.spec[name] for name in (feed.key, *columns)]
    )
    keyed_changes = changes.filter(feed.is_keyed_statement()).select(
        *control_cols, feed.given, *spec.columns
    )
    statements = feed.inserted_rows(
        feed.statements(keyed_changes, INSERT, UPDATE, DELETE), spec
    )
    snapshot = table.rows.select(*spec.columns, F.lit(INSERT).alias(feed.op))

    # A key exists after any insert and is absent after any delete, even if that was a no-op.
    insert_or_delete = F.when(~feed.is_a(UPDATE), F.struct(feed.sequence, feed.op))
    events = materialize(union_all([statements, snapshot]))
    events = with_preceding_aggregate(
        events, key_cols, order, insert_or_delete, F.max, "_decider"
    )
    key_existed = is_true(F.col("_decider")[feed.op] == INSERT)
    applied_events = materialize(
        events.filter(key_existed != feed.is_a(INSERT)).drop("_decider")
    )

    is_set = {name: feed.is_a(INSERT) | feed.updates(name) for name in columns}
    assignments = {
        last_set(name): F.when(
            is_set[name], F.struct(feed.sequence, F.col(name).alias("value"))
        )
        for name in columns
    }
    old_values = {name: F.col(last_set(name))["value"] for name in columns}
    new_values = F.struct(
        *(
            F.when(is_set[n], F.col(n)).otherwise(old_values[n]).alias(n)
            for n in columns
        )
    )
    is_noop = feed.is_a(UPDATE) & (
        new_values == F.struct(*(old_values[name].alias(name) for name in columns))
    )
    transitions = materialize(
        with_preceding_aggregates(applied_events, key_cols, order, assignments, F.max)
        .filter(~is_noop)
        .select(*key_cols, *control_cols, new_values.alias("_values"))
    )

    starts_version = ~feed.is_a(DELETE)
    transitions = with_preceding_aggregate(
        transitions, key_cols, order, starts_version.cast("bigint"), F.sum, "_earlier"
    )
    statement = F.struct(*control_cols)
    previous_version = zero_if_null("_earlier")
    version_starts = transitions.filter(starts_version).select(
        *key_cols,
        (previous_version + 1).alias("version_no"),
        "_values.*",
        statement.alias("began")
    )
    version_ends = transitions.filter(~feed.is_a(INSERT)).select(
        *key_cols, previous_version.alias("version_no"), statement.alias("ended")
    )
    return version_starts.join(version_ends, [*key_cols, "version_no"], "left")
