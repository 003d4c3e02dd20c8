"""Temporary views, and writable views over a single base table."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.errors import IntegrityError, RowstewardError, SchemaMismatchError
from rowsteward.functions.logic import first_matching_label, is_true
from rowsteward.operators.changes import Change, insert, patch, update
from rowsteward.operators.feeds import INSERT, UPDATE, ChangeFeedSpec, apply_updates
from rowsteward.operators.joins import (
    clear_output_partitioning,
    lookup_join,
    union_all,
    where_exists,
)
from rowsteward.operators.ordering import first_per_key
from rowsteward.schema import Table
from rowsteward.sources.scratch import materialize


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@dataclass(frozen=True)
class WritableView:
    """A projection of one base table, optionally filtered by a Spark SQL predicate.

    Writes affect only the rows and columns visible in the view. With ``check_option``, a write is
    rejected unless its result satisfies the predicate; unlike in a CHECK constraint, null fails.
    """

    name: str
    columns: Sequence[str]
    where: str | None = None
    check_option: bool = False

    def publish(self, base: DataFrame) -> DataFrame:
        """Register the view over ``base``. Call again for each new version of the table."""
        return publish_view(self.name, base.filter(self._shows()).select(*self.columns))

    def update(
        self, base: Table, assignments: Mapping[str, Column], where: Column
    ) -> Change:
        self._require_shown(list(assignments))
        return self._checked(update(base, assignments, self._shows() & where))

    def patch(self, base: Table, patches: DataFrame, key: str) -> Change:
        self._require_shown(patches.columns)
        if self.where:
            patches = where_exists(patches, base.rows.filter(self._shows()), key)
        return self._checked(patch(base, patches, key))

    def insert(self, base: Table, df: DataFrame) -> Change:
        """Insert rows into the base table. Columns outside the view get their defaults."""
        self._require_shown(df.columns)
        return self._checked(insert(base, df))

    def judge(self, base: Table, changes: DataFrame, feed: ChangeFeedSpec) -> DataFrame:
        """Validate each insert and update in a change feed independently, without applying it.

        The ``verdict`` is ``not_visible`` for an update of a row outside the view, ``rejected`` if
        the result violates the check option, and ``accepted`` otherwise.
        """
        control_columns = [feed.sequence, feed.op, feed.key]
        updatable_columns = [column for column in self.columns if column != feed.key]
        changes = changes.select(*control_columns, feed.given, *updatable_columns)
        inserts = feed.inserted_rows(feed.statements(changes, INSERT), base.spec)
        updates = self._updated_rows(base, feed.statements(changes, UPDATE), feed)

        failure_conditions = {"not_visible": feed.is_a(UPDATE) & F.isnull("_visible")}
        if self.check_option:
            failure_conditions["rejected"] = ~is_true(self._shows())
        verdict = first_matching_label(failure_conditions, "accepted").alias("verdict")
        return union_all([inserts, updates]).select(*control_columns, verdict)

    def run(
        self, base: Table, changes: DataFrame, feed: ChangeFeedSpec
    ) -> tuple[Table, DataFrame]:
        """Apply a change feed's inserts and updates through the view, as if run sequentially.

        Returns the new table, and each statement's key and ``verdict``: as in :meth:`judge`, or
        ``key_present`` for an insert whose key already exists at that point. An accepted insert
        without a key gets a generated one, greater than every key in the feed. The view must have
        the check option and a predicate on at most one column, so that no row can leave the view
        and no update can change the verdict of another.
        """
        key, sequence = feed.key, F.col(feed.sequence)
        predicate_columns = set(re.findall(r"\w+", self.where or "")) & set(
            base.spec.columns
        )
        if not self.check_option or len(predicate_columns) > 1:
            raise RowstewardError(
                f"view {self.name} needs a check option on one column"
            )
        writes = changes.select(feed.sequence, feed.op, feed.given, *self.columns)
        writes = materialize(feed.statements(writes, INSERT, UPDATE))

        inserts = feed.inserted_rows(writes.filter(feed.is_a(INSERT)), base.spec)
        valid_inserts = inserts.filter(self._shows()).select(
            feed.sequence, *base.spec.columns
        )
        deduplicated = first_per_key(
            valid_inserts.dropna(subset=key), [key], feed.sequence
        )
        explicit_key_change = insert(
            base, materialize(deduplicated.join(base.rows, key, "left_anti"))
        )
        null_key_inserts = valid_inserts.filter(F.isnull(key)).drop(key)
        generated_key_change = insert(
            explicit_key_change.table,
            null_key_inserts,
            [feed.sequence],
            reserved=changes,
        )
        inserted_keys = union_all(
            [explicit_key_change.affected, generated_key_change.affected]
        ).select(key, feed.sequence)
        failed_inserts = inserts.join(inserted_keys, feed.sequence, "left_anti")

        updates = self._updated_rows(
            explicit_key_change.table, writes.filter(feed.is_a(UPDATE)), feed
        )
        updates = lookup_join(
            clear_output_partitioning(updates), inserted_keys.toDF(key, "_born"), key
        )
        visibility_failure = {
            "not_visible": F.isnull("_visible") | (sequence < F.col("_born"))
        }
        check_failure = {"rejected": ~is_true(self._shows())}
        outcomes = [
            (inserted_keys, F.lit("accepted")),
            (failed_inserts, first_matching_label(check_failure, "key_present")),
            (
                updates,
                first_matching_label(visibility_failure | check_failure, "accepted"),
            ),
        ]
        verdicts = materialize(
            union_all(
                df.select(sequence, key, label.alias("verdict"))
                for df, label in outcomes
            )
        )
        accepted = verdicts.filter(F.col("verdict") == "accepted")
        accepted_updates = writes.filter(feed.is_a(UPDATE)).join(
            accepted, feed.sequence, "left_semi"
        )
        return (
            apply_updates(generated_key_change.table, accepted_updates, feed),
            verdicts,
        )

    def _updated_rows(
        self, base: Table, updates: DataFrame, feed: ChangeFeedSpec
    ) -> DataFrame:
        """Return each update's resulting row. ``_visible`` is null if no row in the view matches."""
        columns = [column for column in base.spec.columns if column != feed.key]
        stored_columns = (
            F.col(column).alias(f"_stored_{column}") for column in columns
        )
        visible_rows = base.rows.filter(self._shows())
        lookup_df = visible_rows.select(
            feed.key, F.lit(True).alias("_visible"), *stored_columns
        )

        def resolve_value(column: str) -> Column:
            old_value = F.col(f"_stored_{column}")
            if column not in self.columns:
                return old_value
            return F.when(feed.updates(column), F.col(column)).otherwise(old_value)

        return lookup_join(updates, lookup_df, feed.key).withColumns(
            {c: resolve_value(c) for c in columns}
        )

    def _shows(self) -> Column:
        return F.expr(self.where or "true")

    def _require_shown(self, columns: Sequence[str]) -> None:
        hidden_columns = [column for column in columns if column not in self.columns]
        if hidden_columns:
            raise SchemaMismatchError(
                f"view {self.name} does not show {hidden_columns}"
            )

    def _checked(self, change: Change) -> Change:
        if self.check_option:
            violations = change.affected.filter(~is_true(self._shows()))
            if not violations.isEmpty():
                raise IntegrityError(
                    f"view {self.name} would not show a written row", violations
                )
        return change
