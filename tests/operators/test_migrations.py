from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from rowsteward.errors import IntegrityError, SchemaMismatchError
from rowsteward.operators.changes import insert
from rowsteward.operators.migrations import (
    AddColumn,
    ChangeType,
    DropColumn,
    SetDefault,
    add_rules,
    migrate,
    dry_run_migration,
)
from rowsteward.schema import NOW, Check, Field, TableSpec, Unique, not_null
from tests.support import to_multiset, create_dataframe, index_by_key, table

SPEC = TableSpec(
    "people",
    [
        Field("id", "bigint"),
        Field("code", "char(6)"),
        Field("grade", "decimal(3,2)"),
        Field("years", "int"),
    ],
    rules=[Check("not_negative", "years >= 0")],
    serial="id",
)


@pytest.fixture(scope="module")
def people(spark):
    return table(
        spark, SPEC, [(1, "ab", None, 3), (2, "abcdef", Decimal("3.50"), 40000)]
    )


def test_migrate_applies_multiple_actions(people):
    actions = [
        AddColumn("note", "varchar(9)"),
        AddColumn("created", "timestamp_ntz", default=NOW),
        ChangeType("years", "bigint"),
        DropColumn("grade"),
    ]
    migrated = migrate(people, actions, as_of=date(2026, 1, 5))
    migrated.spec.require_layout(migrated.rows)
    created_at = datetime(2026, 1, 5)
    assert to_multiset(migrated.rows) == to_multiset(
        [(1, "ab", 3, None, created_at), (2, "abcdef", 40000, None, created_at)]
    )


def test_new_default_applies_only_to_later_inserts(spark, people):
    migrated = migrate(people, [SetDefault("grade", "0.00")])
    after_insert = insert(migrated, create_dataframe(spark, "years int", [(1,)])).table
    assert index_by_key(after_insert.rows, "id", "grade") == {
        1: None,
        2: Decimal("3.5"),
        3: 0,
    }


def test_type_narrowing_fails_and_dry_run_reports_blocking_column(people):
    actions = [ChangeType("years", "smallint"), ChangeType("code", "varchar(2)")]
    with pytest.raises(PySparkException):
        migrate(people, actions).rows.collect()
    dry_run_df = dry_run_migration(people, actions)
    result = index_by_key(
        dry_run_df, "id", "code", "years", "old.years", "blocking_column"
    )
    assert result == {1: ("ab", 3, 3, None), 2: (None, None, 40000, "years")}


@pytest.mark.parametrize(
    "action",
    [
        AddColumn("code", "int"),
        DropColumn("absent"),
        DropColumn("id"),
        DropColumn("years"),
        ChangeType("absent", "int"),
        SetDefault("absent", "1"),
    ],
    ids=repr,
)
def test_migrate_rejects_invalid_actions(people, action):
    with pytest.raises(SchemaMismatchError):
        migrate(people, [action])


def test_add_rules_validates_existing_rows(people):
    assert len(add_rules(people, [Unique("one_code", ["code"])]).spec.rules) == 2
    with pytest.raises(IntegrityError, match="graded"):
        add_rules(people, [not_null("graded", "grade")])
