"""Test writable and materialized views."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rowsteward.errors import (
    IntegrityError,
    NotPopulatedError,
    SchemaMismatchError,
    UnknownTableError,
)
from rowsteward.operators import materialized
from rowsteward.operators.feeds import ChangeFeedSpec
from rowsteward.operators.materialized import MaterializedView
from rowsteward.operators.views import WritableView
from rowsteward.schema import Field, TableSpec
from rowsteward.sources.database import Database
from tests.support import to_multiset, create_dataframe, index_by_key, table

STAFF = TableSpec(
    "staff",
    [
        Field("id", "int"),
        Field("team", "int"),
        Field("pay", "int"),
        Field("flag", "int", "5"),
    ],
)
TEAM_ONE_VIEW = WritableView("team_one", ["id", "team", "pay"], where="team = 1")
CHECK_OPTION_VIEW = replace(TEAM_ONE_VIEW, check_option=True)
TOTALS_VIEW = MaterializedView(
    "totals", "SELECT team, sum(pay) AS pay FROM {staff} GROUP BY team", key=["team"]
)


@pytest.fixture(scope="module")
def staff(spark):
    return table(spark, STAFF, [(1, 1, 10, 0), (2, 2, 20, 0), (3, None, 30, 0)])


def test_published_view_applies_filter_and_projection(spark, staff):
    TEAM_ONE_VIEW.publish(staff.rows)
    assert spark.sql("SELECT * FROM team_one").collect() == [(1, 1, 10)]


def test_writes_affect_only_rows_visible_in_view(spark, staff):
    updated = TEAM_ONE_VIEW.update(staff, {"pay": F.lit(0)}, F.lit(True))
    patched = TEAM_ONE_VIEW.patch(
        staff, create_dataframe(spark, "id int, pay int", [(1, 0), (2, 0)]), "id"
    )
    for change in (updated, patched):
        assert index_by_key(change.table.rows, "id", "pay") == {1: 0, 2: 20, 3: 30}


def test_hidden_columns_use_defaults_and_are_not_writable(spark, staff):
    change = TEAM_ONE_VIEW.insert(
        staff, create_dataframe(spark, "id int, team int", [(4, 2)])
    )
    assert to_multiset(change.table.rows) - to_multiset(staff.rows) == to_multiset(
        [(4, 2, None, 5)]
    )
    with pytest.raises(SchemaMismatchError):
        TEAM_ONE_VIEW.update(staff, {"flag": F.lit(1)}, F.lit(True))


@pytest.mark.parametrize("team", [2, None])
def test_check_option_rejects_rows_failing_view_predicate(spark, staff, team):
    with pytest.raises(IntegrityError):
        CHECK_OPTION_VIEW.insert(
            staff, create_dataframe(spark, "id int, team int", [(4, 1), (5, team)])
        )
    with pytest.raises(IntegrityError):
        CHECK_OPTION_VIEW.update(staff, {"team": F.lit(team)}, F.col("id") == 1)


def test_check_option_accepts_rows_matching_view_predicate(spark, staff):
    assert (
        CHECK_OPTION_VIEW.insert(
            staff, create_dataframe(spark, "id int, team int", [(4, 1)])
        ).table.rows.count()
        == 4
    )


def test_predicate_on_hidden_column_uses_stored_or_default_value(spark, staff):
    unflagged_view = WritableView(
        "unflagged", ["id", "pay"], "flag = 0 AND pay < 25", check_option=True
    )
    changes_df = create_dataframe(
        spark,
        "seq int, op string, id int, set_columns array<string>, pay int, flag int",
        [
            (1, "update", 1, ["pay", "flag"], 11, 9),
            (2, "update", 1, ["pay"], 99, None),
            (3, "update", 3, ["pay"], 11, None),
            (4, "insert", 4, ["pay", "flag"], 11, 0),
        ],
    )
    verdicts = index_by_key(
        unflagged_view.judge(staff, changes_df, ChangeFeedSpec("id", "seq")),
        "seq",
        "verdict",
    )
    assert verdicts == {1: "accepted", 2: "rejected", 3: "not_visible", 4: "rejected"}


def make_refresh_step(spark, *rows):
    source_df = create_dataframe(spark, "team int, pay int", rows)
    return lambda draft: materialized.refresh(draft, "totals", staff=source_df)


@pytest.fixture
def database(spark, tmp_path):
    database = Database(spark, tmp_path / "in", tmp_path / "out")
    database.apply("define", materialized.define, TOTALS_VIEW)
    return database


def test_materialized_view_is_unreadable_before_first_refresh(spark, database):
    with pytest.raises(NotPopulatedError):
        materialized.read(database, "totals")
    with pytest.raises(UnknownTableError):
        materialized.read(database, "other")
    database.apply("fill", make_refresh_step(spark))
    assert materialized.read(database, "totals").collect() == []


def test_reopened_database_refreshes_from_stored_definition(spark, database, tmp_path):
    database.apply("fill", make_refresh_step(spark, (1, 10)))
    snapshot_df = materialized.read(database, "totals")
    reopened_db = Database(spark, tmp_path / "in", tmp_path / "out")
    reopened_db.apply("refresh", make_refresh_step(spark, (1, 10), (1, 5)))
    assert snapshot_df.collect() == [(1, 10)]
    assert materialized.read(reopened_db, "totals").collect() == [(1, 15)]


def test_keyed_refresh_is_not_committed_on_key_violation(spark, database, staff):
    database.apply("fill", make_refresh_step(spark, (1, 10)))
    with pytest.raises(IntegrityError):
        database.apply(
            "refresh",
            lambda d: materialized.refresh_with_changes(d, "totals", staff=staff.rows),
        )
    assert materialized.read(database, "totals").collect() == [(1, 10)]


def test_diff_rows_uses_null_safe_comparison(spark):
    old_df = create_dataframe(
        spark, "k int, v int", [(1, None), (2, None), (3, 3), (4, None)]
    )
    new_df = create_dataframe(
        spark, "k int, v int", [(1, None), (2, 2), (3, None), (5, None)]
    )
    assert to_multiset(materialized.diff_rows(old_df, new_df, ["k"])) == to_multiset(
        [
            (2, "changed", 2),
            (3, "changed", None),
            (4, "removed", None),
            (5, "added", None),
        ]
    )
