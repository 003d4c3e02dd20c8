from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowsteward.errors import SchemaMismatchError
from rowsteward.operators import changes
from rowsteward.schema import NOW, Field, PrimaryKey, TableSpec
from tests.support import to_multiset, create_dataframe, index_by_key, table, values

TODAY = date(2026, 1, 5)
PAY = TableSpec(
    "pay",
    [
        Field("id", "bigint"),
        Field("name", "varchar(5)"),
        Field("salary", "int", default="40000"),
        Field("since", "date", default=NOW),
    ],
    rules=[PrimaryKey("pay_key", ["id"])],
    serial="id",
)


@pytest.fixture(scope="module")
def pay(spark):
    return table(
        spark, PAY, [(1, "a", 45, None), (2, "b", None, TODAY), (4, None, 900, TODAY)]
    )


def test_insert_applies_defaults_only_to_omitted_columns(spark, pay):
    batch = create_dataframe(spark, "name string", [("y",), ("x",)])
    default_insert = changes.insert(pay, batch, order=["name"], as_of=TODAY)
    assert to_multiset(default_insert.table.rows) - to_multiset(
        pay.rows
    ) == to_multiset([(5, "x", 40000, TODAY), (6, "y", 40000, TODAY)])
    explicit_insert = changes.insert(
        pay, create_dataframe(spark, "id int, salary int", [(9, None)]), as_of=TODAY
    )
    assert to_multiset(explicit_insert.affected.select(PAY.columns)) == to_multiset(
        [(9, None, None, TODAY)]
    )


def test_ids_are_never_reused(spark, pay):
    batch = create_dataframe(spark, "name string", [("x",)])
    after_insert = changes.insert(pay, batch).table
    after_delete = changes.delete(after_insert, F.col("id") >= 4).table
    assert values(changes.insert(after_delete, batch).affected, "id") == [6]
    reserved = create_dataframe(spark, "id bigint", [(70,), (None,)])
    assert values(changes.insert(pay, batch, reserved=reserved).affected, "id") == [71]
    assert values(changes.insert(table(spark, PAY, []), batch).affected, "id") == [1]


def test_insert_rejects_text_exceeding_varchar_length(spark, pay):
    with pytest.raises(PySparkException, match="too long"):
        changes.insert(
            pay, create_dataframe(spark, "name string", [("sixsix",)])
        ).table.rows.collect()


def test_insert_if_absent_is_idempotent_except_for_null_keys(spark, pay):
    batch = create_dataframe(spark, "name string", [("a",), ("x",), (None,)])
    first_insert = changes.insert_if_absent(pay, batch, "name")
    assert values(first_insert.affected, "name") == ["x", None]
    assert values(
        changes.insert_if_absent(first_insert.table, batch, "name").affected, "name"
    ) == [None]


def test_conform_to_schema_keeps_explicit_nulls_and_defaults_unlisted_columns(spark):
    df = create_dataframe(
        spark,
        "n int, salary int, given array<string>",
        [(1, None, ["salary"]), (2, 5, None)],
    )
    assert index_by_key(changes.conform_to_schema(df, PAY, "given"), "n", "salary") == {
        1: None,
        2: 40000,
    }


def test_update_rounds_to_nearest_integer(pay):
    change = changes.update(pay, {"salary": F.col("salary") * Decimal("1.10")})
    assert index_by_key(change.table.rows, "id", "salary") == {1: 50, 2: None, 4: 990}


def test_update_evaluates_assignments_against_original_row(pay):
    swap = {"id": F.col("salary"), "salary": F.col("id")}
    change = changes.update(pay, swap, where=F.col("salary") < 100)
    assert index_by_key(change.table.rows, "id", "salary") == {45: 1, 2: None, 4: 900}
    assert change.affected.select("old.id", "old.salary", "id", "salary").collect() == [
        (1, 45, 45, 1)
    ]


def test_update_resets_column_to_default(pay):
    change = changes.update(
        pay, {"salary": PAY["salary"].default_value()}, F.isnull("name")
    )
    assert index_by_key(change.table.rows, "id", "salary") == {1: 45, 2: None, 4: 40000}


def test_update_rejects_unknown_column(pay):
    with pytest.raises(SchemaMismatchError):
        changes.update(pay, {"bonus": F.lit(1)})


def test_patch_overwrites_value_with_null(spark, pay):
    change = changes.patch(
        pay, create_dataframe(spark, "id bigint, salary int", [(1, None), (7, 1)]), "id"
    )
    assert index_by_key(change.table.rows, "id", "salary") == {1: None, 2: None, 4: 900}
    assert values(change.affected, "id") == [1]


@given(st.lists(st.none() | st.integers(0, 9)), st.integers(0, 9))
def test_delete_removes_matches_and_keeps_rows_with_null_predicate(
    spark, salaries, threshold
):
    target = table(
        spark, PAY, [(n, None, salary, None) for n, salary in enumerate(salaries)]
    )
    change = changes.delete(target, F.col("salary") < threshold)
    assert to_multiset(change.table.rows) + to_multiset(change.affected) == to_multiset(
        target.rows
    )
    non_null_salaries = sorted(salary for salary in salaries if salary is not None)
    assert values(change.affected, "salary") == [
        salary for salary in non_null_salaries if salary < threshold
    ]


@pytest.mark.parametrize(("mentioned", "kept"), [([1, 1, None], [1]), ([], [])])
def test_delete_unreferenced(spark, pay, mentioned, kept):
    children = create_dataframe(spark, "ref bigint", [(ref,) for ref in mentioned])
    change = changes.delete_unreferenced(pay, children, {"id": "ref"})
    assert values(change.table.rows, "id") == kept
    assert to_multiset(change.table.rows) + to_multiset(change.affected) == to_multiset(
        pay.rows
    )


def test_move_rows_into_empty_table(pay):
    archive = changes.empty_like(pay, "archive")
    assert archive.spec == TableSpec(
        "archive", [Field(f.name, f.type) for f in PAY.fields]
    )
    source_change, target_change = changes.move_rows(
        pay, archive, F.col("salary") > 100
    )
    assert values(source_change.table.rows, "id") == [1, 2]
    assert target_change.table.rows.collect() == [(4, None, 900, TODAY)]
