"""Test join and subquery operators against native Spark joins, with null and duplicate keys."""

import operator
from random import Random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowsteward.operators import joins
from rowsteward.operators.pairs import (
    natural_join,
    inequality_join,
    cross_join_small,
    salted_join,
)
from rowsteward.operators.rollups import ChildAggregation, roll_up
from rowsteward.operators.subqueries import scalar_lookup, where_any, where_not_in
from tests.support import to_multiset, create_dataframe, index_by_key, values

keys = st.lists(st.none() | st.integers(0, 3), max_size=25)


@pytest.fixture(scope="module")
def children(spark):
    return create_dataframe(
        spark, "id int, ref int", [(1, 10), (2, 10), (3, 20), (4, 99), (5, None)]
    )


@pytest.fixture(scope="module")
def parents(spark):
    return create_dataframe(
        spark, "key int, name string", [(10, "a"), (20, None), (30, "c"), (None, "d")]
    )


def test_lookup_join_adds_non_key_columns(children, parents):
    result = joins.lookup_join(children, parents, {"ref": "key"})
    assert result.columns == ["id", "ref", "name"]
    assert index_by_key(result, "id", "name") == {
        1: "a",
        2: "a",
        3: None,
        4: None,
        5: None,
    }


def test_lookup_join_supports_null_safe_matching(children, parents):
    result = joins.lookup_join(
        children, parents, {"ref": "key"}, "inner", nulls_match=True
    )
    assert index_by_key(result, "id", "name") == {1: "a", 2: "a", 3: None, 5: "d"}


def test_lookup_join_supports_self_join(children):
    df = children.withColumn("ref", F.col("id") + 3)
    assert values(joins.lookup_join(df, df, {"ref": "id"}, "left_semi"), "id") == [1, 2]


def test_existence_checks_do_not_duplicate_rows(children, parents):
    join_keys = {"key": "ref"}
    for filter_fn in (joins.where_exists, joins.where_referenced):
        assert to_multiset(filter_fn(parents, children, join_keys)) == to_multiset(
            [(10, "a"), (20, None)]
        )
    for filter_fn in (joins.where_not_exists, joins.where_unreferenced):
        assert to_multiset(filter_fn(parents, children, join_keys)) == to_multiset(
            [(30, "c"), (None, "d")]
        )
    flagged_df = joins.with_exists(parents, children, join_keys, "used")
    assert index_by_key(flagged_df, "key", "used") == {
        10: True,
        20: True,
        30: False,
        None: False,
    }


@pytest.mark.parametrize("how", ["left", "right", "full"])
def test_outer_join_matches_native_join(children, parents, how):
    expected = children.join(parents, children.ref == parents.key, how)
    assert to_multiset(
        joins.outer_join(children, parents, {"ref": "key"}, how)
    ) == to_multiset(expected)


def test_unmatched_rows_are_labelled_by_side(children, parents):
    result = joins.find_unmatched_rows(
        children, parents, {"ref": "key"}, "side", ("orphan", "unused")
    )
    assert to_multiset(result.select("side", "id", "name")) == to_multiset(
        [
            ("orphan", 4, None),
            ("orphan", 5, None),
            ("unused", None, "c"),
            ("unused", None, "d"),
        ]
    )


@given(keys, keys)
@example([1] * 9 + [2, None], [1] * 7 + [2] * 5 + [None])
def test_salted_join_matches_native_join(spark, left_keys, right_keys):
    left = create_dataframe(spark, "a int, k int", enumerate(left_keys))
    right = create_dataframe(spark, "b int, k int", enumerate(right_keys))
    assert to_multiset(salted_join(left, right, ["k"], slice_rows=2)) == to_multiset(
        left.join(right, "k")
    )


@pytest.mark.parametrize("slice_rows", [3, 50, 1000])
@pytest.mark.parametrize("symbol", [">", "<="])
def test_inequality_join_matches_filtered_join(spark, symbol, slice_rows):
    rng = Random(0)

    def make_random_df(ddl, size):
        columns = (
            rng.choices(pool, k=size)
            for pool in ([1, 1, 1, 2, None], [*range(15), None])
        )
        return create_dataframe(spark, ddl, zip(*columns))

    left = make_random_df("k int, a int", 40)
    right = make_random_df("k int, b int", 120)
    result = inequality_join(left, right, ["k"], ("a", symbol, "b"), slice_rows)
    assert to_multiset(result) == to_multiset(
        left.join(right, "k").filter(f"a {symbol} b")
    )


def test_inequality_join_avoids_cartesian_product_on_skewed_key(spark):
    left = spark.range(300_000).selectExpr("id % 1 AS k", "id AS a")
    right = spark.range(299_997, 600_000).selectExpr("id % 1 AS k", "id AS b")
    assert inequality_join(left, right, ["k"], ("a", ">", "b")).count() == 3


@pytest.mark.parametrize("choice_count", [0, 3, 250])
def test_cross_join_small_returns_all_pairs_below_and_above_threshold(
    spark, children, choice_count
):
    choices_df = spark.range(choice_count).toDF("choice")
    result = cross_join_small(children, choices_df, max_listed=3)
    assert to_multiset(result) == to_multiset(
        (*row, n) for row in children.collect() for n in range(choice_count)
    )


def test_natural_join_infers_join_keys_from_schemas(children, parents):
    result = natural_join(children, parents.withColumnRenamed("key", "ref"))
    assert (result.columns, values(result, "id")) == (["ref", "id", "name"], [1, 2, 3])
    assert natural_join(children, parents).count() == 20


@given(keys, keys)
def test_rollup_with_fan_out_matches_chained_left_joins(spark, a_keys, b_keys):
    parent_df = create_dataframe(spark, "k int", [(0,), (1,), (2,)])
    a_df = create_dataframe(spark, "a int, k int", enumerate(a_keys))
    b_df = create_dataframe(spark, "b int, k int", enumerate(b_keys))
    child_aggs = ChildAggregation(
        a_df, "a_rows", {"a_sum": F.sum("a")}
    ), ChildAggregation(b_df, "b_rows", {"b_sum": F.sum("b")})
    grouped = parent_df.join(a_df, "k", "left").join(b_df, "k", "left").groupBy("k")

    def compute_expected(sum_fn):
        totals_df = grouped.agg(
            F.count_distinct("a"), sum_fn("a"), F.count_distinct("b"), sum_fn("b")
        )
        return to_multiset(totals_df.fillna(0))

    assert to_multiset(
        roll_up(parent_df, "k", *child_aggs, fan_out=True)
    ) == compute_expected(F.sum)
    assert to_multiset(roll_up(parent_df, "k", *child_aggs)) == compute_expected(
        F.sum_distinct
    )


@pytest.mark.parametrize("listed", [[], [None], [20, None, 15]])
@pytest.mark.parametrize(
    ("symbol", "compare"),
    [(">", operator.gt), (">=", operator.ge), ("<", operator.lt), ("<=", operator.le)],
)
def test_where_any_follows_sql_any_semantics(spark, children, listed, symbol, compare):
    result = where_any(
        children,
        "ref",
        symbol,
        create_dataframe(spark, "v int", [(v,) for v in listed]),
    )
    non_null_rows = [row for row in children.collect() if row.ref is not None]
    expected = (
        r
        for r in non_null_rows
        if any(v is not None and compare(r.ref, v) for v in listed)
    )
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize(
    ("listed", "kept"), [([], [1, 2, 3, 4, 5]), ([10, 10], [3, 4]), ([10, None], [])]
)
def test_not_in_follows_three_valued_logic(spark, children, listed, kept):
    result = where_not_in(
        children, "ref", create_dataframe(spark, "v int", [(v,) for v in listed])
    )
    assert values(result, "id") == kept


def test_scalar_lookup_raises_or_flags_on_multiple_matches(children, parents):
    with pytest.raises(PySparkException, match="more than one row"):
        scalar_lookup(parents, children, {"key": "ref"}, "id").collect()
    single_match_df = scalar_lookup(
        parents.filter("key > 10"), children, {"key": "ref"}, "id"
    )
    assert index_by_key(single_match_df, "key", "id") == {20: 3, 30: None}
    flagged_df = scalar_lookup(parents, children, {"key": "ref"}, "id", matches="n")
    expected = {10: (None, 2), 20: (3, 1), 30: (None, 0), None: (None, 0)}
    assert index_by_key(flagged_df, "key", "id", "n") == expected
