"""Test range-partitioned row numbering and ranking against single-task window functions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowsteward.functions.logic import ascending, descending
from rowsteward.operators import ordering
from tests.support import (
    to_multiset,
    collect_plan_metrics,
    create_dataframe,
    session_settings,
)


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Disable AQE coalescing so groups and ties span range partitions even on small inputs."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(0)
    groups = ["hot"] * 5 + ["a", "", None]
    scores = [*range(30), *[7] * 15, None]
    data = [(n, rng.choice(groups), rng.choice(scores)) for n in range(300)]
    return create_dataframe(spark, "id int, grp string, score int", data).repartition(3)


def test_row_numbers_are_consecutive_ordered_and_deterministic(rows):
    order_by = [descending("score"), "id"]
    result = ordering.number_rows(rows, order_by, "n", start=2**40)
    expected = rows.withColumn(
        "n", F.row_number().over(Window.orderBy(*order_by)) + (2**40 - 1)
    )
    assert result.rdd.getNumPartitions() > 1
    assert result.collect() == expected.collect() == result.collect()


def test_duplicate_rows_get_distinct_row_numbers(spark):
    result = ordering.number_rows(
        create_dataframe(spark, "x int", [(1,)] * 5), ["x"], "n"
    )
    assert to_multiset(result) == to_multiset((1, n) for n in range(1, 6))


@pytest.mark.parametrize("combine", [F.sum, F.min, F.max])
def test_preceding_aggregate_matches_window_function(rows, combine):
    window = (
        Window.partitionBy("grp")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = ordering.with_preceding_aggregate(
        rows, ["grp"], ["id"], F.col("score"), combine, "before"
    )
    assert to_multiset(result) == to_multiset(
        rows.withColumn("before", combine("score").over(window))
    )


@pytest.mark.parametrize("direction", [ascending, descending])
def test_rank_matches_window_function(rows, direction):
    rank = F.rank().over(Window.partitionBy("grp").orderBy(direction("score")))
    result = ordering.rank_within(rows, ["grp"], "score", "rank", direction)
    assert to_multiset(result) == to_multiset(rows.withColumn("rank", rank))


@pytest.mark.parametrize(
    ("hot", "by", "direction"),
    [
        ("hot", ["grp"], descending),
        (None, ["grp"], ascending),
        ("", ["grp", "site"], descending),
        ("hot", [], descending),
    ],
)
def test_rank_handles_nulls_ties_and_duplicates_in_small_and_skewed_groups(
    spark, hot, by, direction
):
    groups = [*map(str, range(100)), "", None, *[hot] * 50]
    scores = [None, None, 1, 2, 2, 3]
    data = [
        (n % 7, group, n % 2, score)
        for n, group in enumerate(groups)
        for score in scores
    ]
    df = create_dataframe(spark, "id int, grp string, site int, score int", data)
    rank = F.rank().over(Window.partitionBy(*by).orderBy(direction("score")))
    result = ordering.rank_within(df, by, "score", "rank", direction)
    assert result.dtypes == [*df.dtypes, ("rank", "bigint")]
    assert to_multiset(result) == to_multiset(df.withColumn("rank", rank))


def test_rank_shuffles_small_groups_once_and_splits_skewed_group(spark):
    df = spark.range(3000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id div 8) AS grp", "id % 10 AS score"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ranked_df = ordering.rank_within(df, ["grp"], "score", "rank")
        shuffle_records = sum(
            metrics.get("shuffleRecordsWritten", 0)
            for _, metrics in collect_plan_metrics(ranked_df)
        )
        rows_with_partition = ranked_df.withColumn(
            "task", F.spark_partition_id()
        ).collect()
    assert 3000 <= shuffle_records < 3300
    assert len({row.task for row in rows_with_partition if row.grp == -1}) > 1


def test_empty_input_returns_empty_result(rows):
    empty_df = rows.filter("id < 0")
    assert ordering.number_rows(empty_df, ["id"], "n").collect() == []
    assert ordering.rank_within(empty_df, ["grp"], "score", "rank").collect() == []


def test_top_rows_overall_and_per_group(spark):
    df = create_dataframe(
        spark, "grp string, score int", [("a", 1), ("a", 3), ("a", 2), (None, 9)]
    )
    order_by = [F.desc("score")]
    assert ordering.top_rows(df, order_by, 2, "n").collect() == [
        (None, 9, 1),
        ("a", 3, 2),
    ]
    assert to_multiset(
        ordering.top_per_group(df, ["grp"], order_by, 2, "n")
    ) == to_multiset([("a", 3, 1), ("a", 2, 2), (None, 9, 1)])


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = create_dataframe(
        spark, "v string, k int, seq int", [("x", 1, 2), (None, 1, 1), ("y", None, 5)]
    )
    assert to_multiset(ordering.first_per_key(df, ["k"], "seq")) == to_multiset(
        [(None, 1, 1), ("y", None, 5)]
    )
    assert to_multiset(ordering.last_per_key(df, ["k"], "seq")) == to_multiset(
        [("x", 1, 2), ("y", None, 5)]
    )
