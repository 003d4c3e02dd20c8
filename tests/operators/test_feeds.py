"""Compare the bulk change feed merge with sequential statement replay."""

from hypothesis import given
from hypothesis import strategies as st

from rowsteward.operators.feeds import (
    INSERT,
    ChangeFeedSpec,
    summarize_changes,
    merge,
    find_rejected_statements,
    apply_change_summaries,
)
from rowsteward.schema import Field, TableSpec
from tests.support import (
    to_multiset,
    create_dataframe,
    index_by_key,
    session_settings,
    table,
)

SPEC = TableSpec(
    "t", [Field("id", "int"), Field("a", "int", default="7"), Field("b", "int")]
)
FEED = ChangeFeedSpec(key="id", sequence="seq")
FEED_DDL = "seq bigint, op string, id int, set_columns array<string>, a int, b int"
STORED_ROWS = [(0, 1, 1), (1, None, 2), (9, 3, 3)]

cell_values = st.none() | st.integers(10, 99)
statement_lists = st.lists(
    st.tuples(
        st.sampled_from(["insert", "insert", "update", "update", "delete", "noop"]),
        st.sampled_from([0, 1, 2, 3, None]),
        st.sampled_from([None, [], ["a"], ["b", None], ["a", "b"]]),
        cell_values,
        cell_values,
    ),
    min_size=12,
    max_size=40,
).map(
    lambda statements: [(seq, *rest) for seq, rest in enumerate(statements, start=-5)]
)


def replay(statements):
    state = {key: {"a": a, "b": b} for key, a, b in STORED_ROWS}
    rejected = {}
    for seq, op, key, set_columns, a, b in statements:
        assignments = {
            name: v
            for name, v in {"a": a, "b": b}.items()
            if name in (set_columns or [])
        }
        if op == "noop":
            rejected[seq] = "unknown_op"
        elif key is None:
            rejected[seq] = "missing_key"
        elif op == "insert" and key in state:
            rejected[seq] = "key_present"
        elif op == "insert":
            state[key] = {"a": 7, "b": None} | assignments
        elif op == "delete":
            state.pop(key, None)
        elif key in state:
            state[key] |= assignments
    return (
        to_multiset((key, row["a"], row["b"]) for key, row in state.items()),
        rejected,
    )


@given(statement_lists)
def test_merge_matches_replay_with_duplicate_and_out_of_order_changes(
    spark, statements
):
    target = table(spark, SPEC, STORED_ROWS)
    changes = create_dataframe(spark, FEED_DDL, statements[::-1] + statements[::3])
    expected_rows, expected_rejected = replay(statements)
    assert to_multiset(merge(target, changes, FEED).rows) == expected_rows
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            index_by_key(
                find_rejected_statements(target, changes, FEED), "seq", "reason"
            )
            == expected_rejected
        )


@given(statement_lists)
def test_combined_summaries_of_interleaved_batches_match_replay(spark, statements):
    changes = create_dataframe(spark, FEED_DDL, statements).filter(
        FEED.is_keyed_statement()
    )
    previous_summaries = summarize_changes(changes.filter("seq % 2 = 0"), SPEC, FEED)
    combined_summaries = summarize_changes(
        changes.filter("seq % 2 != 0"), SPEC, FEED, previous_summaries
    )
    merged = apply_change_summaries(
        table(spark, SPEC, STORED_ROWS),
        combined_summaries,
        changes.filter(FEED.is_a(INSERT)),
        FEED,
    )
    assert to_multiset(merged.rows) == replay(statements)[0]
