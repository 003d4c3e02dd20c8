from graphlib import CycleError

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowsteward.errors import IntegrityError
from rowsteward.operators.cascades import cascade_delete
from rowsteward.schema import Field, ForeignKey, TableSpec
from tests.support import to_multiset, table, values


def make_table_with_foreign_keys(spark, name, rows, **on_delete):
    """Build a table with an id column and one foreign key per ``parent_table=action`` keyword."""
    fields = [Field(column, "int") for column in ("id", *on_delete)]
    rules = [
        ForeignKey(parent, [parent], parent, ["id"], action)
        for parent, action in on_delete.items()
    ]
    return table(spark, TableSpec(name, fields, rules), rows)


references = st.none() | st.integers(0, 5)


@given(
    st.lists(references, max_size=6),
    st.lists(st.tuples(references, references), max_size=12),
)
def test_row_on_multiple_cascade_paths_is_deleted_once(spark, middle_refs, bottom_refs):
    middle_rows = list(enumerate(middle_refs))
    bottom_rows = [(n, *refs) for n, refs in enumerate(bottom_refs)]
    tables = [
        make_table_with_foreign_keys(
            spark, "bottom", bottom_rows, top="cascade", middle="cascade"
        ),
        make_table_with_foreign_keys(spark, "middle", middle_rows, top="cascade"),
        make_table_with_foreign_keys(spark, "top", [(0,), (1,), (2,), (None,)]),
    ]
    changes = cascade_delete(tables, "top", F.expr("id < 2 OR id IS NULL"))

    deleted_middle_ids = {n for n, top_id in middle_rows if top_id in (0, 1)}
    expected_deleted = to_multiset(
        row for row in bottom_rows if row[1] in (0, 1) or row[2] in deleted_middle_ids
    )
    assert to_multiset(changes["bottom"].affected) == expected_deleted
    assert (
        to_multiset(changes["bottom"].table.rows)
        == to_multiset(bottom_rows) - expected_deleted
    )


def test_downstream_restrict_aborts_entire_delete(spark):
    tables = [
        make_table_with_foreign_keys(spark, "top", [(1,), (2,)]),
        make_table_with_foreign_keys(
            spark, "middle", [(10, 1), (20, 2)], top="cascade"
        ),
        make_table_with_foreign_keys(
            spark, "bottom", [(100, 10), (101, None)], middle="restrict"
        ),
    ]
    with pytest.raises(IntegrityError, match="bottom still refers") as exc_info:
        cascade_delete(tables, "top", F.col("id") == 1)
    assert values(exc_info.value.offenders, "id") == [100]
    assert cascade_delete(tables, "top", F.col("id") == 2).keys() == {"top", "middle"}


def test_restrict_ignores_references_from_deleted_rows(spark):
    staff = make_table_with_foreign_keys(
        spark, "staff", [(1, None), (2, 1), (3, 2)], staff="restrict"
    )
    change = cascade_delete([staff], "staff", F.col("id") > 1)["staff"]
    assert values(change.table.rows, "id") == [1]
    with pytest.raises(IntegrityError):
        cascade_delete([staff], "staff", F.col("id") == 2)


def test_rejects_cyclic_cascades(spark):
    tables = [
        make_table_with_foreign_keys(spark, "a", [], b="cascade"),
        make_table_with_foreign_keys(spark, "b", [], a="cascade"),
    ]
    with pytest.raises(CycleError):
        cascade_delete(tables, "a", F.lit(True))
