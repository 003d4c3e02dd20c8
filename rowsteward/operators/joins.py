"""Many-to-one joins that stay parallel when join keys are skewed.

``on`` is a column name, a sequence of names, or a mapping from left to right column names. Null
keys never match unless a function documents otherwise.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.functions.logic import all_of

JoinKeys = str | Sequence[str] | Mapping[str, str]

MAX_BROADCAST_ROWS = 2_000_000

_MAX_PARTITIONS = 2**31 - 1


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    """Convert ``on`` to a mapping from left to right column names."""
    if isinstance(on, Mapping):
        return dict(on)
    return {on: on} if isinstance(on, str) else {name: name for name in on}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide a DataFrame's partitioning from the planner without moving any data.

    Spark applies skew join optimization only when both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Use this on an input just grouped by the
    join key, and on a join result that will next be joined or grouped by the same key.
    """
    return rows.coalesce(_MAX_PARTITIONS)


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is within ``max_rows``.

    Adaptive query execution would only learn the size after starting to shuffle the other side.
    Larger inputs are returned unchanged and use a shuffle join.
    """
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def lookup_join(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` many-to-one to ``other``, adding the non-key columns of ``other``.

    No join strategy is forced: adaptive query execution broadcasts ``other`` if it is small, and
    otherwise shuffles and splits skewed partitions.
    """
    join_keys = normalize_join_keys(on)
    key_aliases = {right: f"_key_{right}" for right in join_keys.values()}
    if how in ("left_semi", "left_anti"):
        other = other.select(*key_aliases)
    join_keys = {left: key_aliases[right] for left, right in join_keys.items()}
    joined = _join(
        rows, other.withColumnsRenamed(key_aliases), join_keys, how, nulls_match
    )
    return joined.drop(*key_aliases.values())


def _join(
    rows: DataFrame,
    other: DataFrame,
    join_keys: Mapping[str, str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    key_pairs = [(F.col(left), F.col(right)) for left, right in join_keys.items()]
    condition = all_of(a.eqNullSafe(b) if nulls_match else a == b for a, b in key_pairs)
    return rows.join(clear_output_partitioning(other), condition, how)


def where_exists(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows that have a match in ``other``, without duplicating them."""
    return lookup_join(rows, _distinct_keys(other, on), on, "left_semi")


def where_not_exists(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows that have no match in ``other``, including those with a null key."""
    return lookup_join(rows, _distinct_keys(other, on), on, "left_anti")


def with_exists(
    rows: DataFrame, other: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Add a Boolean column ``flag_col`` indicating whether each row has a match in ``other``."""
    return with_parent_flag(rows, _distinct_keys(other, on), on, flag_col)


def with_parent_flag(
    rows: DataFrame, parents: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Like :func:`with_exists`, but skip deduplication by assuming ``parents`` has unique keys."""
    joined = lookup_join(
        rows,
        parents.select(*normalize_join_keys(on).values(), F.lit(True).alias(flag_col)),
        on,
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def where_referenced(
    parents: DataFrame, children: DataFrame, on: JoinKeys
) -> DataFrame:
    """Like :func:`where_exists`, but save a shuffle by assuming ``parents`` has unique keys."""
    return _filter_parents(parents, children, on, "left_semi")


def where_unreferenced(
    parents: DataFrame, children: DataFrame, on: JoinKeys
) -> DataFrame:
    """Like :func:`where_not_exists`, but save a shuffle by assuming ``parents`` has unique keys."""
    return _filter_parents(parents, children, on, "left_anti")


def _filter_parents(
    parents: DataFrame, children: DataFrame, on: JoinKeys, how: str
) -> DataFrame:
    key_cols = list(normalize_join_keys(on))
    return parents.join(
        _distinct_keys(children, on).toDF(*key_cols), key_cols, how
    ).select(parents.columns)


def _distinct_keys(other: DataFrame, on: JoinKeys) -> DataFrame:
    return other.select(*normalize_join_keys(on).values()).distinct()


def outer_join(
    rows: DataFrame,
    other: DataFrame,
    on: Mapping[str, str],
    how: Literal["left", "right", "full"],
) -> DataFrame:
    """Outer join ``rows`` many-to-one to ``other``, keeping the key columns of both sides.

    Spark's native right and full joins can neither broadcast ``other`` nor split skewed partitions
    of ``rows``, so the unmatched rows of ``other`` are computed separately.
    """
    if how == "left":
        return _join(rows, other, on, "left")
    joined = _join(rows, other, on, {"right": "inner", "full": "left"}[how])
    return union_all([joined, _find_unreferenced_rows(rows, other, on)])


def find_unmatched_rows(
    rows: DataFrame,
    other: DataFrame,
    on: Mapping[str, str],
    side_col: str,
    side_labels: tuple[str, str],
) -> DataFrame:
    """Return the unmatched rows of a full outer join, labelled by source side in ``side_col``."""
    unmatched = _join(rows, other, on, "left_anti"), _find_unreferenced_rows(
        rows, other, on
    )
    return union_all(
        df.withColumn(side_col, F.lit(label))
        for df, label in zip(unmatched, side_labels)
    )


def _find_unreferenced_rows(
    rows: DataFrame, other: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    return where_unreferenced(other, rows, {right: left for left, right in on.items()})
