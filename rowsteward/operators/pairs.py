"""Skew-aware many-to-many joins, for queries that need the matching row pairs themselves.

Adaptive query execution sizes tasks by their input. A key with ten thousand rows on each side
looks small, yet makes one task output a hundred million rows. These joins salt both sides of a
skewed key and add both salts to the join key. To aggregate over such pairs, use
``operators.rollups``, which avoids generating them.
"""

from collections.abc import Sequence
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.functions.logic import all_not_null
from rowsteward.functions.numbers import zero_if_null
from rowsteward.operators.joins import clear_output_partitioning, lookup_join, union_all
from rowsteward.operators.ordering import with_preceding_aggregate
from rowsteward.sources.scratch import materialize

ROWS_PER_SALT = 100
# More salts would only replicate the other side further, without adding parallelism.
MAX_SALTS_PER_PARTITION = 8
MAX_ARRAY_CHOICES = 1000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    slice_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. Both inputs are read twice."""
    return _join_by_skew(
        left, right, on, _find_skewed_keys(left, right, on, slice_rows)
    )


def inequality_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    comparison: tuple[str, Literal[">", "<="], str],
    slice_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run :func:`salted_join` with an inequality predicate between a left and a right column.

    The cost is proportional to the input and output sizes. If a key is skewed on both sides, its
    right rows are sorted into bands of 1, 2, 4, ... rows, and each left row is joined only to the
    bands that contain a match. At least half of the candidate pairs then satisfy the predicate.
    """
    left_column, op, right_column = comparison
    is_greater = F.col(left_column) > F.col(right_column)
    predicate = {">": is_greater, "<=": ~is_greater}[op]
    left = left.dropna(subset=[left_column])
    right = right.dropna(subset=[right_column])
    skewed_keys = _find_skewed_keys(left, right, on, slice_rows)
    if skewed_keys.filter(F.least("_left_slices", "_right_slices") > 1).isEmpty():
        return _join_by_skew(left, right, on, skewed_keys).filter(predicate)

    # In this sort order, a left row matches exactly the right rows that precede it.
    value = F.coalesce(left_column, right_column)
    is_right = F.isnotnull(right_column)
    order = (
        [value.asc(), is_right.asc()] if op == ">" else [value.desc(), is_right.desc()]
    )
    combined = union_all([left, right])
    ranked = materialize(
        with_preceding_aggregate(
            combined, on, order, is_right.cast("bigint"), F.sum, "_ahead"
        )
    )
    num_preceding = zero_if_null("_ahead")
    candidate_bands = F.explode(F.sequence(F.lit(1), F.length(F.bin(num_preceding))))
    candidate_pairs = salted_join(
        ranked.filter(~is_right & (num_preceding > 0)).select(
            *left.columns, candidate_bands.alias("_band")
        ),
        ranked.filter(is_right).select(
            *right.columns, F.length(F.bin(num_preceding + 1)).alias("_band")
        ),
        [*on, "_band"],
        slice_rows,
    )
    return candidate_pairs.filter(predicate).drop("_band")


def cross_join_small(
    df: DataFrame, small_df: DataFrame, max_listed: int = MAX_ARRAY_CHOICES
) -> DataFrame:
    """Cross join ``df`` with ``small_df``, which is counted eagerly and expected to be small.

    Up to ``max_listed`` rows are collected into a single array, which avoids shuffling ``df``.
    """
    small_count = small_df.count()
    if small_count <= max_listed:
        small_array = small_df.agg(F.collect_list(F.struct(*small_df.columns))).scalar()
        return df.withColumn("_choices", small_array).select(
            *df.columns, F.inline("_choices")
        )
    salt_counts = (
        F.lit(ceil(count / ROWS_PER_SALT)) for count in (df.count(), small_count)
    )
    return _join_with_salts(df, small_df, [], *salt_counts)


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on all common column names, or cross join if there are none."""
    join_keys = [name for name in left.columns if name in right.columns]
    return left.join(right, join_keys) if join_keys else cross_join_small(left, right)


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], slice_rows: int
) -> DataFrame:
    """Return the keys that need more than one salt on either side, with each side's salt count."""
    tagged_keys = left.select(*on, F.lit(True).alias("_is_left")).union(
        right.select(*on, F.lit(False))
    )
    return materialize(
        clear_output_partitioning(tagged_keys.filter(all_not_null(on)))
        .groupBy(*on)
        .agg(
            F.ceil(F.count_if("_is_left") / slice_rows).alias("_left_slices"),
            F.ceil(F.count_if(~F.col("_is_left")) / slice_rows).alias("_right_slices"),
        )
        .filter(F.greatest("_left_slices", "_right_slices") > 1)
    )


def _join_by_skew(
    left: DataFrame, right: DataFrame, on: Sequence[str], skewed_keys: DataFrame
) -> DataFrame:
    if skewed_keys.isEmpty():
        return left.join(right, list(on))
    left, right = (
        lookup_join(
            clear_output_partitioning(side.filter(all_not_null(on))), skewed_keys, on
        )
        for side in (left, right)
    )
    return _join_with_salts(
        left, right, on, F.col("_left_slices"), F.col("_right_slices")
    )


def _join_with_salts(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_salt_count: Column,
    right_salt_count: Column,
) -> DataFrame:
    # An explicit partition count stops AQE from coalescing small inputs into a few tasks.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_salts = F.lit(MAX_SALTS_PER_PARTITION * num_partitions)
    requested = {"_left_slice": left_salt_count, "_right_slice": right_salt_count}
    salt_counts = {
        side: F.least(F.greatest(count, F.lit(1)), max_salts)
        for side, count in requested.items()
    }
    salted_keys = [*on, *salt_counts]

    def salt_and_replicate(
        df: DataFrame, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        return (
            df.withColumn(
                salt_column, F.pmod(F.xxhash64(*df.columns), salt_counts[salt_column])
            )
            .withColumn(
                other_salt_column,
                F.explode(F.sequence(F.expr("0L"), salt_counts[other_salt_column] - 1)),
            )
            .drop("_left_slices", "_right_slices")
            .repartition(num_partitions, *salted_keys)
        )

    salted_left = salt_and_replicate(left, "_left_slice", "_right_slice")
    salted_right = salt_and_replicate(right, "_right_slice", "_left_slice")
    return salted_left.join(salted_right.hint("merge"), salted_keys).drop(*salt_counts)
