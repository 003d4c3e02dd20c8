"""Skew-resistant row numbering, ranking and top-N selection.

A Spark window sends each group, or the whole table, to a single task. These operators instead sort
into range partitions, process each partition, and carry a small aggregate from one to the next.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowsteward.errors import RowstewardError
from rowsteward.functions.logic import ascending
from rowsteward.functions.numbers import zero_if_null
from rowsteward.operators.joins import lookup_join, union_all
from rowsteward.sources.scratch import checkpoint_partitions

Order = Sequence[Column | str]

MAX_ROWS_IN_ONE_TASK = 100_000

# Ten buckets limit a window-ranked group to at most a fifth of an average task's rows.
_BUCKETS_PER_PARTITION = 10


def number_rows(df: DataFrame, order: Order, name: str, start: int = 1) -> DataFrame:
    """Sort the rows and number them consecutively from ``start`` in a bigint column ``name``.

    The numbers are stable across re-evaluations, and the result is written in sorted order.
    """
    return number_rows_with_next_start(df, order, name, start)[0]


def number_rows_with_next_start(
    df: DataFrame, order: Order, name: str, start: int
) -> tuple[DataFrame, int]:
    """Return the result of :func:`number_rows` and the next unused row number."""
    sorted_df = _range_partition_and_sort(df, order)
    # Collects only one row per partition, regardless of table size.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = start - first_position
        start += row_count
    if start > 2**63:
        raise RowstewardError(f"the numbers in {name} would exceed a bigint")
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return (
        sorted_df.withColumn(name, F.col("_position") + offset).drop(
            "_range", "_position"
        ),
        start,
    )


def with_preceding_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    value: Column,
    combine: Callable[[str], Column],
    name: str,
) -> DataFrame:
    """Add a running ``combine(value)`` over each group's preceding rows, null for the first row.

    ``combine`` must give the same result when applied to partial aggregates, as ``F.sum``, ``F.min``
    and ``F.max`` do. The aggregate of earlier partitions is prepended to each partition as one row.
    """
    return with_preceding_aggregates(df, by, order, {name: value}, combine)


def with_preceding_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    values: Mapping[str, Column],
    combine: Callable[[str], Column],
) -> DataFrame:
    """Apply :func:`with_preceding_aggregate` to ``values``, keyed by output name, in one sort."""
    sorted_df = _range_partition_and_sort(df.withColumns(dict(values)), [*by, *order])
    partition_window = Window.partitionBy(*by).orderBy("_range")
    row_window = Window.partitionBy(*by, "_range").orderBy(
        F.asc_nulls_first("_position")
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: combine(name).over(frame) for name in values}

    prefix_aggregates = (
        sorted_df.groupBy(*by, "_range")
        .agg(*(combine(name).alias(name) for name in values))
        .withColumns(aggregate_preceding(partition_window))
        .dropna(how="all", subset=list(values))
    )
    return (
        union_all([sorted_df, prefix_aggregates])
        .withColumns(aggregate_preceding(row_window))
        .filter(F.col("_position").isNotNull())
        .drop("_range", "_position")
    )


def _range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    # Checkpoint because range boundaries are sampled and can differ between evaluations.
    position_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return checkpoint_partitions(df.orderBy(*order).withColumns(position_cols))


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    name: str,
    direction: Callable[[str], Column] = ascending,
) -> DataFrame:
    """Add each row's rank within its group. Ties, including nulls, share a rank and leave a gap.

    Small groups are ranked with a window in one shuffle. A large group would overload a single
    task, so its distinct values are ranked across range partitions and joined back.
    """
    is_skewed = _in_skewed_bucket(df, by)
    small_groups = df.filter(~is_skewed)
    large_groups = df.filter(is_skewed)
    rank = (
        F.rank().over(Window.partitionBy(*by).orderBy(direction(column))).cast("bigint")
    )
    value_counts = large_groups.groupBy(*by, column).agg(F.count("*").alias(name))
    preceding_counts = with_preceding_aggregate(
        value_counts, by, [direction(column)], F.col(name), F.sum, name
    )
    ranks = preceding_counts.withColumn(name, zero_if_null(name) + 1)
    return union_all(
        [
            small_groups.withColumn(name, rank),
            lookup_join(large_groups, ranks, [*by, column], nulls_match=True),
        ]
    )


def _in_skewed_bucket(df: DataFrame, by: Sequence[str]) -> Column:
    """Build a predicate for rows whose group hashes to a bucket over twice the average size.

    It matches every large group, plus the few small groups that share a bucket with one.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = _BUCKETS_PER_PARTITION * num_partitions
    bucket = F.pmod(F.xxhash64(F.struct(*by)), num_buckets)
    # Collects only one row per bucket, regardless of the number of groups.
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = 2 * sum(bucket_sizes.values()) / num_buckets
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )


def top_rows(df: DataFrame, order: Order, limit: int, name: str) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1. Small results are numbered in one task."""
    if limit > MAX_ROWS_IN_ONE_TASK:
        return _top_per_group_by_range(df, [], order, limit, name)
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Order, limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task applies the limit locally
    before the shuffle. Larger limits use range partitioning. Both approaches avoid sending an
    entire large group to a single task.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return _top_per_group_by_range(df, by, order, limit, name)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, row_number).filter(F.col(name) <= limit)


def _top_per_group_by_range(
    df: DataFrame, by: Sequence[str], order: Order, limit: int, name: str
) -> DataFrame:
    counted = with_preceding_aggregate(df, by, order, F.expr("1L"), F.sum, name)
    return counted.filter(zero_if_null(name) < limit).withColumn(
        name, (zero_if_null(name) + 1).cast("int")
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], sequence_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the lowest ``sequence_col``. Tied rows must be identical."""
    return _pick_per_key(df, key_cols, sequence_col, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], sequence_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the highest ``sequence_col``. Tied rows must be identical."""
    return _pick_per_key(df, key_cols, sequence_col, F.max_by)


def _pick_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    sequence_col: str,
    agg_func: Callable[[Column, str], Column],
) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in key_cols))
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(values, sequence_col).alias("_picked")
    )
    return deduplicated.select(*key_cols, "_picked.*").select(df.columns)
