"""Enforce multiple unique constraints as if rows were inserted sequentially.

With a single key, the first row wins. With several, a rejected row does not block later rows, so
results can depend on a chain of earlier inserts. Joins resolve the common cases: a row that is first
on all its keys is accepted, and rows that conflict with it are rejected. The remaining rows form
connected components that are scanned in parallel. Only components larger than a block are split
into blocks, in sequence order; rows that depend on an earlier block are deferred to the next pass.
"""

from collections.abc import Iterator, Sequence
from math import ceil, inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.functions.logic import all_of, first_matching_label
from rowsteward.operators.components import connected_components
from rowsteward.operators.integrity import find_duplicate_keys
from rowsteward.operators.joins import lookup_join, union_all, with_parent_flag
from rowsteward.schema import Unique
from rowsteward.sources.scratch import materialize

BLOCK_ROWS = 500_000

# For up to a tenth of a block, a single-task scan is faster than finding connected components.
_SINGLE_BLOCK_DIVISOR = 10


def find_rejected_inserts(
    df: DataFrame,
    keys: Sequence[Unique],
    sequence_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the rows rejected when inserting by ascending ``sequence_col``, a unique number.

    ``verdict`` names the first key that conflicts with an earlier accepted row, and ``blocked_by``
    is that row's sequence number.
    """
    key_id_cols = [f"_claim_{index}" for index in range(len(keys))]
    conflicts_df = materialize(
        _find_conflicting_rows(df, dict(zip(key_id_cols, keys)), sequence_col)
    )
    accepted_df = _find_accepted_rows(conflicts_df, key_id_cols, block_rows).join(
        conflicts_df, "_row"
    )
    joined_df, blocking_rows = conflicts_df, {}
    for key, key_id_col in zip(keys, key_id_cols):
        owner_col = f"{key_id_col}_holder"
        joined_df = lookup_join(
            joined_df,
            accepted_df.select(key_id_col, F.col("_row").alias(owner_col)),
            key_id_col,
        )
        blocking_rows[key.name] = F.when(
            F.col(owner_col) < F.col("_row"), F.col(owner_col)
        )
    return joined_df.select(
        F.col("_row").alias(sequence_col),
        first_matching_label(
            {name: row.isNotNull() for name, row in blocking_rows.items()}
        ).alias("verdict"),
        F.coalesce(*blocking_rows.values()).alias("blocked_by"),
    ).filter(F.col("blocked_by").isNotNull())


def _find_conflicting_rows(
    df: DataFrame, keys: dict[str, Unique], sequence_col: str
) -> DataFrame:
    """Return rows with a duplicate key, encoding each key value as its lowest sequence number."""
    joined_df = df
    for key_id_col, key in keys.items():
        duplicates_df = find_duplicate_keys(
            df, key.columns, F.min(sequence_col).alias(key_id_col)
        )
        joined_df = lookup_join(joined_df, duplicates_df.drop("row_count"), key.columns)
    return joined_df.filter(F.coalesce(*keys).isNotNull()).select(
        F.col(sequence_col).alias("_row"),
        *(F.coalesce(name, sequence_col).alias(name) for name in keys),
    )


def _find_accepted_rows(
    conflicts_df: DataFrame, key_id_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Return the sequence numbers of the rows accepted across all passes."""
    is_first = all_of(F.col(key_id_col) == F.col("_row") for key_id_col in key_id_cols)
    single_task_limit = block_rows // _SINGLE_BLOCK_DIVISOR
    results, pending_df, count = [], conflicts_df, inf
    while True:
        results.append(pending_df.withColumn("_accepted", is_first))
        remaining_df = materialize(_get_pending_rows(results[-1], key_id_cols))
        pending_df, count, previous_count = (
            _renumber_keys(remaining_df, key_id_cols),
            remaining_df.count(),
            count,
        )
        if count <= single_task_limit or 2 * count > previous_count:
            break
    if count > single_task_limit:
        results += _scan_groups(materialize(pending_df), key_id_cols, block_rows)
    elif count:
        results.append(
            _scan_blocks(
                pending_df.withColumn("_group", F.lit(0)).repartition(1), key_id_cols
            )
        )
    return union_all(df.filter("_accepted").select("_row") for df in results)


def _scan_groups(
    pending_df: DataFrame, key_id_cols: Sequence[str], block_rows: int
) -> list[DataFrame]:
    edges_df = pending_df.select(
        "_row", F.explode(F.array(*key_id_cols)).alias("_claimant")
    )
    components_df = connected_components(edges_df, "_row", "_claimant")
    grouped_df = lookup_join(pending_df, components_df, {"_row": "node"}).select(
        *pending_df.columns, F.coalesce("component", "_row").alias("_group")
    )
    oversized_df = (
        components_df.groupBy("component").count().filter(F.col("count") >= block_rows)
    )
    grouped_df = materialize(
        with_parent_flag(grouped_df, oversized_df, {"_group": "component"}, "_large")
    )
    num_partitions = int(
        pending_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    results = [
        _scan_blocks(
            grouped_df.filter("NOT _large").repartition(num_partitions, "_group"),
            key_id_cols,
        )
    ]
    pending_df = grouped_df.filter("_large")
    while num_blocks := ceil(pending_df.count() / block_rows):
        blocks_df = _renumber_keys(pending_df, key_id_cols).repartitionByRange(
            num_blocks, "_group", "_row"
        )
        results.append(_scan_blocks(blocks_df, key_id_cols))
        pending_df = materialize(_get_pending_rows(results[-1], key_id_cols))
    return results


def _get_pending_rows(results_df: DataFrame, key_id_cols: Sequence[str]) -> DataFrame:
    """Return the unresolved rows that do not conflict with a newly accepted row."""
    accepted_df = results_df.filter("_accepted")
    pending_df = results_df.filter(~F.col("_accepted"))
    for key_id_col in key_id_cols:
        pending_df = lookup_join(pending_df, accepted_df, key_id_col, "left_anti")
    return pending_df.drop("_accepted")


def _renumber_keys(pending_df: DataFrame, key_id_cols: Sequence[str]) -> DataFrame:
    """Replace each key id with the lowest sequence number among the pending rows that share it."""
    renumbered_df = pending_df
    for key_id_col in key_id_cols:
        first_rows_df = pending_df.groupBy(key_id_col).agg(
            F.min("_row").alias("_first")
        )
        renumbered_df = lookup_join(
            renumbered_df, first_rows_df, key_id_col
        ).withColumn(key_id_col, F.col("_first"))
        renumbered_df = renumbered_df.drop("_first")
    return renumbered_df


def _scan_blocks(blocks_df: DataFrame, key_id_cols: Sequence[str]) -> DataFrame:
    """Add an ``_accepted`` column: true if accepted, null if rejected, false if deferred."""

    def scan_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = None
        for batch in batches:
            statuses = []
            for group, row_id, *key_ids in zip(*batch.to_pydict().values()):
                if group != current_group:
                    current_group = group
                    first_row_id = row_id
                    accepted_keys = set()
                    pending_keys = set()
                row_keys = set(enumerate(key_ids))
                if row_keys & accepted_keys:
                    statuses.append(None)
                elif row_keys & pending_keys or min(key_ids) < first_row_id:
                    pending_keys |= row_keys
                    statuses.append(False)
                else:
                    accepted_keys |= row_keys
                    statuses.append(True)
            yield batch.append_column("_accepted", pa.array(statuses, pa.bool_()))

    sorted_df = blocks_df.select("_group", "_row", *key_id_cols).sortWithinPartitions(
        "_group", "_row"
    )
    schema = sorted_df.withColumn("_accepted", F.lit(None).cast("boolean")).schema
    return materialize(sorted_df.mapInArrow(scan_block, schema))
