"""Deduplicate redelivered stream rows, no matter how late the duplicates arrive."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.sources.database import Draft
from rowsteward.streaming.deltas import DeltaTable

MAX_RANGES = 64


def deduplicate_and_append(
    draft: Draft, batch_df: DataFrame, seq_col: str, journal: str
) -> DataFrame:
    """Append the rows with an unseen ``seq_col`` value to the ``journal`` table and return them.

    Streaming ``dropDuplicates`` would keep every sequence number in executor state indefinitely and
    send all duplicates of a row to one task. Here they are partially aggregated before the shuffle.
    The journal is kept sorted, so Parquet statistics prune the pages outside the batch's ranges.
    """
    new_df = batch_df.dropDuplicates([seq_col])
    if draft.folders(journal):
        existing_df = draft.read(journal).filter(_build_range_filter(batch_df, seq_col))
        new_df = new_df.join(existing_df, seq_col, "left_anti").select(batch_df.columns)
    return DeltaTable(journal, sorted_by=seq_col).add(draft, new_df)


def _build_range_filter(batch_df: DataFrame, seq_col: str) -> Column:
    """Cover the batch with a few narrow ranges, so that one late row does not force a full scan."""
    min_seq, max_seq = batch_df.agg(F.min(seq_col), F.max(seq_col)).first()
    if min_seq is None:
        return F.lit(False)
    bucket = F.shiftright(seq_col, ((max_seq - min_seq) // MAX_RANGES).bit_length())
    ranges = batch_df.groupBy(bucket).agg(F.min(seq_col), F.max(seq_col)).collect()
    return reduce(
        operator.or_, (F.col(seq_col).between(low, high) for _, low, high in ranges)
    )
