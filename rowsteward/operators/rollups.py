"""Per-parent aggregation of several child tables, without joining the children to each other."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.functions.numbers import zero_if_null


@dataclass(frozen=True)
class ChildAggregation:
    """A child table, the output column for its row count, and its named sums and counts."""

    rows: DataFrame
    count: str
    totals: Mapping[str, Column] = field(default_factory=dict)


def roll_up(
    parent: DataFrame, key: str, *children: ChildAggregation, fan_out: bool = False
) -> DataFrame:
    """Add each child table's row count and totals to the parent rows, defaulting to zero.

    With ``fan_out``, the totals match those of chained left joins, where each row is duplicated
    for every combination of the other children's rows. They are computed by multiplying the
    per-parent aggregates, so each table is still read only once.
    """
    for child in children:
        measures = {child.count: F.count("*"), **child.totals}
        child_totals = child.rows.groupBy(key).agg(
            *(m.alias(n) for n, m in measures.items())
        )
        parent = parent.join(child_totals, key, "left").withColumns(
            {n: zero_if_null(n) for n in measures}
        )
    if not fan_out:
        return parent
    for child in children:
        fan_out_factor = F.greatest(child.count, F.lit(1))
        sibling_columns = (
            name for other in children if other is not child for name in other.totals
        )
        parent = parent.withColumns(
            {name: F.col(name) * fan_out_factor for name in sibling_columns}
        )
    return parent
