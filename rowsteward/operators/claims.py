"""Find the writes to a unique column that would be rejected if applied sequentially.

A claim is a write that sets the value of one row, its owner. It is rejected if another owner has
that value at the time. Otherwise it releases the old value, so results can form a dependency chain.

Owners with no conflicts are filtered out first. If few claims remain, a single task replays them.
Otherwise each pass bounds the interval during which each claim holds its value and resolves every
claim that those bounds determine. This takes about two passes per ownership transfer in the longest
chain, and no task has to process all the claims for one value or owner.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.functions.logic import is_true
from rowsteward.operators.joins import lookup_join, union_all, where_exists
from rowsteward.operators.ordering import (
    with_preceding_aggregates,
    with_preceding_aggregate,
)
from rowsteward.sources.scratch import materialize

MAX_REPLAY_ROWS = 200_000

_FIRST, _NEVER = -(2**63), 2**63 - 1


def find_rejected_claims(
    initial_df: DataFrame, claims_df: DataFrame, max_replay_rows: int = MAX_REPLAY_ROWS
) -> DataFrame:
    """Return the ``sequence`` of each rejected row of ``claims_df`` (``owner``, ``value``, ``sequence``).

    ``initial_df`` has each ``owner``'s initial ``value``, without duplicates. Null values never
    conflict. A claim with a null owner represents a new row that no other claim modifies.
    """
    seed_df = initial_df.select(
        "owner", "value", F.lit(_FIRST).alias("sequence")
    ).dropna()
    owner_key = F.struct(
        "owner", F.when(F.isnull("owner"), F.col("sequence")).alias("new")
    )
    events_df = materialize(
        seed_df.union(claims_df.select(seed_df.columns)).withColumn("owner", owner_key)
    )
    values_df = (
        events_df.dropna()
        .groupBy("value")
        .agg((F.min("owner") != F.max("owner")).alias("twice"))
    )
    conflicts_df = lookup_join(
        events_df, values_df.filter("twice"), "value", "left_semi"
    )
    events_df = materialize(where_exists(events_df, conflicts_df, "owner"))
    return (
        _replay(events_df)
        if events_df.count() <= max_replay_rows
        else _resolve_iteratively(events_df)
    )


def _replay(events_df: DataFrame) -> DataFrame:
    def replay(claims: pa.Table) -> pa.Table:
        owner_by_value = {}
        value_by_owner = {}
        rejected = []
        for claim in claims.sort_by("sequence").to_pylist():
            owner = tuple(claim["owner"].values())
            value = claim["value"]
            if value is not None and owner_by_value.get(value, owner) != owner:
                rejected.append(claim["sequence"])
            else:
                owner_by_value.pop(value_by_owner.get(owner), None)
                owner_by_value[value], value_by_owner[owner] = owner, value
        return pa.table({"sequence": pa.array(rejected, pa.int64())})

    return materialize(events_df.groupBy().applyInArrow(replay, "sequence bigint"))


def _resolve_iteratively(events_df: DataFrame) -> DataFrame:
    always_granted = (F.col("sequence") == _FIRST) | F.isnull("value")
    events_df = events_df.withColumn("granted", F.when(always_granted, True))
    rejected_dfs = [events_df.filter("NOT granted")]
    while not events_df.filter(F.isnull("granted")).isEmpty():
        events_df = materialize(
            _resolve_claims(events_df.filter("granted IS NOT false"))
        )
        rejected_dfs.append(events_df.filter("NOT granted"))
    return union_all(rejected_dfs).select("sequence")


def _resolve_claims(events_df: DataFrame) -> DataFrame:
    """Set ``granted`` for the claims whose result does not depend on unresolved claims.

    A granted claim holds its value at least until the owner's next claim. Any claim holds it at
    most until the owner's next granted claim or next claim for the same value.
    """
    sequence = F.col("sequence")
    granted = F.col("granted")
    descending = [F.desc("sequence")]
    lookahead_exprs = {"next": sequence, "next_granted": F.when(granted, sequence)}
    bounds_df = materialize(
        with_preceding_aggregates(
            events_df, ["owner"], descending, lookahead_exprs, F.min
        )
    )
    bounds_df = materialize(
        with_preceding_aggregate(
            bounds_df, ["owner", "value"], descending, sequence, F.min, "renewal"
        )
    )
    interval_ends = {
        "surely_held": F.when(granted, F.least("next", F.lit(_NEVER))),
        "maybe_held": F.least("next_granted", "renewal", F.lit(_NEVER)),
    }
    is_taken = F.col("surely_held") > sequence
    is_free = ~is_true(F.col("maybe_held") > sequence)
    status = F.when(is_taken, False).when(is_free, True)
    ownership_df = with_preceding_aggregates(
        bounds_df, ["value"], ["sequence"], interval_ends, F.max
    )
    return ownership_df.withColumn("granted", F.coalesce(granted, status)).select(
        events_df.columns
    )
