"""Traversal of self-referencing tables, such as an employee-to-manager hierarchy.

Pointer jumping doubles the distance covered in each iteration, so a chain of a million nodes takes
twenty iterations. The transitive closure is never built: the state holds one row per internal node
and shrinks as nodes are resolved. Leaves, which make up most of a hierarchy, skip the iterations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.functions.logic import first_matching_label, is_true
from rowsteward.functions.numbers import zero_if_null
from rowsteward.operators.joins import (
    lookup_join,
    union_all,
    where_referenced,
    with_parent_flag,
)
from rowsteward.sources.scratch import materialize


def find_roots(df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``chain_state``, root (``top``) and ``depth`` below that root.

    A chain is ``rooted`` if its root has no parent, and ``broken`` if the root references a missing
    parent. It is ``cyclic`` if it leads into a cycle, in which case ``top`` and ``depth`` are null.
    """
    nodes = df.select(F.col(key_col).alias("node"), F.col(parent_col).alias("parent"))
    internal_nodes = where_referenced(nodes, nodes, {"node": "parent"})
    parent_exists = F.col("known")
    paths = materialize(
        with_parent_flag(internal_nodes, nodes, {"parent": "node"}, "known").select(
            "node",
            F.when(parent_exists, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("top"),
            parent_exists.cast("bigint").alias("depth"),
            first_matching_label(
                {"rooted": F.isnull("parent"), "broken": ~parent_exists}
            ).alias("state"),
        )
    )
    is_unresolved = F.col("state").isNull()
    resolved_paths, previous_count = [], None
    # Depths are contiguous, so if an iteration resolves nothing, the remaining paths are cyclic.
    while (unresolved_count := paths.filter(is_unresolved).count()) not in (
        0,
        previous_count,
    ):
        previous_count = unresolved_count
        resolved_paths.append(paths.filter(~is_unresolved))
        paths = materialize(_extend_paths(paths.filter(is_unresolved), resolved_paths))
    internal_paths = union_all([*resolved_paths, paths])

    is_root = F.col("top").isNull()
    state = first_matching_label({"rooted": F.isnull("parent"), "broken": is_root})
    is_resolved = F.col("state").isNotNull()
    return lookup_join(nodes, internal_paths, {"parent": "node"}).select(
        F.col("node").alias(key_col),
        F.coalesce(state, "state", F.lit("cyclic")).alias("chain_state"),
        F.when(is_root, F.col("node")).when(is_resolved, F.col("top")).alias("top"),
        F.when(is_root, 0).when(is_resolved, F.col("depth") + 1).alias("depth"),
    )


def _extend_paths(paths: DataFrame, resolved_paths: Sequence[DataFrame]) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current endpoint."""
    next_paths = union_all([paths, *resolved_paths]).select(
        "node", F.struct("top", "depth", "state").alias("onward")
    )
    depth = (F.col("depth") + F.col("onward.depth")).alias("depth")
    extended = lookup_join(paths, next_paths, {"top": "node"}, "inner")
    # Paths converge on a few nodes, so repartition to avoid skewing them into ever fewer files.
    return extended.select("node", "onward.top", depth, "onward.state").repartition(
        "node"
    )


def aggregate_descendants(
    df: DataFrame, key_col: str, parent_col: str, amount_col: str
) -> DataFrame:
    """Count each internal node's ``children`` and ``descendants``, and sum the latter as ``total``.

    Nodes in a cycle are all descendants of one another. Each descendant is counted once, and a node
    is never its own descendant.
    """
    nodes = df.select(
        F.col(key_col).alias("node"),
        F.nullif(F.col(parent_col), F.col(key_col)).alias("parent"),
        zero_if_null(amount_col).alias("own"),
    )
    child_totals = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.sum("own").alias("total")
    )
    internal_nodes = materialize(nodes.join(child_totals, "node"))
    subtree_totals, cyclic_paths = _aggregate_subtrees(internal_nodes)
    totals = internal_nodes.select("node", "children").join(subtree_totals, "node")
    if cyclic_paths is not None:
        totals = _with_cycle_totals(totals, internal_nodes, cyclic_paths)
    descendants = F.col("descendants").cast("bigint")
    return totals.select(F.col("node").alias(key_col), "children", descendants, "total")


def _aggregate_subtrees(
    internal_nodes: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return each node's subtree totals and the final state of any nodes that lead into cycles.

    After k iterations a node holds the child totals of all nodes fewer than 2**k levels below it,
    and ``jump`` is its ancestor 2**k levels up. Each iteration propagates those totals to ``jump``.
    ``lowest`` is the minimum id along that path, and ends up identifying the cycle. Totals for
    nodes in a cycle are meaningless.
    """
    active_nodes = internal_nodes.select(
        "node",
        F.col("parent").alias("jump"),
        F.col("node").alias("lowest"),
        F.col("children").alias("descendants"),
        "total",
    )
    has_jump = F.col("jump").isNotNull()
    completed, target_count = [], None
    while True:
        completed.append(active_nodes.filter(~has_jump))
        active_nodes = materialize(
            _propagate_to_ancestors(active_nodes.filter(has_jump))
        )
        previous_target_count = target_count
        target_count, relabelled = (
            active_nodes.filter(has_jump)
            .agg(F.count_distinct("jump"), F.bool_or("relabelled"))
            .first()
        )
        # Once jump targets stop merging, further iterations only permute the nodes within cycles.
        if target_count == 0 or (
            target_count == previous_target_count and not relabelled
        ):
            break
    totals = (
        union_all([*completed, active_nodes])
        .groupBy("node")
        .agg(*_sum_expressions(active_nodes))
    )
    return totals, active_nodes.filter(has_jump) if target_count else None


def _propagate_to_ancestors(active_nodes: DataFrame) -> DataFrame:
    next_jumps = active_nodes.select("node", F.struct("jump", "lowest").alias("onward"))
    advanced_nodes = lookup_join(active_nodes, next_jumps, {"jump": "node"}).select(
        "node",
        "onward.jump",
        F.least("lowest", "onward.lowest").alias("lowest"),
        is_true(F.col("onward.lowest") < F.col("lowest")).alias("relabelled"),
        "descendants",
        "total",
    )
    contributions = active_nodes.select(
        F.col("jump").alias("node"), "descendants", "total"
    )
    return (
        union_all([advanced_nodes, contributions])
        .groupBy("node")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("jump", "lowest", "relabelled")
            ),
            *_sum_expressions(active_nodes),
        )
    )


def _sum_expressions(df: DataFrame) -> list[Column]:
    """Build sums that tolerate overflow, as cycle totals double each iteration and are discarded."""
    types = dict(df.dtypes)
    return [
        F.try_sum(name).try_cast(types[name]).alias(name)
        for name in ("descendants", "total")
    ]


def _with_cycle_totals(
    totals: DataFrame, internal_nodes: DataFrame, cyclic_paths: DataFrame
) -> DataFrame:
    """Set each cycle member's totals to those of its connected component, excluding itself."""
    cycle_members = where_referenced(
        cyclic_paths, cyclic_paths, {"node": "jump"}
    ).select("node", "lowest")
    labelled = lookup_join(
        cyclic_paths.select("node", "jump"), cycle_members, {"jump": "node"}, "inner"
    )
    component_totals = (
        labelled.join(internal_nodes, "node")
        .groupBy("lowest")
        .agg(F.sum("children").alias("loop_size"), F.sum("total").alias("loop_total"))
    )
    member_totals = (
        lookup_join(cycle_members, component_totals, "lowest")
        .join(internal_nodes, "node")
        .select(
            "node",
            "children",
            (F.col("loop_size") - 1).alias("descendants"),
            (F.col("loop_total") - F.col("own")).alias("total"),
        )
    )
    return union_all([totals.join(cycle_members, "node", "left_anti"), member_totals])
