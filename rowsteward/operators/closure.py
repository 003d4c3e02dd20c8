"""Transitive closure and reachability for directed graphs that may contain cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.operators.joins import lookup_join, union_all
from rowsteward.operators.pairs import salted_join
from rowsteward.sources.scratch import materialize

# Adaptive query execution handles skew on one side of a join. Skew on both sides needs salting.
MAX_UNTILED_FAN_OUT = 32


def transitive_closure(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return all pairs of distinct nodes connected by a path, with their distance as ``depth``.

    Any new shortest path of up to twice the current depth is a known path of exactly that depth plus
    another known path. Each pass therefore doubles the depth and extends only the longest paths.
    """
    not_self_loop = F.col(src_col) != F.col(dst_col)
    direct_df = edges_df.select(src_col, dst_col).filter(not_self_loop).distinct()
    paths_df = new_paths_df = materialize(direct_df.withColumn("depth", F.lit(1)))
    max_depth = 1
    while True:
        incoming_df = new_paths_df.filter(F.col("depth") == max_depth).select(
            src_col, F.col(dst_col).alias("_via")
        )
        outgoing_df = paths_df.withColumnRenamed(src_col, "_via")
        fan_out = _max_fan_out(incoming_df, outgoing_df)
        if not fan_out:
            return paths_df
        if fan_out > MAX_UNTILED_FAN_OUT:
            extended_df = salted_join(incoming_df, outgoing_df, ["_via"])
        else:
            extended_df = incoming_df.join(outgoing_df, "_via")
        depth = (F.min("depth") + max_depth).alias("depth")
        shortest_df = (
            extended_df.filter(not_self_loop).groupBy(src_col, dst_col).agg(depth)
        )
        new_paths_df = materialize(
            shortest_df.join(paths_df, [src_col, dst_col], "left_anti")
        )
        paths_df = paths_df.union(new_paths_df)
        max_depth = max_depth * 2


def _max_fan_out(incoming_df: DataFrame, outgoing_df: DataFrame) -> int | None:
    """Return the largest per-node min(incoming, outgoing) path count. If 0, no path can be extended."""
    combined_df = union_all(
        [incoming_df.withColumn("_arrives", F.lit(True)), outgoing_df]
    )
    min_count = F.least(F.count("_arrives"), F.count_if(F.isnull("_arrives"))).alias(
        "smaller"
    )
    return combined_df.groupBy("_via").agg(min_count).agg(F.max("smaller")).first()[0]


def find_reachable_nodes(
    seeds_df: DataFrame, edges_df: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return the nodes in the single-column ``seeds_df`` and all nodes reachable from them.

    The output column is ``dst_col``. Uses breadth-first search, without building node pairs.
    """
    edges_df = materialize(edges_df.select(src_col, dst_col))
    frontiers = [materialize(seeds_df.toDF(dst_col).distinct())]
    while not frontiers[-1].isEmpty():
        next_df = (
            lookup_join(edges_df, frontiers[-1], {src_col: dst_col}, "left_semi")
            .select(dst_col)
            .distinct()
        )
        frontiers.append(
            materialize(next_df.join(union_all(frontiers), dst_col, "left_anti"))
        )
    return union_all(frontiers)
