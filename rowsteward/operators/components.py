"""Connected components of an undirected graph, by alternating large-star and small-star steps.

Each step is one aggregation and one many-to-one join over the edges, so high-degree nodes do not
overload a single task. The number of passes grows logarithmically with component size
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.operators.joins import lookup_join
from rowsteward.sources.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node in that component.

    The smallest node itself is omitted from the result. Edges with a null endpoint are ignored.
    """
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("component")
    edges_df = materialize(
        df.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("component").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if smaller still."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), {"component": "node"})
    return joined_df.select(
        "node", F.coalesce("lowest", "component").alias("component")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    larger_node = F.coalesce(F.nullif("component", "lowest"), "node")
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), "node")
    return joined_df.select(
        larger_node.alias("node"), F.col("lowest").alias("component")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour is a leaf."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("component", "node")).alias("is_upper", "node")
    )
    is_inner = (F.max("is_upper") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
