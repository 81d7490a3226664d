"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
iteration count grows logarithmically with the longest path, and the edge count never increases.
Neighbourhoods are aggregated with `min`, which avoids collecting a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.operators.joins import lookup_join
from storemart.session import checkpoint_df


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `input_edges` has two columns of node ids and is treated as undirected.
    """
    src, dst = input_edges.columns
    edges = checkpoint_df(
        input_edges.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_df(_small_star(checkpoint_df(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined = lookup_join(edges, min_neighbours, "low")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    src_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, min_neighbours, "high", "inner")
    return joined.select(
        src_node.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    nodes = edges.select(F.posexplode(F.array("low", "high")).alias("points", "node"))
    degrees = nodes.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("points").alias("points")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()
