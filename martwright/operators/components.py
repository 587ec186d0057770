"""Connected components of a graph given as an edge list.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Each iteration roughly halves path lengths and never increases the
edge count. No node's adjacency list is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup
from martwright.storage.scratch import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs_df`` has two columns of the same type. Roots and nodes with only self-loops are omitted.
    """
    src_col, dst_col = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges_df = checkpoint(edges_df.filter(F.col("high") != F.col("low")).distinct())
    while True:
        nodes_df = checkpoint(_nodes_with_lower_neighbours(edges_df))
        if nodes_df.filter(F.col("degree") > 1).isEmpty():
            return edges_df.toDF("node", "root")
        edges_df = checkpoint(_small_star(checkpoint(_large_star(edges_df, nodes_df))))


def _nodes_with_lower_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the smallest neighbour and the degree of each node that has a smaller neighbour.

    At convergence, all of these degrees are 1.
    """
    bidirectional_df = edges_df.union(edges_df.select("low", "high")).toDF(
        "node", "neighbour"
    )
    nodes_df = bidirectional_df.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
    )
    return nodes_df.filter(F.col("lowest") < F.col("node"))


def _large_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup(
        edges_df, nodes_df.select(F.col("node").alias("low"), "lowest"), ["low"]
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges_df, min_neighbours_df, ["high"])
        .select(source_node, "lowest")
        .toDF("high", "low")
        .distinct()
    )
