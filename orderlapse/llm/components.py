"""Distributed connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases
the edge count or collects a node's adjacency list: minima use map-side aggregation, and the joins
are structured so that adaptive query execution (AQE) can split partitions skewed by a hot node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, stack, when

from orderlapse.llm.frames import settle
from orderlapse.sources.scratch import passing_steps


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` for each non-isolated node, given (left_id, right_id) edges.

    Each component is labelled with its smallest node id.
    """
    id_cols = ("left_id", "right_id")
    edges_df = pairs_df.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    )
    # The graph converges to a star forest, where a node with a smaller neighbour has no others.
    is_unconverged = (col("smallest") < col("id")) & (col("smallest") < col("largest"))
    edges_df = edges_df.filter(col("high") != col("low"))
    with passing_steps() as drop_old_checkpoints:
        while True:
            edges_df = settle(edges_df)
            drop_old_checkpoints()
            nodes_df = settle(_neighbour_bounds(edges_df))
            roots_df = nodes_df.select("id", least("id", "smallest").alias("component"))
            if nodes_df.filter(is_unconverged).isEmpty():
                return roots_df
            edges_df = _small_star(_large_star(edges_df, roots_df))


def _neighbour_bounds(edges_df: DataFrame) -> DataFrame:
    bidirectional_df = edges_df.select(
        stack(lit(2), "high", "low", "low", "high").alias("id", "other")
    )
    return bidirectional_df.groupBy("id").agg(
        F.min("other").alias("smallest"), F.max("other").alias("largest")
    )


def _large_star(edges_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(roots_df, col("low") == col("id"))
    return joined_df.select("high", col("component").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours_df = (
        edges_df.groupBy("high").agg(F.min("low").alias("root")).hint("rebalance")
    )
    child_id = when(col("low") == col("root"), col("high")).otherwise(col("low"))
    joined_df = edges_df.join(min_neighbours_df, "high")
    return joined_df.select(child_id.alias("high"), col("root").alias("low")).distinct()
