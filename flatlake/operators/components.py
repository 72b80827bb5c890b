"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Even a
long chain converges in a number of iterations that is roughly logarithmic in its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from flatlake.operators import skew
from flatlake.storage import materialize

# Adds a ``least`` column holding the minimum neighbour of each edge's ``node``.
MinNeighbourFn = Callable[[DataFrame], DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component. Roots themselves are omitted.

    ``edges`` must have two columns of the same orderable type.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("other")
    )
    links = materialize(links.filter(F.col("node") != F.col("other")).distinct())
    while (stats := _compute_graph_stats(links)).has_chains:
        add_min_neighbour = (
            _with_min_neighbour_by_join
            if stats.max_degree > skew.ROWS_PER_PIECE
            else _with_min_neighbour_by_window
        )
        links = materialize(
            _small_star(_large_star(links, add_min_neighbour), add_min_neighbour)
        )
    return links.withColumnRenamed("other", "root")


def _compute_graph_stats(links: DataFrame) -> Row:
    """Return ``max_degree`` and ``has_chains``, which is true if any node with a smaller neighbour has degree > 1."""
    return (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("other") < F.col("node")).alias("has_lesser"),
        )
        .agg(
            F.max("degree").alias("max_degree"),
            F.bool_or(F.col("has_lesser") & (F.col("degree") > 1)).alias("has_chains"),
        )
        .first()
    )


def _large_star(links: DataFrame, add_min_neighbour: MinNeighbourFn) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        add_min_neighbour(_symmetrize_edges(links))
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
    )


def _small_star(links: DataFrame, add_min_neighbour: MinNeighbourFn) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        add_min_neighbour(links)
        .select(source_node.alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return links.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_min_neighbour_by_window(links: DataFrame) -> DataFrame:
    return links.withColumn("least", F.min("other").over(Window.partitionBy("node")))


def _with_min_neighbour_by_join(links: DataFrame) -> DataFrame:
    """Add the minimum neighbour with a salted join, so a high-degree node's edges are spread across tasks."""
    materialized_df = materialize(links)
    min_neighbours_df = materialized_df.groupBy("node").agg(
        F.min("other").alias("least")
    )
    return skew.salted_join(
        materialized_df,
        min_neighbours_df,
        ["node"],
        spread_by=F.xxhash64("other", F.spark_partition_id()),
    )
