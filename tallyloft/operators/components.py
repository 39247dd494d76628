"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path, and no iteration adds edges. Each step is a per-node
minimum and a join, so a node's neighbours are never collected into an adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft import storage
from tallyloft.operators.joins import lookup_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for each node linked to another in a two-column edge list.

    Each component is identified by its smallest node.
    """
    spark = edge_list.sparkSession
    src, dst = edge_list.columns
    edges = (
        edge_list.filter(F.col(src) != F.col(dst))
        .select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
        )
        .distinct()
    )
    previous_dir = None
    while True:
        checkpoint_dir = storage.work_folder(spark, "components")
        edges = storage.write_and_reread(edges, checkpoint_dir)
        if previous_dir:
            storage.discard(spark, previous_dir)
        if _is_star_forest(edges):
            break
        edges = _small_star(_large_star(edges))
        previous_dir = checkpoint_dir

    roots = edges.select(F.col("neighbour").alias("node"), "neighbour").distinct()
    return edges.unionByName(roots).withColumnRenamed("neighbour", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "neighbour").union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame, lookup_edges: DataFrame) -> DataFrame:
    min_neighbours = lookup_edges.groupBy("node").agg(
        F.min("neighbour").alias("smallest")
    )
    return lookup_join(edges, min_neighbours, "node", "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of that node and its neighbours."""
    reversed_edges = edges.select(
        F.col("neighbour").alias("node"), F.col("node").alias("greater")
    )
    return _with_min_neighbour(reversed_edges, edges).select(
        F.col("greater").alias("node"),
        F.coalesce("smallest", "node").alias("neighbour"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = F.col("neighbour") == F.col("smallest")
    source_node = F.when(is_min_neighbour, F.col("node")).otherwise(F.col("neighbour"))
    return (
        _with_min_neighbour(edges, edges)
        .select(source_node.alias("node"), F.col("smallest").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
        .filter((F.col("smallest") < F.col("node")) & (F.col("degree") > 1))
        .isEmpty()
    )
