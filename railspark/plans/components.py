"""Distributed connected components for large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from railspark.plans.checkpoints import RollingCheckpoint
from railspark.plans.joins import prepare_for_skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` with `lowest`, the minimum node in its component.

    `edges` is an undirected edge list with columns `node` and `neighbour`. Large-star and
    small-star steps alternate until every component is a star centred on its minimum node (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014). This converges in about log n
    steps even on a long chain. A node's edges are only aggregated or joined, never collected.
    """
    node = col("node")
    neighbour = col("neighbour")
    lowest = col("lowest")
    edges = edges.select(greatest(node, neighbour), least(node, neighbour))
    edges = edges.toDF("node", "neighbour")
    checkpoint = RollingCheckpoint(edges.sparkSession)
    while True:
        checkpoint.advance()
        edges = checkpoint.pin(edges.filter(node != neighbour).distinct())
        symmetric_edges = edges.union(edges.select(neighbour, node))
        nodes, metrics = checkpoint.pin_and_measure(
            symmetric_edges.groupBy("node").agg(
                least(node, F.min(neighbour)).alias("lowest"),
                count("*").alias("degree"),
            ),
            unsettled=count_if((lowest < node) & (col("degree") > 1)),
        )
        if not metrics["unsettled"]:
            return nodes.drop("degree")
        large_star = symmetric_edges.filter(neighbour > node).join(nodes, "node")
        edges = _small_star(
            large_star.select(neighbour, lowest).toDF("node", "neighbour").distinct()
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    rewired_edges = edges.join(prepare_for_skew_join(min_neighbours), "node").select(
        "neighbour", "lowest"
    )
    return rewired_edges.union(min_neighbours).toDF("node", "neighbour")
