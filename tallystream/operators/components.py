"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the number of iterations is polylogarithmic in the size of a component rather than
linear in its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.operators.skew import Salting
from tallystream.session import stage


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    src, dst = edges.columns
    oriented_edges = stage(
        edges.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
        )
        .filter("node != neighbour")
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        salting = Salting.measure(_symmetrize_edges(oriented_edges), ["node"])
        oriented_edges = stage(
            _small_star(_large_star(oriented_edges, salting), salting)
        )
    return oriented_edges.withColumnRenamed("neighbour", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.count("*").alias("degree"))
        .filter("lowest < node AND degree > 1")
        .isEmpty()
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _large_star(edges: DataFrame, salting: Salting) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.selectExpr("neighbour AS node", "node AS higher")
    return salting.join(
        reversed_edges, _lowest_neighbours(edges), "higher", "left"
    ).selectExpr("higher AS node", "coalesce(lowest, node) AS neighbour")


def _small_star(edges: DataFrame, salting: Salting) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        salting.join(edges, _lowest_neighbours(edges), "neighbour")
        .selectExpr(
            "IF(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
        )
        .distinct()
    )
