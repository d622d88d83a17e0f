"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of iterations is logarithmic in path length, and the edge list never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from lakewright.operators.skew import with_group_min
from lakewright.scratch import materialize, step
from lakewright.sqltext import col


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected ``node`` to the minimum node of its ``component``.

    Isolated nodes and each component's minimum node are omitted. Every iteration is materialized,
    which truncates lineage and limits recomputation after an executor loss to one iteration.
    """
    oriented_edges = input_edges.select(
        greatest(col(src_col), col(dst_col)).alias("high"),
        least(col(src_col), col(dst_col)).alias("low"),
    )
    with step() as scope:
        edges = materialize(oriented_edges.filter("high != low").distinct())
        while not _is_star_forest(edges):
            previous_edges, edges = edges, materialize(_small_star(_large_star(edges)))
            scope.free(previous_edges)
        scope.keep(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    return (
        with_group_min(_symmetrize_edges(edges), "node", "neighbour", "lowest")
        .filter("neighbour > node")
        .selectExpr("neighbour AS high", "least(node, lowest) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        with_group_min(edges, "high", "low", "lowest")
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), count("*").alias("degree"))
        .filter("lowest < node AND degree > 1")
        .isEmpty()
    )
