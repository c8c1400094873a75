"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of steps grows
with the logarithm of a component's size rather than its diameter, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.operators.skew import salted_join
from sparkmarts.runtime.scratch import checkpoint_dataframe


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Roots have no row of their own in the result.
    """
    src, dst = input_edges.columns
    oriented = input_edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = checkpoint_dataframe(oriented.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = salted_join(edges, min_neighbours, ["root"], "left")
    return checkpoint_dataframe(
        joined.selectExpr("node", "coalesce(lowest, root) AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_edges = salted_join(edges, min_neighbours, ["node"], "inner").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return checkpoint_dataframe(new_edges.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, is_leaf)"
    )
    degrees = endpoints.groupBy("member").agg(
        F.expr("any(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()
