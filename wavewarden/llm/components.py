"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014).

No step collects a node's adjacency list: minima use partial aggregation, and adaptive query
execution can split the joins back to the edges. The number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wavewarden.llm.corpus import stage_to_scratch


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return each `node` and its `root`, the smallest node reachable over the edges (`a`, `b`).

    Root nodes are omitted. Each pass is materialized, so losing an executor reruns only that pass.
    """
    oriented = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = stage_to_scratch(oriented.distinct())
    while not _is_star_forest(edges):
        edges = stage_to_scratch(_small_star(stage_to_scratch(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    minima = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(minima, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Spark splits a skewed join only if both sides come straight from a shuffle.
    return stage_to_scratch(edges.groupBy("high").agg(F.min("low").alias("least")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        expr("any(points) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").count() == 0
