"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import persisted


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node of the edges ``a, b``.

    Alternates two steps until nothing changes: every node hands the smallest
    node it knows to its larger neighbours, then to its smaller ones. The edges
    turn into stars around the smallest nodes in about log(n) passes. Each pass
    is two aggregations and a join on the edge table; nothing leaves the cluster.
    """
    stars, state = edges.where("a != b").select("a", "b"), None
    while True:
        both = stars.selectExpr("a AS node", "b AS other").union(stars.selectExpr("b AS node", "a AS other"))
        larger = _handed(both).where("other > node").selectExpr("least_node AS a", "other AS b")
        stars = persisted(larger.distinct(), "component-edges")
        smaller = _handed(stars.selectExpr("greatest(a, b) AS node", "least(a, b) AS other"))
        stars = persisted(
            smaller.selectExpr("least_node AS a", "explode(array(node, other)) AS b").where("a != b").distinct(), "component-edges"
        )
        # An order-independent sum over the edges shows whether the pass has changed any.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    members = stars.selectExpr("greatest(a, b) AS node", "least(a, b) AS component")
    centres = members.selectExpr("component AS node", "component").distinct()
    return members.union(centres)


def _handed(neighbours: DataFrame) -> DataFrame:
    """``node, other`` with ``least_node``, the smallest of the node and all its ``other`` ends."""
    smallest = neighbours.groupBy("node").agg(F.min("other").alias("near")).selectExpr("node", "least(near, node) AS least_node")
    return neighbours.join(smallest, "node")
