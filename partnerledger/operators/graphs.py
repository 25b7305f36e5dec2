"""Graph traversal for paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so losing an executor recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerledger.operators.joins import lookup_join
from partnerledger.sources.scratch import materialize


def chain_ends(links: DataFrame) -> DataFrame:
    """Return each node's terminal ``target`` and the number of ``hops`` needed to reach it.

    ``links`` must be acyclic, with one ``(node, target)`` row per node. Uses pointer jumping:
    each iteration points every unresolved node at its target's target.
    """
    pointers = materialize(
        links.select(
            "node", "target", F.lit(1).alias("hops"), F.lit(False).alias("arrived")
        )
    )
    while not (unresolved := pointers.filter(~F.col("arrived"))).isEmpty():
        next_pointers = pointers.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "arrived").alias("onward"),
        )
        updated_pointers = lookup_join(
            unresolved, next_pointers, "target", "left"
        ).select(
            "node",
            F.coalesce("onward.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.coalesce("onward.arrived", F.lit(True)).alias("arrived"),
        )
        pointers = pointers.filter("arrived").union(materialize(updated_pointers))
    return pointers.drop("arrived")


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component, given edges with ``root < node``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step collects adjacency lists, so high-degree nodes are safe.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with that root's minimum neighbour, if it has a smaller one."""
    joined = lookup_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _find_min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, roots, is_root)"
    )
    return (
        endpoints.groupBy("id")
        .agg((F.sum("roots") + F.max("is_root")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )
