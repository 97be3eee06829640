"""Graph operators for finding the roots of parent chains and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from wagebasket.sources.scratch import materialize

MAX_DOUBLINGS = 40


def find_chain_roots(
    edges: DataFrame,
    node_column: str,
    parent_column: str,
    max_doublings: int = MAX_DOUBLINGS,
) -> DataFrame:
    """Find the ``root`` ancestor of each node, given one parent per node.

    Pointer jumping doubles the distance covered per iteration, so a chain of 1,000 edges takes ten.
    """
    ancestors = materialize(
        edges.selectExpr(node_column, f"{parent_column} AS root", "true AS moved")
    )
    for _ in range(max_doublings):
        if ancestors.filter("moved").isEmpty():
            return ancestors.drop("moved")
        next_hops = ancestors.selectExpr(f"{node_column} AS root", "root AS further")
        ancestors = materialize(
            ancestors.join(next_hops, "root", "left").selectExpr(
                node_column,
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
    raise ValueError(f"The links from {node_column} to {parent_column} run in a circle")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest node in its connected component.

    That ``root`` has no row of its own. Each iteration attaches every node that has a smaller
    neighbour to the smallest one, then contracts the resulting trees into single nodes.
    """
    active_edges = edges.toDF("node", "other")
    roots = active_edges.toDF("node", "root").limit(0)
    while True:
        oriented_edges = active_edges.selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS other"
        )
        active_edges = materialize(oriented_edges.filter("node > other").distinct())
        if active_edges.isEmpty():
            return roots.select("node", "root")
        parents = active_edges.groupBy("node").agg(F.min("other").alias("parent"))
        new_roots = find_chain_roots(parents, "node", "parent")
        roots = materialize(
            _replace_with_roots(roots, "root", new_roots).unionByName(new_roots)
        )
        active_edges = _replace_with_roots(
            _replace_with_roots(active_edges, "node", new_roots), "other", new_roots
        )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")
