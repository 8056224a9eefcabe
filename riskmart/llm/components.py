"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.frames import store, checkpoint_with_metrics


def connected_components(edges: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is its component's minimum id.

    ``edges`` has two columns of non-null ids, in either direction, and may contain duplicates.
    ``like`` is an optional checkpointed DataFrame with about as many rows as ``edges``.

    Edges are oriented from the larger id to the smaller. In each iteration, a node keeps only its
    minimum parent, its other parents are attached to that one (hooking), and all edges advance to
    the grandparent (pointer jumping). This halves long chains until every component is a star.
    Adjacency lists are never built: minima are aggregated map-side, and both joins read
    checkpointed tables, whose skewed partitions Spark can split.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    edges = store(oriented_edges.filter("node != parent"), like)
    while True:
        min_parents = store(
            edges.groupBy("node").agg(F.min("parent").alias("lowest")), like=edges
        )
        hooked_edges = edges.join(min_parents, "node").selectExpr(
            "if(parent = lowest, node, parent) AS node",
            "lowest",
            "parent != lowest AS moved",
        )
        shortcut_edges = hooked_edges.join(
            min_parents.toDF("lowest", "beyond"), "lowest", "left"
        ).selectExpr(
            "node",
            "coalesce(beyond, lowest) AS parent",
            "moved OR beyond IS NOT NULL AS moved",
        )
        edges, metrics = checkpoint_with_metrics(
            shortcut_edges, like=edges, moved="count_if(moved)"
        )
        if not metrics["moved"]:
            return min_parents.toDF("node", "root")
