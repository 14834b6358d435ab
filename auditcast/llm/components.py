"""Distributed connected components, computed entirely on DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from auditcast.llm.frames import skew_aware_left_join, checkpoint_to_storage


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Label each non-isolated ``node`` with a ``component_id``, the smallest node id in its component.

    Each iteration sets every node's parent to its smallest neighbour, halves parent chains by pointer jumping, and
    rewires all other edges to their endpoints' parents (Liu and Tarjan 2019). The edge count never grows, and a path
    of length n converges in about log2(n) iterations. Self-loops, duplicate edges and edges with a null endpoint
    are ignored.
    """
    edges = _canonicalize_edges(edges, col(source), col(target))
    while True:
        endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
        parents = checkpoint_to_storage(
            endpoints.groupBy("node").agg(
                F.min("low").alias("parent"), count("*").alias("n_rows")
            )
        )
        # Converged when only roots have degree > 1: every component is then a star rooted at its smallest node.
        if (
            parents.filter((col("parent") < col("node")) & (col("n_rows") > 1)).count()
            == 0
        ):
            return parents.select("node", col("parent").alias("component_id"))
        for endpoint in ("high", "low"):
            edges = skew_aware_left_join(
                edges,
                parents.toDF(endpoint, f"{endpoint}_parent", "n_rows"),
                endpoint,
                ["high", "low"],
            )
        is_parent_edge = col("low") == col("high_parent")
        edges = _canonicalize_edges(
            edges,
            when(is_parent_edge, col("high")).otherwise(col("high_parent")),
            col("low_parent"),
        )


def _canonicalize_edges(edges: DataFrame, source: Column, target: Column) -> DataFrame:
    endpoints = greatest(source, target).alias("high"), least(source, target).alias(
        "low"
    )
    return checkpoint_to_storage(
        edges.filter(source != target).select(*endpoints).distinct()
    )
