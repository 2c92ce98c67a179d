"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from landfall.sources.scratch import release_materialized, materialize, materialized


def local_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace one task's edges with an edge from each non-root node to the smallest node in its local component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parents != np.arange(len(nodes))
    return nodes[is_child], nodes[parents[is_child]]


@materialized
def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which converge in a polylogarithmic number of iterations and never increase the edge count.
    Neighbors are only aggregated or joined, so a high-degree node's adjacency list need not fit in one task.

    Args:
        links: Edges from a ``node`` to a smaller ``root``.
    """
    links = materialize(links.distinct())
    while True:
        symmetric_edges = links.union(links.select("root", "node"))
        min_neighbors = materialize(
            symmetric_edges.groupBy("node").agg(
                expr("least(node, min(root)) AS smallest"),
                expr("min(root) < node AND count(*) > 1 AS is_between"),
            )
        )
        if not min_neighbors.where("is_between").count():
            return links
        contracted_edges = _contract_edges(
            links, min_neighbors.selectExpr("node AS root", "smallest")
        )
        release_materialized(links, min_neighbors)
        links = contracted_edges


@materialized
def _contract_edges(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors (large-star), then its smaller ones (small-star), to its minimum."""
    large_star = materialize(
        links.join(smallest, "root").selectExpr("node", "smallest AS root")
    )
    min_roots = large_star.groupBy("node").agg(F.min("root").alias("lowest"))
    small_star = large_star.join(min_roots, "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return small_star.distinct()
