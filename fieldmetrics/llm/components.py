"""Connected components of a graph of integer ids, each labelled by its smallest id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from fieldmetrics.operators.joins import join_lookup
from fieldmetrics.session import materialise

_EDGE_BYTES = 32


def contract_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to a spanning forest that links each node to the smallest id in its component."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(ids))
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    is_child = root != np.arange(len(ids))
    return ids[is_child], ids[root[is_child]]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given ``input_edges`` (node, parent) with parent < node.

    The smallest node of each component is omitted from the output.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., SoCC 2014). Even a chain
    converges in about log n iterations, no step adds edges, and no node's adjacency list is collected in one place.
    """
    edges = materialise(input_edges.select("node", "parent").distinct())
    while True:
        n_edges, n_unconverged = _convergence_stats(edges)
        if not n_unconverged:
            return edges.withColumnRenamed("parent", "component")
        size_bytes = n_edges * _EDGE_BYTES
        edges = materialise(
            _small_star(materialise(_large_star(edges, size_bytes)), size_bytes)
        )


def _convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Count the edges and the unconverged nodes, which have a parent and at least one other edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("is_child").alias("parents"), count("*").alias("degree")
    )
    return degrees.agg(
        F.sum("parents"), expr("count_if(parents > 0 AND degree > 1)")
    ).first()


def _large_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Relink each node to its parent's smallest parent, if there is one."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .withColumnRenamed("node", "parent")
    )
    joined = join_lookup(
        edges, min_parents, ["parent"], ["node"], "left", lookup_bytes=size_bytes
    )
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined = join_lookup(
        edges, min_parents, ["node"], ["parent"], lookup_bytes=size_bytes
    )
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()
