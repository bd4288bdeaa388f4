"""Connected components for distributed edge tables and for small edge lists within a batch."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.skew import join_skew_aware
from courtside.workspace import materialize, materialize_with_count


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    is_violation = (F.max("has_root") == 1) & (F.count("*") > 1)
    return (
        not endpoints.groupBy("end")
        .agg(is_violation.alias("tangled"))
        .filter("tangled")
        .count()
    )


def _with_min_neighbor(edges: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbors = edges.groupBy(F.col("node").alias(endpoint_col)).agg(
        F.min("root").alias("lowest")
    )
    return join_skew_aware(
        edges,
        *materialize_with_count(min_neighbors),
        [endpoint_col],
        ["node", "root"],
        "left"
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    large_star = _with_min_neighbor(edges, "root").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    small_star = _with_min_neighbor(large_star, "node")
    return small_star.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges`` (``node``, ``root``) to its component's lowest node, as ``root``.

    Roots have no row of their own. The large-star and small-star steps of Kiveris et al. (2014)
    take a logarithmic number of passes, even on a chain. Joins are salted to spread high-degree
    nodes across tasks.
    """
    oriented_edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(edges))
    return edges
