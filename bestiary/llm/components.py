"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame

from bestiary.operators.joins import lookup
from bestiary.operators.relational import aggregate
from bestiary.storage.scratch import RollingCheckpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per node, with the minimum id in its component as ``parent``.

    Input edges must point from ``node`` to a lower ``parent``. Component roots have no output row.
    The number of iterations is logarithmic in the component size. Each iteration's checkpoint
    replaces the previous one, and a node's neighbours are never collected into a list.
    """
    checkpoint = RollingCheckpoint(edges.sparkSession)
    edges = checkpoint.store(edges.select("node", "parent").distinct)
    while not _is_star_forest(edges):
        edges = checkpoint.store(_contract_edges, edges)
    return edges


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's component, computed in memory within one task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    degrees = aggregate(
        endpoints, ["id"], "count(*) AS degree", "bool_or(is_child) AS is_child"
    )
    return degrees.filter("is_child AND degree > 1").count() == 0


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star/small-star iteration, moving nodes closer to their component root."""
    return _small_star(materialize(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = aggregate(edges, ["node"], "min(parent)").toDF(
        "parent", "grandparent"
    )
    joined = lookup(edges, grandparents, ["parent"])
    return joined.selectExpr(
        "node", "coalesce(grandparent, parent) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined = lookup(
        edges, aggregate(edges, ["node"], "min(parent) AS lowest"), ["node"]
    )
    redirected = joined.selectExpr("IF(parent = lowest, node, parent)", "lowest")
    return redirected.toDF("node", "parent").distinct()
