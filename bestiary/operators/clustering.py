"""k-means with no empty clusters and exact distances to the cluster centroids.

MLlib's k-means guarantees neither and does not accept initial centroids, so multiple restarts
would multiply its passes over the data. Here one aggregation summarizes all rows into a coarse
grid, the restarts are compared on the grid cells, and only the best one is refined on the full
data, with one aggregation per iteration.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from bestiary.operators.relational import aggregate, derive

# The grid splits each axis at these quantiles, so six axes give at most 4**6 = 4,096 cells.
GRID_CUTS = (0.25, 0.5, 0.75)
MAX_AXES = 8
SEEDING_STARTS = 12
SEEDING_PASSES = 15
# The job fails if k-means has not converged after this many iterations.
MAX_PASSES = 1000
# Iteration stops when at most this fraction of the rows is closer to another cluster's centroid.
CONVERGENCE_TOLERANCE = 0.005


def k_means(df: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Add a zero-based ``cluster`` index and the ``distance`` to that cluster's centroid.

    Scans the input several times. Returns fewer than ``k`` clusters only if there are fewer than
    ``k`` distinct points.
    """
    if len(axes) > MAX_AXES:
        raise ValueError(f"The grid is too fine for more than {MAX_AXES} axes")
    centroids = _starting_centres(df, axes, k)
    if not len(centroids):
        return derive(df, cluster="0", distance="0D")

    prev_centroids = None
    for _ in range(MAX_PASSES):
        is_reassigned = (
            "true"
            if prev_centroids is None
            else f"cluster != {_nearest_centre_expr(axes, prev_centroids)}"
        )
        assigned_df = derive(df, cluster=_nearest_centre_expr(axes, centroids))
        agg_exprs = (
            _centroid_expr(axes),
            "count(*) AS size",
            f"count_if({is_reassigned}) AS moved",
        )
        cluster_stats = sorted(
            aggregate(assigned_df, ["cluster"], *agg_exprs).collect()
        )
        reassigned_ratio = sum(row.moved for row in cluster_stats) / sum(
            row.size for row in cluster_stats
        )
        if prev_centroids is not None and reassigned_ratio <= CONVERGENCE_TOLERANCE:
            break
        prev_centroids = centroids[[row.cluster for row in cluster_stats]]
        centroids = np.array([row.mean for row in cluster_stats])
        if len(cluster_stats) < k and (
            outlier := _find_farthest_point(df, axes, prev_centroids)
        ):
            prev_centroids, centroids = None, np.vstack([prev_centroids, outlier])
    else:
        raise RuntimeError(f"k-means has not settled after {MAX_PASSES} passes")

    # ``centroids`` holds the exact means of the clusters assigned using ``prev_centroids``.
    assigned_df = derive(df, cluster=_nearest_centre_expr(axes, prev_centroids))
    return derive(
        assigned_df,
        distance=f"sqrt({_squared_distances_expr(axes, centroids)}[cluster])",
    )


def _centroid_expr(axes: Sequence[str]) -> str:
    return f"array({', '.join(f'avg({axis})' for axis in axes)}) AS mean"


def _squared_distances_expr(axes: Sequence[str], centroids: np.ndarray) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({axis} - {value!r}D, 2)"
            for axis, value in zip(axes, centroid, strict=True)
        )
        for centroid in centroids.tolist()
    )
    return f"array({', '.join(distance_exprs)})"


def _nearest_centre_expr(axes: Sequence[str], centroids: np.ndarray) -> str:
    distances = _squared_distances_expr(axes, centroids)
    return f"(int(array_position({distances}, array_min({distances}))) - 1)"


def _find_farthest_point(
    df: DataFrame, axes: Sequence[str], centroids: np.ndarray
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, to reseed an empty cluster.

    Returns None if every point coincides with a centroid.
    """
    candidates_df = derive(
        df, gap=f"array_min({_squared_distances_expr(axes, centroids)})"
    ).filter("gap > 0")
    return candidates_df.selectExpr(
        f"max(struct(gap, array({', '.join(axes)}) AS point)).point"
    ).first()[0]


def _starting_centres(df: DataFrame, axes: Sequence[str], k: int) -> np.ndarray:
    """Return the best centroids from several runs on the grid cells, weighted by row count."""
    quantile_exprs = (
        f"percentile_approx(double({axis}), array{GRID_CUTS}, 100)" for axis in axes
    )
    splits = df.selectExpr(*quantile_exprs).first()
    if splits[0] is None:
        return np.empty((0, len(axes)))
    bucket_exprs = [
        " + ".join(f"int({axis} > {split!r}D)" for split in axis_splits)
        for axis, axis_splits in zip(axes, splits, strict=True)
    ]
    cells = sorted(
        aggregate(df, bucket_exprs, _centroid_expr(axes), "count(*) AS size").collect()
    )
    points = np.array([c.mean for c in cells])
    weights = np.array([c.size for c in cells], float)

    random = np.random.default_rng(0)
    candidates = [
        _run_local_kmeans(points, weights, k, random) for _ in range(SEEDING_STARTS)
    ]
    return min(
        candidates,
        key=lambda centroids: weights
        @ _pairwise_squared_distances(points, centroids).min(axis=1),
    )


def _run_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator
) -> np.ndarray:
    """Run k-means++ initialization and a few Lloyd iterations on weighted points."""
    centroids = random.choice(points, size=1, p=weights / weights.sum())
    while (
        len(centroids) < k
        and (
            costs := weights
            * _pairwise_squared_distances(points, centroids).min(axis=1)
        ).any()
    ):
        centroids = np.vstack([centroids, random.choice(points, p=costs / costs.sum())])
    for _ in range(SEEDING_PASSES):
        labels = _pairwise_squared_distances(points, centroids).argmin(axis=1)
        member_weights = (np.unique(labels)[:, None] == labels) * weights
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return centroids


def _pairwise_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)
