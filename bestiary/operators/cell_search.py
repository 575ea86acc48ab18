"""Per-cell step of the nearest-neighbour search: find the cell's closest points to each query."""

import numpy as np
import pandas as pd

# Maximum number of points per k-d tree leaf. Points are compared in batches of whole leaves.
LEAF_SIZE = 96
# Tolerance well above the relative error of a squared distance computed from a matrix product.
_FLOAT_ERROR = 1e-12


def find_neighbours_in_cell(
    queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame, axes: list[str], count: int
) -> pd.DataFrame:
    """Find up to ``count`` neighbours per query ``id`` with ``squared`` distance below its bound."""
    if queries_pdf.empty:
        return pd.DataFrame()
    origin = np.floor(points_pdf[axes].median().to_numpy())
    queries, points = (
        pdf[axes].to_numpy(float) - origin for pdf in (queries_pdf, points_pdf)
    )
    bounds = queries_pdf["bound"].to_numpy()
    # Request one extra neighbour because a query may match itself.
    query_idx, point_idx = _find_candidate_pairs(queries, bounds, points, count + 1)

    ids = queries_pdf["id"].to_numpy()[query_idx]
    neighbour_ids = points_pdf["id"].to_numpy()[point_idx]
    sq_dists = ((queries[query_idx] - points[point_idx]) ** 2).sum(axis=1)
    matches = pd.DataFrame(
        {"id": ids, "neighbour_id": neighbour_ids, "squared": sq_dists}
    )
    matches = matches[(ids != neighbour_ids) & (sq_dists < bounds[query_idx])]
    return (
        matches.sort_values(["id", "squared", "neighbour_id"]).groupby("id").head(count)
    )


def _find_candidate_pairs(
    queries: np.ndarray, bounds: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that include each query's ``count`` nearest points within its bound."""
    leaves = _split_into_leaves(points, np.arange(len(points)))
    low = np.array([points[leaf].min(axis=0) for leaf in leaves])
    high = np.array([points[leaf].max(axis=0) for leaf in leaves])
    query_indices, point_indices = [], []
    for query_leaf in _split_into_leaves(queries, np.arange(len(queries))):
        batch = queries[query_leaf]
        # The nearest few leaves give an initial search radius, which prunes most other leaves.
        seed_leaves = np.argsort(
            _squared_box_distance(batch.mean(axis=0), batch.mean(axis=0), low, high)
        )[:4]
        sq_dists = _approx_squared_distances(
            batch, points[np.concatenate([leaves[i] for i in seed_leaves])]
        )
        sq_radii = _squared_search_radius(batch, sq_dists, bounds[query_leaf], count)

        nearby_leaves = np.flatnonzero(
            _squared_box_distance(batch.min(axis=0), batch.max(axis=0), low, high)
            <= sq_radii.max()
        )
        in_radius = (
            _squared_box_distance(
                batch[:, None], batch[:, None], low[nearby_leaves], high[nearby_leaves]
            )
            <= sq_radii[:, None]
        )
        candidate_leaves = np.union1d(seed_leaves, nearby_leaves[in_radius.any(axis=0)])
        candidates = np.concatenate([leaves[i] for i in candidate_leaves])
        sq_dists = _approx_squared_distances(batch, points[candidates])
        sq_radii = _squared_search_radius(batch, sq_dists, sq_radii, count)
        row, column = np.divmod(
            np.flatnonzero(sq_dists <= sq_radii[:, None]), len(candidates)
        )
        query_indices.append(query_leaf[row])
        point_indices.append(candidates[column])
    return np.concatenate(query_indices), np.concatenate(point_indices)


def _split_into_leaves(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Recursively halve ``indices`` along the widest axis into leaves of at most ``LEAF_SIZE``."""
    if len(indices) <= LEAF_SIZE:
        return [indices]
    split_axis = np.ptp(points[indices], axis=0).argmax()
    halves = np.array_split(indices[np.argsort(points[indices, split_axis])], 2)
    return [leaf for half in halves for leaf in _split_into_leaves(points, half)]


def _squared_box_distance(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return the minimum squared distance between axis-aligned bounding boxes."""
    gaps = np.maximum(np.maximum(other_low - high, low - other_high), 0)
    return np.einsum("...i,...i", gaps, gaps)


def _approx_squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    sq_dists = -2 * queries @ points.T
    sq_dists += (points**2).sum(axis=1)
    sq_dists += (queries**2).sum(axis=1, keepdims=True)
    return sq_dists


def _squared_search_radius(
    queries: np.ndarray, sq_dists: np.ndarray, bounds: np.ndarray, count: int
) -> np.ndarray:
    """Bound the squared distance to each query's ``count`` nearest points, allowing for rounding."""
    if sq_dists.shape[1] >= count:
        bounds = np.minimum(
            bounds, np.partition(sq_dists, count - 1, axis=1)[:, count - 1]
        )
    return bounds + _FLOAT_ERROR * (bounds + (queries**2).sum(axis=1))
