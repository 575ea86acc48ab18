"""Exact k-nearest-neighbour search for low-dimensional points with integer coordinates.

The space is recursively partitioned at quantiles until every cell fits in a task. Each point first
searches its own cell to get an upper bound on the distance to its neighbours, then searches only
the other cells whose bounding box lies within that distance.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame

from bestiary.operators import cell_search
from bestiary.operators.joins import lookup
from bestiary.operators.relational import aggregate, derive, spread, union_all
from bestiary.storage.scratch import materialize

# Cell size limits. Larger cells need fewer cross-cell searches, but every core should get a cell.
MIN_CELL_POINTS, MAX_CELL_POINTS = 2_000, 100_000
SLABS_PER_CUT = 8
_NEIGHBOURS_SCHEMA = "id bigint, neighbour_id bigint, squared double"

# Pickle the module by value so that executors do not need this package installed.
register_pickle_by_value(cell_search)


def nearest_neighbours(
    points_df: DataFrame, axes: Sequence[str], k: int, cell_points: int | None = None
) -> DataFrame:
    """Find the ``k`` nearest neighbours per ``id``: ``position``, ``neighbour_id``, ``distance``."""
    points_df = materialize(points_df.selectExpr("id", *axes))
    # Among points with identical coordinates, k + 1 representatives can answer every query.
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(axes)} ORDER BY id)"
    representatives_df = materialize(
        derive(points_df, turn=row_number_expr).where(f"turn <= {k + 1}")
    )
    cutoffs_df = representatives_df.where(f"turn > {k}").selectExpr(
        *axes, "id AS last_id"
    )
    first_k_df = representatives_df.where(f"turn <= {k}").withColumnRenamed(
        "id", "neighbour_id"
    )
    duplicate_pairs_df = lookup(
        points_df, first_k_df.join(cutoffs_df, list(axes)), axes, "inner"
    )
    overflow_df = duplicate_pairs_df.where("id > last_id").selectExpr(
        "id", "neighbour_id", "0D AS squared"
    )

    if cell_points is None:
        points_per_core = (
            representatives_df.count()
            // points_df.sparkSession.sparkContext.defaultParallelism
        )
        cell_points = min(max(2 * points_per_core, MIN_CELL_POINTS), MAX_CELL_POINTS)
    candidates_df = _search(
        representatives_df.drop("turn"), axes, k, max(cell_points, k + 1)
    ).union(overflow_df)
    ranked_df = derive(
        candidates_df,
        position="row_number() OVER (PARTITION BY id ORDER BY squared, neighbour_id)",
    )
    return ranked_df.where(f"position <= {k}").selectExpr(
        "id", "position", "neighbour_id", "sqrt(squared) AS distance"
    )


def _search(
    points_df: DataFrame, axes: Sequence[str], k: int, cell_points: int
) -> DataFrame:
    def search_cell(
        query_pdf: pd.DataFrame, reference_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return cell_search.find_neighbours_in_cell(
            query_pdf, reference_pdf, list(axes), k
        )

    assigned_df, levels = _partition_into_cells(points_df, axes, cell_points)
    cell_groups = spread(assigned_df, "cell").groupBy("cell")
    same_cell_df = materialize(
        cell_groups.applyInPandas(lambda pdf: search_cell(pdf, pdf), _NEIGHBOURS_SCHEMA)
    )
    if len(levels) == 1:
        return same_cell_df

    bounds_df = aggregate(
        same_cell_df, ["id"], f"IF(count(*) = {k}, max(squared), NULL) AS reached"
    )
    queries_df = derive(
        assigned_df.join(bounds_df, "id", "left"), bound="coalesce(reached, bound)"
    )
    probes_df = materialize(_find_candidate_cells(queries_df, axes, levels))
    # Salt the queries into cell-sized batches so that a hot cell is split across several tasks.
    batch_counts_df = aggregate(
        probes_df, ["cell"], f"ceil(count(*) / {cell_points}) AS parties"
    )
    salted_df = derive(
        lookup(probes_df, batch_counts_df, ["cell"]),
        party="pmod(xxhash64(id), parties)",
    )
    replicated_df = derive(
        lookup(assigned_df, batch_counts_df, ["cell"]),
        party="explode(sequence(0L, parties - 1))",
    )
    # Re-alias the columns so that Spark can distinguish them from those on the query side.
    columns = ("cell", "party", "id", *axes)
    reference_groups = (
        replicated_df.select(*columns).toDF(*columns).groupBy("cell", "party")
    )
    query_groups = spread(salted_df, "cell", "party").groupBy("cell", "party")
    cross_cell_df = query_groups.cogroup(reference_groups).applyInPandas(
        search_cell, _NEIGHBOURS_SCHEMA
    )
    return same_cell_df.union(cross_cell_df)


def _find_candidate_cells(
    queries_df: DataFrame, axes: Sequence[str], levels: list[DataFrame]
) -> DataFrame:
    """Pair each point with every other ``cell`` whose bounding box lies within its ``bound``."""
    squared_distance = " + ".join(
        f"pow(greatest(low[{n}] - {axis}, {axis} - high[{n}], 0), 2)"
        for n, axis in enumerate(axes)
    )
    probes_df = queries_df.selectExpr(
        "id", *axes, "bound", "cell AS home", "'' AS cell"
    )
    for boxes_df in levels[1:]:
        children_df = derive(
            boxes_df, child="cell", cell="left(cell, length(cell) - 1)"
        )
        in_range_df = lookup(
            probes_df, children_df.select("cell", "child", "low", "high"), ["cell"]
        ).where(f"child IS NULL OR ({squared_distance} < bound AND child != home)")
        probes_df = in_range_df.selectExpr(
            "id", *axes, "bound", "home", "coalesce(child, cell) AS cell"
        )
        if boxes_df is not levels[-1]:
            # Several levels in one stage would generate a method too large for the JVM to compile.
            probes_df = spread(probes_df, "id")
    return probes_df.drop("home")


def _partition_into_cells(
    points_df: DataFrame, axes: Sequence[str], cell_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf ``cell``, and the cell bounding boxes for each level.

    A cell's id is its parent's id plus one digit. A point's ``bound`` exceeds its squared distance
    to every point in that parent, which contains more than the required number of neighbours.
    """
    remaining_df = derive(points_df, cell="''", bound="double('inf')")
    assigned_dfs, levels = [], []
    while True:
        boxes_df = materialize(_compute_cell_stats(remaining_df, axes, cell_points))
        levels.append(boxes_df)
        if boxes_df.where("crowded").isEmpty():
            return union_all([*assigned_dfs, remaining_df]), levels
        joined_df = lookup(remaining_df, boxes_df, ["cell"], "inner")
        assigned_dfs.append(
            joined_df.where("NOT crowded").selectExpr("id", *axes, "cell", "bound")
        )
        child_index = f"size(filter(cuts, cut -> cut < array({', '.join(axes)})[axis]))"
        remaining_df = materialize(
            joined_df.where("crowded").selectExpr(
                "id", *axes, f"cell || {child_index} AS cell", "2 * diagonal AS bound"
            )
        )


def _compute_cell_stats(
    points_df: DataFrame, axes: Sequence[str], cell_points: int
) -> DataFrame:
    """Compute each cell's bounding box and split points (``cuts``) along its widest ``axis``.

    ``crowded`` flags cells with more than ``cell_points`` points.
    """

    def build_axis_array(agg_template: str) -> str:
        return f"array({', '.join(agg_template.format(f'double({axis})') for axis in axes)})"

    probabilities = tuple(i / SLABS_PER_CUT for i in range(1, SLABS_PER_CUT))
    boxes_df = aggregate(
        points_df,
        ["cell"],
        f"count(*) > {cell_points} AS crowded",
        build_axis_array("min({})") + " AS low",
        build_axis_array("max({})") + " AS high",
        build_axis_array(f"percentile_approx({{}}, array{probabilities}, 100)")
        + " AS quantiles",
    )
    boxes_df = derive(
        boxes_df, spans="zip_with(high, low, (top, bottom) -> top - bottom)"
    )
    boxes_df = derive(boxes_df, axis="int(array_position(spans, array_max(spans))) - 1")
    return derive(
        boxes_df,
        # A split point below the maximum always divides the cell, however many values tie.
        cuts="transform(quantiles[axis], cut -> least(cut, high[axis] - 1))",
        diagonal="aggregate(spans, 0D, (total, span) -> total + span * span)",
    ).drop("spans", "quantiles")
