"""The operators against brute force, on shapes that the catalogue's sample data lacks."""

import random
from fractions import Fraction
from itertools import combinations
from math import dist

import numpy as np
import pandas as pd
import pytest

from bestiary.functions.graphs import reachable_nodes_by_step, min_steps_to
from bestiary.functions.scalars import is_malformed_integer, parse_integer
from bestiary.operators import clustering, joins, overlap
from bestiary.operators.bitsets import bitset_agg, block_index, unpack
from bestiary.operators.cell_search import find_neighbours_in_cell
from bestiary.operators.clustering import k_means
from bestiary.operators.hierarchy import (
    ancestor_pairs,
    connected_components,
    walk_to_roots,
)
from bestiary.operators.neighbours import nearest_neighbours
from bestiary.operators.numbering import with_position
from bestiary.operators.relational import aggregate
from bestiary.operators.set_similarity import find_similar_sets
from tests.support.dirty import MALFORMED
from tests.support.tables import create_df, rows_of


@pytest.fixture(params=["spark", "crowded_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def make_edge_case_parents():
    """Build a parent map: a deep chain, a cycle with a tail, a self-loop, an orphan and a star."""
    chain = {n: n - 1 for n in range(1, 70)} | {0: None}
    cycle = {n: 100 + (n + 1) % 10 for n in range(100, 110)} | {
        n: n - 1 for n in range(110, 150)
    }
    star = dict.fromkeys(range(400, 500), 3)
    return chain | cycle | star | {200: 200, 201: 200, 300: 999, 301: 300}


def lineage(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_parse_integer_accepts_only_valid_integers(spark):
    valid_cases = {
        " 7 ": 7,
        "+5": 5,
        "-007": -7,
        "\t\v\f1\r\n": 1,
        "2147483647": 2**31 - 1,
        "": None,
    }
    df = create_df(
        spark,
        "text string",
        [(t,) for t in [*valid_cases, *MALFORMED, "2147483648", "1 2"]],
    )
    parsed = rows_of(
        df, "text", parse_integer("text", "int"), is_malformed_integer("text", "int")
    )
    assert all(
        (number, is_malformed) == (valid_cases.get(text), text not in valid_cases)
        for text, number, is_malformed in parsed
    )


def test_bitset_round_trip_returns_distinct_values(spark):
    numbers = [-(2**63), -65, -64, -1, 0, 1, 1, 63, 64, 2**63 - 1]
    df = create_df(spark, "n bigint", [(n,) for n in numbers])
    packed_df = aggregate(df, [block_index("n")], f"{bitset_agg('n')} AS bits")
    assert rows_of(unpack(packed_df, "bits", "n"), "n") == [
        (n,) for n in sorted(set(numbers))
    ]


def test_graph_search_has_no_depth_limit(spark):
    edges = [
        (None, 0),
        *((n, n + 1) for n in range(30)),
        (30, 2),
        (5, 5),
        (50, 51),
        (3, 20),
    ]
    edges_df = create_df(spark, "origin bigint, target bigint", edges[::-1])
    reachable_df = edges_df.selectExpr("collect_list(struct(*)) AS edges").selectExpr(
        f"{reachable_nodes_by_step('edges')} AS reached"
    )
    goals = ("array(0L)", "array(19L)", "array(30L, 51L)", "array(51L)")
    assert rows_of(
        reachable_df, *(min_steps_to(goal, "reached") for goal in goals)
    ) == [(1, 20, 15, None)]


def test_walk_to_roots_classifies_rooted_broken_and_cyclic_paths(session):
    parents, expected = make_edge_case_parents(), []
    for node in sorted(parents):
        path = lineage(parents, node)
        last_parent = parents[path[-1]]
        acyclic_result = (
            "rooted" if last_parent is None else "broken",
            path[-1],
            len(path) - 1,
        )
        expected.append(
            (
                node,
                *(("cyclic", None, None) if last_parent in parents else acyclic_result),
            )
        )
    edges_df = create_df(session, "node bigint, parent bigint", list(parents.items()))
    assert rows_of(walk_to_roots(edges_df)) == expected


def test_ancestor_pairs_returns_each_ancestor_once(session):
    parents = make_edge_case_parents()
    expected = [
        (n, ancestor, d)
        for n in parents
        for d, ancestor in enumerate(lineage(parents, n))
        if d
    ]
    edges_df = create_df(session, "node bigint, parent bigint", list(parents.items()))
    assert rows_of(ancestor_pairs(edges_df), "node", "ancestor", "distance") == sorted(
        expected
    )


def test_connected_components_are_labelled_by_min_node_id(spark):
    nodes = random.Random(2).sample(range(-50, 1000), 61)
    paths = [nodes[:40], nodes[40:60], [nodes[60]] * 2]
    edges = [edge for path in paths for edge in zip(path, path[1:], strict=False)]
    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert rows_of(components_df) == sorted(
        {(node, min(path)) for path in paths for node in path}
    )


def test_overlap_counts_for_small_and_large_sets(spark, monkeypatch):
    monkeypatch.setattr(overlap, "MAX_EXPANDED_GROUPS", 3)
    rng = random.Random(3)
    memberships = [
        sorted(rng.sample(range(25), rng.choice([0, 1, 1, 2, 3, 6])))
        for _ in range(200)
    ]
    counts_df = overlap.overlap_counts(
        create_df(spark, "groups array<bigint>", [(m,) for m in memberships])
    )
    expected = {
        tuple(m): sum(bool({*m} & {*other}) for other in memberships)
        for m in memberships
        if m
    }
    assert [(tuple(groups), n) for groups, n in rows_of(counts_df)] == sorted(
        expected.items()
    )


def test_positions_are_consecutive_across_partitions(crowded_spark):
    numbers = random.Random(4).sample(range(-500, 500), 300)
    numbered_df = with_position(
        create_df(crowded_spark, "n bigint", [(n,) for n in numbers]), "n"
    )
    assert len(numbered_df.inputFiles()) > 1
    assert rows_of(numbered_df, "position", "n") == list(
        enumerate(sorted(numbers), start=1)
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_finds_all_set_pairs_meeting_jaccard_threshold(spark, threshold, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 3)
    rng = random.Random(6)
    base_sets = [rng.sample(range(400), size) for size in (1, 4, 5, 10, 20, 20, 300)]
    sets = [
        {n for n in base if rng.random() < 0.93}
        | {*rng.sample(range(9), rng.randrange(2))}
        for base in base_sets * 15
    ]
    memberships = [
        (set_id, item) for set_id, items in enumerate(sets) for item in items
    ]
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if set_a and len(set_a & set_b) >= Fraction(str(threshold)) * len(set_a | set_b)
    ]
    assert threshold in {similarity for *_, similarity in expected}
    pairs_df = find_similar_sets(
        create_df(spark, "id bigint, item bigint", memberships), threshold
    )
    assert rows_of(pairs_df) == expected


@pytest.mark.parametrize(("count", "bound"), [(5, np.inf), (5, 300.0), (500, np.inf)])
def test_cell_search_finds_all_nearest_neighbours_within_bound(count, bound):
    points = (
        np.random.default_rng(8).standard_cauchy((2500, 3)).clip(-1e6, 1e6) * 20 // 1
    )
    candidates = pd.DataFrame(points, columns=[*"xyz"]).assign(
        id=range(2500), bound=bound
    )
    neighbours = find_neighbours_in_cell(candidates[::3], candidates, [*"xyz"], count)
    squared_distances = np.sort(((points[::3, None] - points) ** 2).sum(axis=2))[
        :, 1 : count + 1
    ]
    assert list(neighbours.squared) == list(
        squared_distances[squared_distances < bound]
    )


@pytest.mark.parametrize("size", [1, 4, 900])
def test_nearest_neighbours_are_exact(spark, size):
    rng = random.Random(7)
    point_generators = [
        lambda: (5, 5, 5),
        lambda: tuple(rng.randrange(12) for _ in range(3)),
        lambda: tuple(rng.randrange(-300, 300) for _ in range(3)),
        lambda: (
            2**31 - 1 - rng.randrange(9),
            -(2**31) + rng.randrange(9),
            rng.randrange(9),
        ),
    ]
    points = [rng.choice(point_generators)() for _ in range(size)]
    points_df = create_df(
        spark, "id bigint, x int, y int, z int", [(n, *p) for n, p in enumerate(points)]
    )
    actual = rows_of(nearest_neighbours(points_df, ["x", "y", "z"], 5, cell_points=40))

    expected = []
    for point_id, point in enumerate(points):
        distances = sorted(
            dist(point, other) for n, other in enumerate(points) if n != point_id
        )
        expected += [
            (point_id, n + 1, pytest.approx(d)) for n, d in enumerate(distances[:5])
        ]
    assert [
        (point_id, position, distance) for point_id, position, _, distance in actual
    ] == expected
    assert all(d == pytest.approx(dist(points[a], points[b])) for a, _, b, d in actual)
    assert len({(a, b) for a, _, b, _ in actual if a != b}) == len(actual)


@pytest.mark.parametrize(("rare_points", "clusters"), [(2, 3), (5, 6), (40, 6)])
def test_k_means_avoids_empty_clusters_on_skewed_data(spark, rare_points, clusters):
    points = [(0.1, 0.7)] * 500 + [(1 + n / 7, n % 3 / 3) for n in range(rare_points)]
    actual = np.array(
        rows_of(k_means(create_df(spark, "x double, y double", points), ["x", "y"], 6))
    )
    assert set(actual[:, 2]) == set(range(clusters))
    assert len(set(actual[:500, 2])) == 1
    for cluster in range(clusters):
        members = actual[actual[:, 2] == cluster]
        centroid_distances = np.linalg.norm(
            members[:, :2] - members[:, :2].mean(axis=0), axis=1
        )
        assert members[:, 3] == pytest.approx(centroid_distances, abs=1e-9)


def test_k_means_converges_or_raises_with_poor_initial_centroids(spark, monkeypatch):
    points_df = spark.range(0, 1000, 1, 1).selectExpr("id / 1000 AS x")
    monkeypatch.setattr(
        clustering, "_starting_centres", lambda *_: np.arange(6)[:, None] / 1000
    )
    points, clusters, _ = np.array(rows_of(k_means(points_df, ["x"], 6))).T
    centroids = [points[clusters == cluster].mean() for cluster in range(6)]
    assert (abs(points[:, None] - centroids).argmin(axis=1) == clusters).mean() >= 0.99

    monkeypatch.setattr(clustering, "MAX_PASSES", 10)
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(points_df, ["x"], 6)
