"""Traverse parent-child hierarchies of any depth, allowing for dangling references and cycles.

The input has one row per ``node`` with its ``parent``. Traversal uses pointer jumping: every node
starts a walk, and each iteration extends it with the walk of its next node. Walk lengths grow
geometrically, so the number of iterations is logarithmic in the depth. Only unfinished walks are
extended.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from bestiary.operators.joins import lookup
from bestiary.operators.relational import aggregate, union_all
from bestiary.operators.sizes import fits_broadcast
from bestiary.storage.scratch import materialize

# A broadcast join needs no shuffle, so several hops can run in one iteration.
BROADCAST_HOPS = 5
JUMPS_PER_PASS = 5


def walk_to_roots(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, its ``depth`` below that root and a ``status``.

    The status is ``rooted`` if the root has no parent, ``broken`` if the root's parent does not
    exist, and ``cyclic``, with null root and depth, if the walk enters a cycle.
    """
    initial_df = edges_df.selectExpr(
        "node",
        "parent AS next",
        "node AS root",
        "0L AS depth",
        "parent IS NULL AS rooted",
    )
    hop_exprs = {
        "next": "ahead.next",
        "root": "coalesce(ahead.root, root)",
        "depth": "depth + coalesce(ahead.depth + 1, 0)",
        "rooted": "coalesce(ahead.rooted, rooted)",
    }
    for walks_df, walk_length in _extend_walks(initial_df, hop_exprs):
        active_count, max_depth = aggregate(
            walks_df,
            [],
            "count(next)",
            "coalesce(max(IF(next IS NULL, depth, NULL)), -1)",
        ).first()
        # An acyclic chain longer than ``walk_length`` has nodes at every depth up to it. If all
        # finished walks are much shorter, no such chain exists and the remaining walks are cyclic.
        if active_count == 0 or max_depth < walk_length - 2:
            break
    return walks_df.selectExpr(
        "node",
        "IF(next IS NULL, IF(rooted, 'rooted', 'broken'), 'cyclic') AS status",
        "IF(next IS NULL, root, NULL) AS root",
        "IF(next IS NULL, depth, NULL) AS depth",
    )


def ancestor_pairs(edges_df: DataFrame) -> DataFrame:
    """Pair each ``node`` with every ``ancestor`` other than itself, at the shortest ``distance``.

    Each walk stores its path, which stays small relative to the output: a path of n nodes implies
    at least n * (n - 1) / 2 output rows.
    """
    initial_df = edges_df.selectExpr("node", "parent AS next", "array(node) AS path")
    # Once a walk starts a second lap of a cycle, its next node has always been visited already.
    has_cycle = (
        "array_contains(path, ahead.next) OR array_contains(ahead.path, ahead.next)"
    )
    hop_exprs = {
        "next": f"IF({has_cycle}, NULL, ahead.next)",
        "path": "coalesce(concat(path, ahead.path), path)",
    }
    for walks_df, _ in _extend_walks(initial_df, hop_exprs):
        if walks_df.filter("next IS NOT NULL").isEmpty():
            break
    pairs_df = walks_df.selectExpr(
        "node", "posexplode(array_distinct(path)) AS (distance, ancestor)"
    )
    return pairs_df.filter("distance > 0")


def plan_ancestor_jumps(edges_df: DataFrame) -> Iterator[DataFrame]:
    """Yield one jump table per iteration for aggregating over all ancestors, nearest first.

    Before an iteration, each node's aggregate covers one stride, initially just the node itself.
    For every ``node`` with further ancestors, the table lists a few of them, one stride apart, as
    ``stop`` and ``distance``. Their partial aggregates cover all the ancestors in between.
    """
    nodes_df = edges_df.selectExpr("node AS stop")
    jumps_df = lookup(edges_df.toDF("node", "stop"), nodes_df, ["stop"], "left_semi")
    stride, prev_count = 1, None
    while active_count := (jumps_df := materialize(jumps_df)).count():
        # If no walk finished, the rest are cyclic and have at most ``active_count`` nodes each.
        if active_count == prev_count and stride >= active_count:
            return
        successors_df = jumps_df.selectExpr("node AS stop", "stop AS next")
        jump_dfs = []
        for jump_no in range(1, JUMPS_PER_PASS + 1):
            jump_dfs.append(
                jumps_df.selectExpr("node", "stop", f"{jump_no * stride} AS distance")
            )
            jumps_df = lookup(jumps_df, successors_df, ["stop"], "inner").selectExpr(
                "node", "next AS stop"
            )
        yield materialize(union_all(jump_dfs))
        stride = stride * (JUMPS_PER_PASS + 1)
        prev_count = active_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the lowest id in its ``component``.

    Attaches every node to its lowest neighbour, contracts the resulting trees to their roots, and
    recurses on the edges between trees. Every two iterations at least halve the graph.
    """
    edges_df = materialize(edges_df.toDF("one", "other").distinct())
    endpoints_df = edges_df.selectExpr(
        "explode(array(one, other)) AS node", "least(one, other) AS lowest"
    )
    parents_df = aggregate(
        endpoints_df, ["node"], "IF(min(lowest) < node, min(lowest), NULL) AS parent"
    )
    roots_df = walk_to_roots(parents_df).selectExpr("node", "root")
    for endpoint in ("one", "other"):
        edges_df = lookup(
            edges_df, roots_df.toDF(endpoint, f"{endpoint}_root"), [endpoint], "inner"
        )
    cross_edges_df = edges_df.filter("one_root != other_root").selectExpr(
        "one_root", "other_root"
    )
    if cross_edges_df.isEmpty():
        return roots_df.toDF("node", "component")
    merged_df = lookup(
        roots_df, connected_components(cross_edges_df).toDF("root", "merged"), ["root"]
    )
    return merged_df.selectExpr("node", "coalesce(merged, root) AS component")


def _extend_walks(
    walks_df: DataFrame, hop_exprs: Mapping[str, str]
) -> Iterator[tuple[DataFrame, int]]:
    """After each iteration, yield all walks and the length in nodes of an unfinished walk.

    A walk is finished when ``next`` is null. ``hop_exprs`` defines its columns after appending
    ``ahead``, the walk of its next node, which is null if that node does not exist.
    """
    frontier_df = walks_df = materialize(walks_df)
    finished_dfs, walk_length = [], 1
    while True:
        successors_df = walks_df.selectExpr(
            "node AS next", f"struct({', '.join(hop_exprs)}) AS ahead"
        )
        num_hops = BROADCAST_HOPS if fits_broadcast(successors_df) else 1
        finished_dfs.append(frontier_df.filter("next IS NULL"))
        frontier_df = frontier_df.filter("next IS NOT NULL")
        for _ in range(num_hops):
            frontier_df = lookup(frontier_df, successors_df, ["next"]).selectExpr(
                "node", *(f"{expr} AS {name}" for name, expr in hop_exprs.items())
            )
        frontier_df = materialize(frontier_df)
        walks_df = union_all([*finished_dfs, frontier_df])
        walk_length = walk_length * (num_hops + 1)
        yield walks_df, walk_length
