"""Breadth-first search over a graph small enough to fit in a single column value.

The graph is an array of edges, each with an ``origin`` and a ``target``. The search starts from
the edges whose origin is null.
"""


def reachable_nodes_by_step(edges: str) -> str:
    """Return an array containing the cumulative set of visited nodes at each step."""
    roots = f"filter({edges}, edge -> edge.origin IS NULL).target"
    # Each step that makes progress visits a new non-root node, so their count bounds the depth.
    non_roots = f"array_except(filter({edges}, edge -> edge.origin != edge.target).target, {roots})"
    visited = "element_at(steps, -1)"
    successors = (
        f"filter({edges}, edge -> array_contains({visited}, edge.origin)).target"
    )
    step_expr = f"array_append(steps, array_union({visited}, {successors}))"
    return f"aggregate({non_roots}, array({roots}), (steps, node) -> {step_expr})"


def min_steps_to(nodes: str, visited_by_step: str) -> str:
    """Return the first ``reachable_nodes_by_step`` step containing any of ``nodes``, or null."""
    matches = f"transform({visited_by_step}, so_far -> arrays_overlap(so_far, {nodes}))"
    return f"nullif(int(array_position({matches}, true)), 0)"
