"""Nodes whose removal splits an undirected graph (articulation points)."""

from __future__ import annotations


def cut_points(links: list[tuple[str, str]]) -> list[tuple[str, int, int]]:
    """``node, parts, cut off`` for each node whose removal leaves its connected part in several parts;
    "cut off" counts the nodes in all of them but the largest.

    A depth-first search builds a spanning tree. The branch below a child hangs on its parent alone if no link
    leads from the branch to a node visited before the parent."""
    near: dict[str, list[str]] = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, []).append(b)
            near.setdefault(b, []).append(a)
    order: dict[str, int] = {}
    reach: dict[str, int] = {}
    found = []
    for root in near:
        if root in order:
            continue
        path, parent, visited = [(root, iter(near[root]))], {root: None}, []
        order[root] = reach[root] = len(order)
        size, hanging = {root: 1}, {root: []}
        while path:
            node, rest = path[-1]
            below = next(rest, None)
            if below is None:
                path.pop()
                visited.append(node)
                if path:
                    up = path[-1][0]
                    size[up] += size[node]
                    reach[up] = min(reach[up], reach[node])
                    if reach[node] >= order[up]:
                        hanging[up].append(size[node])
            elif below not in order:
                order[below] = reach[below] = len(order)
                parent[below], size[below], hanging[below] = node, 1, []
                path.append((below, iter(near[below])))
            elif below != parent[node]:
                reach[node] = min(reach[node], order[below])
        for node in visited:
            others = size[root] - 1 - sum(hanging[node])
            parts = hanging[node] + [others] * (others > 0)
            if len(parts) > 1:
                found.append((node, len(parts), sum(parts) - max(parts)))
    return found
