"""Cover trees and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from matchflow.llm.arrays import concat_ranges

# Each level's covering distance is its parent's radius divided by this factor.
_RADIUS_SHRINK_FACTOR = 1.3
# Relative tolerance added to bounds so that rounding errors never prune a true result.
_EPSILON = 1e-9


class CoverTree(NamedTuple):
    """An array-backed tree of nested balls. Node 0 is the root; each node's points and children are contiguous.

    A node's centre is its first point, and its first child has the same centre. The children's centres lie
    more than the covering distance apart, and every point lies within that distance of one of them.
    """

    points: np.ndarray
    ids: np.ndarray
    first_point: np.ndarray
    point_count: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, ids: np.ndarray, leaf_size: int) -> CoverTree:
        order = np.arange(len(points))
        coordinates = points.astype(np.float64)
        point_ranges, nodes = [(0, len(points))], []
        for start, count in point_ranges:
            members = order[start : start + count]
            radius = _distances_from_first(coordinates[members]).max()
            first_child = len(point_ranges)
            if count > leaf_size and radius > 0:
                balls = _greedy_cover(
                    coordinates, members, radius / _RADIUS_SHRINK_FACTOR
                )
                members[:] = np.concatenate(balls)
                sizes = [len(ball) for ball in balls]
                point_ranges += zip((start + np.cumsum(sizes) - sizes).tolist(), sizes)
            nodes.append(
                (start, count, first_child, len(point_ranges) - first_child, radius)
            )
        return cls(points[order], ids[order], *map(np.array, zip(*nodes)))

    def top(self, count: int) -> np.ndarray:
        """Return up to `count` centres from the top levels.

        The node with the largest radius is expanded first, and children with more points are preferred.
        """
        nodes = [0]
        while (
            len(nodes) < count
            and self.child_count[widest := max(nodes, key=self.radius.item)]
        ):
            first_child, *siblings = self.first_child[widest] + np.arange(
                self.child_count[widest]
            )
            nodes[nodes.index(widest)] = first_child
            nodes += sorted(siblings, key=self.point_count.item, reverse=True)[
                : count - len(nodes)
            ]
        return self.points[self.first_point[nodes]]


class Neighbours(NamedTuple):
    """The top-k points per query as parallel arrays, and the number of inner products computed at the leaves.

    `floors` holds a lower bound on the kth best score for each point of the query tree.
    """

    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    products: int
    floors: np.ndarray


def dual_tree_search(
    queries: CoverTree,
    data: CoverTree,
    k: int,
    exclude_own_id: bool,
    thresholds: np.ndarray | None = None,
) -> Neighbours:
    """Return the `k` points with the largest inner product for each query, breaking ties by the smaller id.

    The query tree is traversed with a set of candidate data nodes for each query node. The centres and radii of
    a query node and a data node give upper and lower bounds on all inner products between them. The lower bounds
    give a minimum kth score for every query in the node, and data nodes whose upper bound is below it are pruned
    for all of those queries. In each pair, the node with the larger radius is expanded first.

    Pass the `floors` from a search of other data as `thresholds` to also prune and exclude lower-scoring points.
    """
    thresholds = (
        np.full(len(queries.ids), -np.inf) if thresholds is None else thresholds.copy()
    )
    centres = data.points[data.first_point].astype(np.float64)
    norms = np.linalg.norm(centres, axis=1)
    effective_k = k + (
        np.unique(data.ids, return_counts=True)[1].max() if exclude_own_id else 0
    )
    results = [(queries.ids[:0], data.ids[:0], data.points[:0, 0])]
    product_count = 0
    stack = [(0, np.zeros(1, np.int64), -np.inf)]
    max_norms = [
        np.linalg.norm(tree.points.astype(np.float64), axis=1).max()
        for tree in (queries, data)
    ]
    may_overflow = (
        data.points.dtype.kind == "i" and max_norms[0] * max_norms[1] >= 2.0**62
    )

    while stack:
        query_node, nodes, kth_lower_bound = stack.pop()
        start = queries.first_point[query_node]
        radius = queries.radius[query_node]
        centre = queries.points[start].astype(np.float64)
        is_leaf = queries.child_count[query_node] == 0
        query_slice = slice(start, start + queries.point_count[query_node])
        norm = np.linalg.norm(centre)
        kth_lower_bound = max(kth_lower_bound, thresholds[query_slice].min())
        while True:
            centre_scores = centres[nodes] @ centre
            margin = radius * norms[nodes] + data.radius[nodes] * (norm + radius)
            margin += _EPSILON * (margin + norm * norms[nodes])
            kth_lower_bound = max(
                kth_lower_bound,
                _weighted_kth_largest(
                    centre_scores - margin, data.point_count[nodes], effective_k
                ),
            )
            nodes = nodes[centre_scores + margin >= kth_lower_bound]
            should_expand = (data.child_count[nodes] > 0) & (
                is_leaf | (data.radius[nodes] >= radius)
            )
            if not should_expand.any():
                break
            children = concat_ranges(
                data.first_child[nodes[should_expand]],
                data.child_count[nodes[should_expand]],
            )
            nodes = np.concatenate([nodes[~should_expand], children])

        if not len(nodes):
            continue
        if is_leaf:
            rows = concat_ranges(data.first_point[nodes], data.point_count[nodes])
            scores = np.einsum(
                "qd,pd->qp", queries.points[query_slice], data.points[rows]
            )
            product_count += scores.size
            ids = data.ids[rows]
            for query_index, query_scores in enumerate(scores, start):
                is_candidate = (ids != queries.ids[query_index]) | (not exclude_own_id)
                if may_overflow:
                    _check_overflow(
                        queries.points[query_index],
                        data.points[rows[is_candidate]],
                        query_scores[is_candidate],
                    )
                top_k = _top_k_rows(
                    np.flatnonzero(
                        is_candidate & (query_scores >= thresholds[query_index])
                    ),
                    ids,
                    query_scores,
                    k,
                )
                results.append(
                    (
                        np.full(len(top_k), queries.ids[query_index]),
                        ids[top_k],
                        query_scores[top_k],
                    )
                )
                if len(top_k) == k:
                    thresholds[query_index] = (
                        query_scores[top_k[-1]]
                        - _EPSILON * (norm + radius) * max_norms[1]
                    )
        stack += [
            (queries.first_child[query_node] + n, nodes, kth_lower_bound)
            for n in range(queries.child_count[query_node])
        ]
    return Neighbours(*map(np.concatenate, zip(*results)), product_count, thresholds)


def may_reach_threshold(
    queries: np.ndarray, thresholds: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a mask of the balls that may contain a point whose score meets at least one query's threshold."""
    queries = queries.astype(np.float64)
    margin = np.outer(
        np.linalg.norm(queries, axis=1),
        radii + _EPSILON * (radii + np.linalg.norm(centres, axis=1)),
    )
    return (queries @ centres.T + margin >= thresholds[:, None]).any(axis=0)


def _check_overflow(query: np.ndarray, points: np.ndarray, scores: np.ndarray) -> None:
    """Raise if an integer inner product overflowed, detected by comparing it with the floating-point result."""
    if (
        np.abs(points.astype(np.float64) @ query.astype(np.float64) - scores) > 2.0**62
    ).any():
        raise OverflowError(
            "An inner product does not fit in 64 bits; scale the vectors down, or search as doubles"
        )


def _distances_from_first(points: np.ndarray) -> np.ndarray:
    deltas = points - points[0]
    return np.sqrt(np.einsum("pd,pd->p", deltas, deltas))


def _greedy_cover(
    points: np.ndarray, members: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Partition `members` into balls of the given radius, using the first uncovered point as each new centre."""
    balls = []
    while len(members):
        is_covered = _distances_from_first(points[members]) <= radius
        balls.append(members[is_covered])
        members = members[~is_covered]
    return balls


def _weighted_kth_largest(values: np.ndarray, weights: np.ndarray, k: int) -> float:
    """Return the kth largest value, counting each `weights` times, or -inf if the total weight is less than `k`."""
    top_indices = np.argpartition(-values, min(k, len(values)) - 1)[:k]
    top_indices = top_indices[np.argsort(-values[top_indices])]
    position = np.searchsorted(np.cumsum(weights[top_indices]), k)
    return values[top_indices[position]] if position < len(top_indices) else -np.inf


def _top_k_rows(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
    return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]
