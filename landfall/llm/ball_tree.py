"""Exact maximum inner product search in one shard of integer vectors (Ram and Gray, 2012).

Vectors are stored as integer-valued doubles.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

from landfall.llm.arrays import run_start_mask

_INT64_INFO = np.iinfo(np.int64)
_FLOAT64_EXACT_LIMIT = 2.0**52
_ROUNDING_MARGIN = 1e-9


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products for all query-vector pairs, clipping any that overflow int64."""
    if (
        np.abs(queries).max(initial=0)
        * np.abs(vectors).max(initial=0)
        * queries.shape[1]
        < _FLOAT64_EXACT_LIMIT
    ):
        return (queries @ vectors.T).astype(np.int64)
    to_pyint = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_pyint(queries) @ to_pyint(vectors).T, -_INT64_INFO.max, _INT64_INFO.max
    ).astype(np.int64)


class TopK:
    """Running top ``k`` rows for each query, with the threshold that a candidate must beat to enter.

    The threshold (``bar_scores``, ``bar_ids``) is the kth best score, with its id as the tie-breaker. It can be
    seeded with results from other shards.
    """

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), _INT64_INFO.min)
        self.ids = np.full((n_queries, k), _INT64_INFO.max)
        self.bar_scores, self.bar_ids = (
            self.scores[:, -1].copy(),
            self.ids[:, -1].copy(),
        )

    def clears_bar(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the candidates that rank above their query's threshold."""
        thresholds = self.bar_scores[query_idx]
        return (scores > thresholds) | (
            (scores == thresholds) & (ids < self.bar_ids[query_idx])
        )

    def raise_bar(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Tighten the thresholds of queries known to have ``k`` rows that rank at least this high."""
        improved = self.clears_bar(query_idx, scores, ids)
        self.bar_scores[query_idx[improved]], self.bar_ids[query_idx[improved]] = (
            scores[improved],
            ids[improved],
        )

    def add(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into the top ``k``. The arrays have one entry per (query, row) pair."""
        affected = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.append(query_idx, np.repeat(affected, k))
        scores = np.append(scores, self.scores[affected])
        ids = np.append(ids, self.ids[affected])
        order = np.lexsort((ids, ~scores, query_idx))
        top_idx = order[
            np.flatnonzero(run_start_mask(query_idx[order]))[:, None] + np.arange(k)
        ]
        self.scores[affected], self.ids[affected] = scores[top_idx], ids[top_idx]
        self.raise_bar(affected, self.scores[affected, -1], self.ids[affected, -1])


@dataclass(frozen=True)
class BallNode:
    """A ball tree node whose rows all lie within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    smallest_id: int
    halves: tuple[BallNode, ...]

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return, for each query, an integer upper bound on the score of any row in this node."""
        padded_radius = self.radius + _ROUNDING_MARGIN * (
            self.radius + np.linalg.norm(self.centre)
        )
        return np.floor(
            np.maximum(
                queries @ self.centre + padded_radius * norms, _INT64_INFO.min / 2
            )
        )


class BallTree:
    """A ball tree built by recursively splitting rows at the median along the axis between two distant pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self._ids = ids
        self._vectors = vectors
        self._leaf_rows = leaf_size
        self._root = self._enclose(np.argsort(ids, kind="stable"))

    def _enclose(self, rows: np.ndarray) -> BallNode:
        vectors = self._vectors[rows]
        centre = vectors.mean(axis=0)
        distances = np.linalg.norm(vectors - centre, axis=1)
        children = ()
        if len(rows) > self._leaf_rows:
            left_pivot = vectors[distances.argmax()]
            right_pivot = vectors[np.linalg.norm(vectors - left_pivot, axis=1).argmax()]
            sorted_rows = rows[
                np.argsort(vectors @ (right_pivot - left_pivot), kind="stable")
            ]
            children = tuple(map(self._enclose, np.array_split(sorted_rows, 2)))
        return BallNode(rows, centre, distances.max(), self._ids[rows].min(), children)

    def search(
        self, queries: np.ndarray, exclude_ids: np.ndarray | None, top_k: TopK
    ) -> int:
        """Merge this shard's best rows into ``top_k`` and return the number of scores computed.

        Uses best-first branch and bound: the node with the highest upper bound is expanded first, and only for
        queries whose threshold it can still beat. Each query skips the row whose id is its ``exclude_ids`` entry.
        """
        norms = np.linalg.norm(queries, axis=1)
        tie_breaker = count()
        heap = []
        n_scored = 0

        def push_node(node: BallNode, active_idx: np.ndarray) -> None:
            bounds = node.upper_bounds(queries[active_idx], norms[active_idx])
            heapq.heappush(
                heap,
                (
                    -bounds.max(initial=-np.inf),
                    next(tie_breaker),
                    node,
                    active_idx,
                    bounds,
                ),
            )

        push_node(self._root, np.arange(len(queries)))
        while heap:
            *_, node, active_idx, bounds = heapq.heappop(heap)
            active_idx = active_idx[
                top_k.clears_bar(active_idx, bounds, node.smallest_id)
            ]
            if not len(active_idx):
                continue
            for child in node.halves:
                push_node(child, active_idx)
            if not node.halves:
                ids = self._ids[node.rows]
                scores = inner_products(queries[active_idx], self._vectors[node.rows])
                mask = top_k.clears_bar(active_idx[:, None], scores, ids)
                query, row = np.nonzero(
                    mask
                    if exclude_ids is None
                    else mask & (ids != exclude_ids[active_idx, None])
                )
                top_k.add(active_idx[query], scores[query, row], ids[row])
                n_scored += scores.size
        return n_scored
