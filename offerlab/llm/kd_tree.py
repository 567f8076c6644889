"""A KD-tree for best-first maximum inner product search over one shard of integer vectors."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_SCORE = -(2**62)

_MAX_EXACT_DOUBLE_INT = 2**53


class TopKBuffer:
    """The running top ``k`` candidates per query, sorted by descending score with ties broken by smaller id.

    Each row is initialized with ``k`` copies of a *floor*, the score and id that a candidate must beat.
    ``found`` is false for these placeholders.
    """

    def __init__(self, k: int, floor_scores: np.ndarray, floor_ids: np.ndarray):
        self.k = k
        self.scores, self.ids = (
            np.repeat(floor[:, None], k, axis=1) for floor in (floor_scores, floor_ids)
        )
        self.found = np.zeros(self.ids.shape, bool)

    def would_take(
        self, query_indices: np.ndarray, scores: np.ndarray, lowest_id: int
    ) -> np.ndarray:
        """Return whether a candidate with the given score and id outranks each query's k-th best."""
        kth_scores = self.scores[query_indices, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (lowest_id < self.ids[query_indices, -1])
        )

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge one row of candidate scores per query into the buffer. Columns must be in ascending ``ids`` order."""
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : self.k]
        scores = np.take_along_axis(scores, top_indices, axis=1)
        buffers = (self.scores, self.ids, self.found)
        merged = [
            np.hstack([buffer[query_indices], new])
            for buffer, new in zip(
                buffers, (scores, ids[top_indices], scores != NO_SCORE)
            )
        ]
        order = np.lexsort((merged[1], -merged[0]), axis=1)[:, : self.k]
        for buffer, merged_values in zip(buffers, merged):
            buffer[query_indices] = np.take_along_axis(merged_values, order, axis=1)


@dataclass(frozen=True)
class _Node:
    """A tree node. ``box`` holds the per-dimension maxima followed by the minima. Only leaves have ``rows``."""

    box: np.ndarray
    lowest_id: int
    children: tuple["_Node", ...] = ()
    rows: np.ndarray | None = None


class KdTree:
    """A KD-tree that splits at the median of the widest dimension and stores a tight bounding box per node."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self._ids = ids
        self._points = points
        self._leaf_size = leaf_size
        self._root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> _Node:
        points = self._points[rows]
        maxima = points.max(axis=0)
        minima = points.min(axis=0)
        box = np.concatenate([maxima, minima])
        lowest_id = self._ids[rows].min()
        if len(rows) <= self._leaf_size:
            return _Node(box, lowest_id, rows=rows[np.argsort(self._ids[rows])])
        # Break ties by id so that, among many duplicates of a vector, only those with the lowest ids are visited.
        sorted_rows = rows[
            np.lexsort((self._ids[rows], points[:, np.argmax(maxima - minima)]))
        ]
        return _Node(
            box,
            lowest_id,
            tuple(self._build(half) for half in np.array_split(sorted_rows, 2)),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKBuffer
    ) -> int:
        """Update ``top_k`` in place, excluding points with the query's own id, and return the number of pairs scored.

        Nodes are queued by their highest upper bound, each with the queries for which its bounding box can still
        beat the k-th best. The check is repeated when a node is popped, since the k-th best may have improved.
        """
        queries = queries.astype(self._exact_type(queries))
        # The upper bound uses the box maximum where the query component is positive, and the minimum elsewhere.
        queries_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        heap, tie_breaker, n_scored = [], count(), 0

        def enqueue(node: _Node, active: np.ndarray) -> None:
            bounds = (queries_by_sign[active] @ node.box).astype(np.int64)
            can_improve = top_k.would_take(active, bounds, node.lowest_id)
            active = active[can_improve]
            bounds = bounds[can_improve]
            if len(active):
                heapq.heappush(
                    heap, (-bounds.max(), next(tie_breaker), node, active, bounds)
                )

        enqueue(self._root, np.arange(len(queries)))
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            active = active[top_k.would_take(active, bounds, node.lowest_id)]
            for child in node.children:
                enqueue(child, active)
            if node.rows is not None and len(active):
                ids = self._ids[node.rows]
                scores = (queries[active] @ self._points[node.rows].T).astype(np.int64)
                scores[query_ids[active, None] == ids] = NO_SCORE
                improved = top_k.would_take(active, scores.max(axis=1), node.lowest_id)
                top_k.offer(active[improved], scores[improved], ids)
                n_scored += scores.size
        return n_scored

    def _exact_type(self, queries: np.ndarray) -> type:
        """Return float64, which multiplies much faster, if it represents every sum exactly; otherwise int64."""
        max_abs_values = (
            np.abs(self._root.box.astype(np.float64)).reshape(2, -1).max(axis=0)
        )
        score_bound = (np.abs(queries.astype(np.float64)) @ max_abs_values).max(
            initial=0
        )
        if score_bound >= -NO_SCORE:
            raise OverflowError(
                "The vectors are too long for 64-bit scores; quantise them with a smaller scale"
            )
        return np.float64 if score_bound < _MAX_EXACT_DOUBLE_INT else np.int64
