"""Ball tree for branch-and-bound maximum inner product search over one shard of integer vectors.

A ball's scores for query ``q`` are at most ``<q, centre> + |q| * radius`` (Ram and Gray, "Maximum inner-product
search using cone trees", 2012). Bounds are floating-point with a safety margin, and scores are exact.
"""

from dataclasses import dataclass

import numpy as np

LOWEST_SCORE = -(2**63) + 1
HIGHEST_SCORE = 2**63 - 1
_SAFETY_MARGIN = 1e-9
_EXACT_IN_DOUBLES = 2.0**52


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64, copy=False), axis=1)


def exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the query-by-vector matrix of integer inner products, saturating on 64-bit overflow."""
    if _l2_norms(queries).max() * _l2_norms(vectors).max() < _EXACT_IN_DOUBLES:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
            np.int64
        )
    return np.clip(
        queries.astype(object) @ vectors.T.astype(object), LOWEST_SCORE, HIGHEST_SCORE
    ).astype(np.int64)


class TopKBuffer:
    """Running top ``k`` rows per query, best first, initialised with ``k`` copies of the query's threshold."""

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self._bar = threshold_scores[:, None], threshold_ids[:, None]
        self.scores, self.ids = (values.repeat(k, axis=1) for values in self._bar)
        self.rows_scored = 0

    def offer(
        self,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        allowed: np.ndarray,
    ) -> None:
        """Insert ``allowed`` candidates that outrank a query's ``k``-th entry, breaking ties by smaller id."""
        self.rows_scored += scores.size
        kth_score = self.scores[queries, -1:]
        kth_id = self.ids[queries, -1:]
        is_better = allowed & (
            (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        )
        changed = is_better.any(axis=1)
        queries = queries[changed]
        is_better = is_better[changed]
        # Replace rejected candidates with the k-th entry so that truncating to k drops them.
        scores = np.hstack(
            [
                self.scores[queries],
                np.where(is_better, scores[changed], kth_score[changed]),
            ]
        )
        ids = np.hstack([self.ids[queries], np.where(is_better, ids, kth_id[changed])])
        best = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.scores[queries], self.ids[queries] = np.take_along_axis(
            scores, best, 1
        ), np.take_along_axis(ids, best, 1)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each entry that outranks its initial threshold."""
        is_new = (self.scores != self._bar[0]) | (self.ids != self._bar[1])
        return np.nonzero(is_new)[0], self.ids[is_new], self.scores[is_new]


@dataclass(frozen=True)
class Ball:
    """A ball tree node. Leaves have ``ids`` and ``vectors``; internal nodes have two ``children``."""

    centre: np.ndarray
    radius: float
    longest: float
    children: tuple["Ball", ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None

    @classmethod
    def around(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "Ball":
        """Build a tree by median splits on the axis between two distant vectors. Duplicates cannot unbalance it."""
        points = vectors.astype(np.float64)
        centre = points.mean(axis=0)
        distances = _l2_norms(points - centre)
        stats = centre, distances.max(), _l2_norms(points).max()
        if len(ids) <= leaf_size:
            return cls(*stats, ids=ids, vectors=vectors)
        pivot = points[distances.argmax()]
        order = np.argsort(
            points @ (points[_l2_norms(points - pivot).argmax()] - pivot)
        )
        return cls(
            *stats,
            tuple(
                cls.around(ids[half], vectors[half], leaf_size)
                for half in np.array_split(order, 2)
            )
        )

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any vector in the ball."""
        norm_bound = norms * self.longest
        return (
            np.minimum(queries @ self.centre + norms * self.radius, norm_bound)
            + norm_bound * _SAFETY_MARGIN
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKBuffer
    ) -> None:
        """Update ``top_k`` with all qualifying rows, excluding self-matches.

        Queries traverse the tree as a batch. Each visits the child with the higher bound first and prunes subtrees
        whose bound is below its current ``k``-th score.
        """
        points = queries.astype(np.float64)
        norms = _l2_norms(points)

        def visit(ball: Ball, active: np.ndarray, bounds: np.ndarray) -> None:
            active = active[
                np.maximum(bounds, LOWEST_SCORE) >= top_k.scores[active, -1]
            ]
            if len(active) and ball.children:
                left, right = ball.children
                left_bound, right_bound = (
                    child.upper_bounds(points[active], norms[active])
                    for child in ball.children
                )
                left_first = left_bound >= right_bound
                visit(left, active[left_first], left_bound[left_first])
                visit(right, active, right_bound)
                visit(left, active[~left_first], left_bound[~left_first])
            elif len(active):
                scores = exact_inner_products(queries[active], ball.vectors)
                top_k.offer(
                    active,
                    scores,
                    ball.ids,
                    allowed=ball.ids != query_ids[active, None],
                )

        visit(self, np.arange(len(queries)), self.upper_bounds(points, norms))
