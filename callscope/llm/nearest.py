"""Approximate nearest neighbours by stable projections in a kd-tree.

A Gaussian projection to a few dimensions keeps distances in distribution: the squared
projected distance of two vectors, over their squared distance, follows a chi-square
law. A kd-tree over the projections yields vectors in leaves of growing projected
distance, and their true distances are computed. The search of a query stops when
the next leaf is so far off that a vector closer than the k-th found would lie there
only with a small probability.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame

from callscope.llm.blocks import search_blocks, usable_vectors

DIMENSIONS, LEAF_ROWS = 12, 256


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value that a chi-square variable stays below with probability ``share`` (Wilson and Hilferty)."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(share) * spread**0.5) ** 3


class ProjectionTree:
    """A kd-tree over projected vectors; called with queries, it returns their nearest rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, sure: float, seed: int):
        self.k, self.limit = k, chi_square_quantile(sure, DIMENSIONS)
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], DIMENSIONS))
        points, open_, leaves = vectors @ self.axes, [np.arange(len(ids))], []
        while open_:
            rows = open_.pop()
            if len(rows) <= LEAF_ROWS:
                leaves.append(rows)
                continue
            axis = np.argmax(np.ptp(points[rows], axis=0))
            order = rows[np.argsort(points[rows, axis], kind="stable")]
            open_ += [order[: len(order) // 2], order[len(order) // 2 :]]
        self.leaves = [(ids[rows], vectors[rows]) for rows in leaves]
        self.low = np.array([points[rows].min(axis=0) for rows in leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in leaves])

    def __call__(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = queries @ self.axes
        away = np.zeros((len(ids), len(self.leaves)))
        for axis in range(DIMENSIONS):
            p = points[:, axis, None]
            away += np.maximum(0, np.maximum(self.low[:, axis] - p, p - self.high[:, axis])) ** 2
        order = np.argsort(away, axis=1, kind="stable")
        best = np.full((len(ids), self.k), np.inf)
        found = np.full((len(ids), self.k), np.iinfo(np.int64).max)
        active = np.arange(len(ids))
        for step in range(len(self.leaves)):
            leaf = order[active, step]
            near = away[active, leaf] <= self.limit * best[active, -1] ** 2
            active, leaf = active[near], leaf[near]
            for k in np.unique(leaf):
                rows = active[leaf == k]
                for a in range(0, len(rows), 64):
                    self._verify(rows[a : a + 64], ids, queries, *self.leaves[k], best, found)
        position, column = np.nonzero(best < np.inf)
        return position, found[position, column], best[position, column]

    def _verify(self, rows, ids, queries, leaf_ids, leaf, best, found) -> None:
        """Merge the true distances from some queries to a leaf into their best."""
        distance = np.sqrt(((queries[rows, None, :] - leaf) ** 2).sum(axis=2))
        distance[ids[rows, None] == leaf_ids] = np.inf
        distance = np.concatenate([best[rows], distance], axis=1)
        names = np.concatenate([found[rows], np.broadcast_to(leaf_ids, (len(rows), len(leaf_ids)))], axis=1)
        first = np.lexsort((names, distance), axis=1)[:, : self.k]
        best[rows], found[rows] = np.take_along_axis(distance, first, 1), np.take_along_axis(names, first, 1)


def nearest_neighbours(embeddings: DataFrame, queries: Column, k: int = 10, sure: float = 0.95, seed: int = 5) -> DataFrame:
    """query_id, rank, vec_id and Euclidean distance (score) of the ``k`` nearest rows found.

    ``queries`` is a condition on vec_id. ``sure`` is the probability, at the moment the
    search stops, that a given closer vector would have been met. Null, zero and
    non-finite vectors take no part, and a repeated vec_id counts once. Fewer than
    ``k`` other vectors are all returned. Vectors of different lengths compare as if
    the shorter one ended in zeros.
    """
    return search_blocks(
        usable_vectors(embeddings, zero=False), queries, lambda ids, vectors: ProjectionTree(ids, vectors, k, sure, seed), k, False, "double"
    )
