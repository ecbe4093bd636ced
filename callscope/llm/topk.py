"""Exact top-k by inner product over an impact-ordered index.

Vectors become whole numbers, the impacts. The postings of a block are split into
segments by the size of the impact, halving from one segment to the next, and queries
add up whole segments, largest impacts first. After each segment the impacts not yet
seen can change a score by no more than the query's length times the length of what
is left of the vector. Work stops once these bounds prove which few rows can be among
the best, or no segment is left. Those rows alone are scored again, in exact integers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from callscope.llm.blocks import search_blocks, usable_vectors

#: Rows per wanted answer that may remain possible when the search of a batch stops early.
SLACK = 4
LONG = np.iinfo(np.int64)


class ImpactIndex:
    """Segments of one block; called with queries, it returns their exact best rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, scale: float):
        order = np.argsort(ids)
        self.ids, self.k, self.scale = ids[order], k, scale
        self.impacts = np.floor(scale * vectors[order])
        self.largest = float(np.abs(self.impacts).max(initial=0))
        level = np.frexp(np.abs(self.impacts))[1]
        self.segments = []
        for size in np.unique(level[self.impacts != 0])[::-1]:
            left = np.sqrt((np.where(level < size, self.impacts, 0) ** 2).sum(axis=1))
            self.segments.append((np.where(level == size, self.impacts, 0), left))

    def __call__(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        wanted = np.floor(self.scale * queries)
        reach = self.largest * float(np.abs(wanted).max(initial=0)) * max(1, wanted.shape[1])
        if reach >= 2.0**53:
            return self._wide(ids, wanted)
        kind = np.float32 if reach < 2.0**24 else np.float64
        asked, length = wanted.astype(kind), np.sqrt((wanted**2).sum(axis=1)).astype(kind)
        scores = np.zeros((len(ids), len(self.ids)), dtype=kind)
        own = np.searchsorted(self.ids, ids).clip(max=len(self.ids) - 1)
        own_rows = np.flatnonzero(self.ids[own] == ids)
        possible = np.ones(scores.shape, dtype=bool)
        k = min(self.k, len(self.ids))
        for n, (segment, left) in enumerate(self.segments):
            scores += asked @ segment.astype(kind).T
            if n < len(self.segments) - 1 and (n + 1) % 2:
                continue
            open_ = length[:, None] * left.astype(kind) * kind(1.001)
            lower = scores - open_
            lower[own_rows, own[own_rows]] = -np.inf
            least = np.partition(lower, lower.shape[1] - k, axis=1)[:, lower.shape[1] - k]
            possible = scores + open_ >= least[:, None]
            if possible.sum() <= SLACK * k * len(ids):
                break
        possible[own_rows, own[own_rows]] = False
        whole, exact = self.impacts.astype(np.int64), wanted.astype(np.int64)
        out = [self._first(row, whole[rows] @ exact[row], rows) for row, rows in enumerate(map(np.flatnonzero, possible))]
        return tuple(np.concatenate(x) for x in zip(*out))

    def _first(self, row: int, scores: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first = np.lexsort((rows, -scores))[: self.k]
        return np.full(len(first), row), self.ids[rows[first]], scores[first]

    def _wide(self, ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same with numbers of any size, for scores beyond 53 bits; those beyond 64 bits count as the limit."""
        whole = np.frompyfunc(int, 1, 1)
        impacts, out = whole(self.impacts), []
        for row, query in enumerate(whole(wanted)):
            rows = np.flatnonzero(self.ids != ids[row])
            scores = np.array([min(max(s, LONG.min + 1), LONG.max) for s in impacts[rows] @ query], dtype=np.int64)
            out.append(self._first(row, scores, rows))
        return tuple(np.concatenate(x) for x in zip(*out))


def top_inner_products(embeddings: DataFrame, queries: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """query_id, rank, vec_id and integer inner product (score) of each query's ``k`` best rows.

    ``queries`` is a condition on vec_id; each component x becomes floor(scale * x).
    The result is exact, ties go to the smaller vec_id. Null vectors and those with a
    null or non-finite component take no part; zero vectors do. A repeated vec_id
    counts once. Vectors of different lengths compare as if the shorter one ended in
    zeros.
    """
    return search_blocks(
        usable_vectors(embeddings, zero=True), queries, lambda ids, vectors: ImpactIndex(ids, vectors, k, scale), k, True, "long"
    )
