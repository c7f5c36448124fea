"""Exact top-k search by inner product, with a table of distances to pivots.

Adding one component makes all candidates equally long, and then the largest inner product is the shortest
distance.  By the triangle inequality, the distances of query and candidate to any pivot bound
their own distance from below.  Candidates are evaluated in the order of their best bound, until no bound
left can beat the k-th score found.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.vectorsearch import best_rows, search_in_blocks, usable

SCALE = 1024
PIVOTS = 32
TOP = 10
_STEP = 512


def _exact(query: np.ndarray, candidates: np.ndarray, largest: float) -> np.ndarray:
    """Integer inner products; doubles hold them exactly below 2**53, Python's integers beyond."""
    if np.abs(query).max(initial=0) * largest * len(query) < 2.0 ** 53:
        return (candidates @ query).astype(np.int64)
    whole = [int(x) for x in query]
    sums = [sum(a * int(b) for a, b in zip(whole, row)) for row in candidates]
    return np.clip(np.array(sums, dtype=object), -2 ** 63, 2 ** 63 - 1).astype(np.int64)


class PivotTable:
    """Distances of all candidates to pivots far from each other."""

    def __init__(self, candidates: np.ndarray, pivots: int = PIVOTS) -> None:
        squares = (candidates ** 2).sum(axis=1)
        self.longest = squares.max(initial=0)
        self.points = np.column_stack([candidates, np.sqrt(np.maximum(self.longest - squares, 0))])
        chosen, nearest = [], np.full(len(candidates), np.inf)
        while len(chosen) < min(pivots, len(candidates)):
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, ((self.points - self.points[chosen[-1]]) ** 2).sum(axis=1))
        self.pivots = self.points[chosen]
        self.table = np.ascontiguousarray(self.distances(self.points).T)

    def distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points ** 2).sum(axis=1)[:, None] + (self.pivots ** 2).sum(axis=1) - 2 * points @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """The largest inner product that each candidate can have with the query."""
        own = self.distances(np.append(query, 0.0)[None, :])[0]
        gap = np.zeros(self.table.shape[1])
        for distances, distance in zip(self.table, own):
            np.maximum(gap, np.abs(distances - distance), out=gap)
        size = (query ** 2).sum() + self.longest
        # a slack for rounding keeps the bound on the safe side
        return (size - gap ** 2) / 2 + 1e-6 * size + 1


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                 k: int = TOP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table, largest = PivotTable(candidates), np.abs(candidates).max(initial=0)
    found: list[tuple] = []
    for query_id, query in zip(query_ids, queries):
        bounds = table.bounds(query)
        order = np.argsort(-bounds)
        scores, rows = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        at, step = 0, _STEP
        while at < len(order) and not (len(scores) == k and bounds[order[at]] < scores[-1]):
            near = order[at:at + step]
            at, step = at + step, 2 * step
            near = near[ids[near] != query_id]
            rows, scores = np.append(rows, near), np.append(scores, _exact(query, candidates[near], largest))
            keep = best_rows(scores, ids[rows], k)
            rows, scores = rows[keep], scores[keep]
        found.append((np.full(len(rows), query_id), ids[rows], scores))
    return tuple(np.concatenate(column) for column in zip(*found))


def exact_top_k(vectors: DataFrame, every: int = 100, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for each query.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Components become ``floor(scale * x)``.  Queries are the rows whose id is
    divisible by ``every``; candidates are all rows but the query's own.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, ties to the smaller id, fewer than ``k`` rows if there are fewer candidates.  Vectors that are null or hold a null or
    non-finite component take no part; shorter vectors count as if zeros followed.  Scores beyond a long are held at its ends.
    """
    whole = (vectors.filter(usable(F.col("embedding")))
             .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))
    return search_in_blocks(whole, every, k, "long", lambda a, b, c, d: search_shard(a, b, c, d, k))
