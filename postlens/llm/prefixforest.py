"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a string of 32 bits, the sides of random planes it lies on, and keeps the
strings sorted.  Vectors that share a prefix with the query are one range of that array.  A query starts at its
longest matches and ascends in all trees at once, to ever shorter prefixes, until it has enough candidates.
These are compared with the original vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.vectorsearch import best_rows, search_in_blocks, usable

TREES = 24
DEPTH = 32
TOP = 20
#: Share of a shard that the ranges of all trees together must reach, repeats counted.
REACH = 0.9


class PrefixForest:
    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 5) -> None:
        self.planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1], DEPTH))
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One hash string per tree and vector, its first bit the highest."""
        bits = np.einsum("nd,tdk->tnk", vectors, self.planes, optimize=True) > 0
        return bits @ (np.uint64(1) << np.arange(DEPTH - 1, -1, -1, dtype=np.uint64))

    def ranges(self, queries: np.ndarray, enough: float) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, the range of its longest prefix at which all trees together have enough."""
        asked = self.strings(queries)
        low, high = np.zeros(asked.shape, dtype=np.int64), np.zeros(asked.shape, dtype=np.int64)
        open_ = np.ones(asked.shape[1], dtype=bool)
        for depth in range(DEPTH, -1, -1):
            rest = np.uint64(DEPTH - depth)
            first = asked[:, open_] >> rest << rest
            last = first + ((np.uint64(1) << rest) - np.uint64(1))
            for tree, own in enumerate(self.sorted):
                low[tree, open_] = np.searchsorted(own, first[tree], side="left")
                high[tree, open_] = np.searchsorted(own, last[tree], side="right")
            open_ &= (high - low).sum(axis=0) < enough
            if not open_.any():
                break
        return low, high


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                 k: int = TOP, reach: float = REACH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    forest = PrefixForest(candidates)
    low, high = forest.ranges(queries, max(reach * len(ids), 4 * k))
    rough = candidates.astype(np.float32)
    found: list[tuple] = []
    for at, (query_id, query) in enumerate(zip(query_ids, queries)):
        near = np.zeros(len(ids), dtype=bool)
        for tree, order in enumerate(forest.order):
            near[order[low[tree, at]:high[tree, at]]] = True
        rows = np.flatnonzero(near & (ids != query_id))
        if len(rows) > 4 * k:  # single precision is enough to leave most of them out
            scores = rough.take(rows, axis=0) @ query.astype(np.float32)
            least = np.partition(scores, len(rows) - 2 * k)[len(rows) - 2 * k]
            rows = rows[scores >= least]
        scores = (candidates[rows] * query).sum(axis=1)
        keep = best_rows(scores, ids[rows], k)
        found.append((np.full(len(keep), query_id), ids[rows[keep]], scores[keep]))
    return tuple(np.concatenate(column) for column in zip(*found))


def approximate_neighbours(vectors: DataFrame, every: int = 20, k: int = TOP, reach: float = REACH) -> DataFrame:
    """About the ``k`` vectors with the largest inner product for each query.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Queries are the rows whose id is divisible by ``every``; candidates are all
    rows but the query's own.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the original
    vectors in double precision; ties go to the smaller id.  A larger ``reach`` finds more of the true neighbours and takes longer.
    Vectors that are null, zero, or hold a null or non-finite component take no part; shorter vectors count as if zeros followed.
    """
    whole = (vectors.filter(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
             .select("vec_id", F.col("embedding").cast("array<double>").alias("vector")))
    return search_in_blocks(whole, every, k, "double", lambda a, b, c, d: search_shard(a, b, c, d, k, reach))
