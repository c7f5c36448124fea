"""Hard negatives: vectors of other labels that are nearly as close to an anchor as its own label's nearest.

Vectors are dealt out in shards.  Each shard packs them into an R-tree by sort-tile-recursive: rows sorted by label, then cut
into tiles along one component after the other.  A node's box bounds every component, so it bounds the inner product with
an anchor from both sides.  A best-first queue visits boxes by their upper bound and leaves out those outside the
window of wanted scores and those strictly below the k-th score found.  The first search finds each anchor's positives; their scores
are the windows of the second one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.vectorsearch import matrix, usable
from postlens.session import new_output_dir

SCALE = 256
POSITIVES = NEGATIVES = 5
SHARE = 80
LEAF = 32
FANOUT = 8
SHARD_ROWS = 8_192
BLOCK_ROWS = 2_048


def whole_scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products, held at the ends of a long; doubles are exact below 2**53, Python's integers beyond."""
    if np.abs(query).max(initial=0) * np.abs(rows).max(initial=0) * max(1, len(query)) < 2.0 ** 53:
        return (rows @ query).astype(np.int64)
    own = [int(x) for x in query]
    return np.array([min(max(sum(a * int(b) for a, b in zip(own, row)), -2 ** 63), 2 ** 63 - 1) for row in rows], dtype=np.int64)


class PackedTree:
    """An R-tree over vectors; level 0 holds the leaves, each further level ``FANOUT`` boxes in one."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        tile = np.unique(labels, return_inverse=True)[1]
        order = np.argsort(tile, kind="stable")
        for column in np.argsort(-vectors.std(axis=0), kind="stable"):
            size = np.bincount(tile, minlength=1)
            if size.max() <= LEAF:
                break
            order = np.lexsort((vectors[:, column], tile))
            begin = np.cumsum(size) - size
            place = np.empty(len(tile), dtype=np.int64)
            place[order] = np.arange(len(tile)) - begin[tile[order]]
            slabs = np.where(size > LEAF, np.minimum(4, -(-size // LEAF)), 1)
            tile = np.unique(tile * 4 + place * slabs[tile] // size[tile], return_inverse=True)[1]
            order = np.argsort(tile, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        start = np.arange(0, len(ids), LEAF)
        self.levels = [(np.minimum.reduceat(self.vectors, start), np.maximum.reduceat(self.vectors, start),
                        np.minimum.reduceat(self.labels, start), np.maximum.reduceat(self.labels, start))]
        while len(self.levels[-1][0]) > 1:
            start = np.arange(0, len(self.levels[-1][0]), FANOUT)
            self.levels.append(tuple(f.reduceat(part, start) for f, part in zip((np.minimum, np.maximum) * 2, self.levels[-1])))

    def bounds(self, query: np.ndarray) -> list[tuple[list[float], list[float]]]:
        """The least and the largest score that each box allows, with a slack for rounding."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        out = []
        for low, high, *_ in self.levels:
            slack = 1e-9 * (np.maximum(np.abs(low), np.abs(high)) @ np.abs(query))
            out.append(((low @ up + high @ down - slack).tolist(), (high @ up + low @ down + slack).tolist()))
        return out

    def search(self, anchor: int, label: int, query: np.ndarray, k: int, same: bool, least: float = -np.inf, cut: float = np.inf,
               most: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of rows with (or without) the anchor's label and scores from ``least`` to ``most``.

        Complete down to the k-th best score among those up to ``cut``, ties included.
        """
        bounds, best = self.bounds(query), []
        queue = [(-bounds[-1][1][0], len(self.levels) - 1, 0)]
        ids, scores = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        while queue:
            above, level, box = heapq.heappop(queue)
            floor = max(least, best[0]) if len(best) == k else least
            if -above < floor:
                break
            if level:
                low, high = bounds[level - 1]
                first, last = self.levels[level - 1][2:]
                for child in range(box * FANOUT, min((box + 1) * FANOUT, len(high))):
                    mixed = first[child] != last[child]
                    if high[child] >= floor and low[child] <= most and (first[child] <= label <= last[child] if same else mixed or first[child] != label):
                        heapq.heappush(queue, (-high[child], level - 1, child))
                continue
            rows = slice(box * LEAF, (box + 1) * LEAF)
            found = whole_scores(self.vectors[rows], query)
            fits = (found >= floor) & (found <= most) & ((self.labels[rows] == label) == same) & (self.ids[rows] != anchor)
            if fits.any():
                ids.append(self.ids[rows][fits])
                scores.append(found[fits])
                for score in scores[-1][scores[-1] <= cut].tolist():
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, score)
        return np.concatenate(ids), np.concatenate(scores)


def windows(positive: int, share: int) -> tuple[int, int]:
    """The scores that are hard for a positive: at least ``share`` percent of its own score, and at most that."""
    return -(-share * positive // 100), positive


def _dealt(anchors: DataFrame, rows: DataFrame, shards: int, blocks: int, run, schema: str) -> DataFrame:
    """Every block of anchors meets every shard of rows in a task of its own."""
    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("_shard", each(shards))
    right = rows.withColumn("_shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("_block", each(blocks))
    return left.groupBy("_block", "_shard").cogroup(right.groupBy("_block", "_shard")).applyInArrow(run, schema)


def _searched(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple]:
    """The tree of a shard, with each anchor's position, id, label and vector."""
    if len(anchors) and len(rows):
        width = max(int(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()) for t in (anchors, rows))
        tree = PackedTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], width))
        yield from ((tree, i, *one) for i, one in enumerate(zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors["vector"], width))))


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = POSITIVES, negatives: int = NEGATIVES, share: int = SHARE,
                   scale: int = SCALE) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components become ``floor(scale * x)``; a score is the integer inner product with the
    anchor, and ties go to the smaller id.  Anchors are the rows whose id is divisible by ``every``, their positives the first
    other rows of the same label.  Negatives have another label and a score from ``share`` percent of the positive's up to it; a positive
    with a score below zero has none.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; fewer rows where there are fewer.

    Rows take no part if id, label or vector are null or a component is null or not finite.  Rows that repeat an id count once, the
    one with the smallest label and vector.  Shorter vectors count as if zeros followed; scores beyond a long are held at its ends.
    """
    spark = vectors.sparkSession
    path = new_output_dir(spark, "vectors")
    (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
     .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
             F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
     .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*").write.parquet(path))
    rows = spark.read.parquet(path)
    anchors = spark.read.parquet(path).filter(F.col("vec_id") % every == 0)
    shards, blocks = max(1, -(-rows.count() // SHARD_ROWS)), max(1, -(-anchors.count() // BLOCK_ROWS))

    def near(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        for tree, _, anchor, label, vector in _searched(left, right):
            ids, scores = tree.search(anchor, label, vector, positives, same=True)
            best = np.lexsort((ids, -scores))[:positives]
            out += zip([anchor] * len(best), ids[best].tolist(), scores[best].tolist())
        names = ("anchor_id", "positive_id", "positive_score")
        return pa.table({n: pa.array([row[i] for row in out], pa.int64()) for i, n in enumerate(names)})

    order = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    own = (_dealt(anchors, rows, shards, blocks, near, "anchor_id long, positive_id long, positive_score long")
           .withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= positives)
           .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = anchors.join(own, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")

    def hard(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        wanted = left["positives"].to_pylist() if len(right) else []
        for tree, i, anchor, label, vector in _searched(left, right):
            pairs = [(p["positive_id"], p["positive_score"]) for p in wanted[i] if p["positive_score"] >= 0]
            if not pairs:
                continue
            scores_of = [score for _, score in pairs]
            ids, scores = tree.search(anchor, label, vector, negatives, same=False, least=windows(min(scores_of), share)[0], cut=min(scores_of),
                                      most=max(scores_of))
            order = np.lexsort((ids, -scores))
            ids, scores = ids[order], scores[order]
            for positive, score in pairs:
                least, most = windows(score, share)
                best = np.flatnonzero((scores >= least) & (scores <= most))[:negatives]
                out += zip([anchor] * len(best), [positive] * len(best), [score] * len(best), ids[best].tolist(), scores[best].tolist())
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table({n: pa.array([row[i] for row in out], pa.int64()) for i, n in enumerate(names)})

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    return (_dealt(asked, rows, shards, blocks, hard, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
