"""What the vector searches share: dealing queries and candidates out in blocks, and merging.

Candidates are cut into shards and queries into blocks, both of bounded size and both by hash of
their id.  Every block meets every shard in one task of its own, which returns its best few candidates for
each query; a window per query merges them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
BLOCK_ROWS = 4_096


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as a matrix of doubles; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    size = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def search_in_blocks(vectors: DataFrame, every: int, k: int, score_type: str,
                     local: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple],
                     shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best candidates of every query, ranked from 1, ties to the smaller ``vec_id``.

    ``vectors`` has ``vec_id`` and ``vector``, usable rows only.  Rows whose id is divisible by ``every`` are the queries.
    ``local(query_ids, queries, ids, candidates)`` returns the arrays query_id, vec_id and score of one pair of
    block and shard.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "vector").filter(F.col("vec_id").isNotNull())
    asked = vectors.filter(F.col("vec_id") % every == 0)
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-asked.count() // block_rows))
    hashed = F.xxhash64("vec_id")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(left) and len(right):
            width = max(int(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()) for t in (left, right))
            found = local(left["vec_id"].to_numpy(), matrix(left["vector"], width), right["vec_id"].to_numpy(), matrix(right["vector"], width))
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.int64() if score_type == "long" else pa.float64())})

    queries = (asked.withColumn("_block", F.pmod(hashed, F.lit(blocks)))
               .withColumn("_shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))))
    candidates = (vectors.withColumn("_shard", F.pmod(hashed, F.lit(shards)))
                  .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))))
    best = (queries.groupBy("_block", "_shard").cogroup(candidates.groupBy("_block", "_shard"))
            .applyInArrow(run, f"query_id long, vec_id long, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]
