"""Exact nearest neighbours by cosine: int8 product tiles with error bounds.

Queries and candidates are dealt into blocks of bounded size, and every pair of
blocks is one tile of a matrix product. Unit vectors are rounded to int8 codes; the
product of codes differs from the true cosine by no more than the rounding errors
allow, so only candidates whose upper bound reaches the best lower bounds survive.
Those are computed again from the original vectors in double precision, and a heap
per query keeps the nearest.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.store import read_table

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
TILE = 1024
SCHEMA = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has a direction: not null, only finite components, not all zero."""
    plain = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    return plain.where("vec_id is not null and embedding is not null").where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(embedding, x -> x != 0)")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("embedding").combine_chunks()
    ids = table.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], vectors.flatten().to_numpy().reshape(len(ids), -1)[order]


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, their scales, and the lengths of the rounded vectors and of their errors."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    rounded = codes * scale
    return codes, scale.ravel(), np.sqrt((rounded ** 2).sum(axis=1)), np.sqrt(((unit - rounded) ** 2).sum(axis=1)) + 1e-7


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[list]:
    """For each query a heap of its ``k`` nearest ``(score, -id)`` among ``vectors``."""
    heaps: list[list] = [[] for _ in query_ids]
    q_codes, q_scale, q_length, q_error = quantised(queries)
    q_norm = np.sqrt((queries * queries).sum(axis=1))
    for at in range(0, len(ids), TILE):
        own_ids, own = ids[at:at + TILE], vectors[at:at + TILE]
        codes, scale, _, error = quantised(own)
        norm = np.sqrt((own * own).sum(axis=1))
        # Sums of int8 products are whole numbers that float32 holds exactly up to 1,000 dimensions.
        kind = np.float32 if own.shape[1] <= 1000 else np.float64
        near = (q_codes.astype(kind) @ codes.astype(kind).T) * np.outer(q_scale, scale)
        slack = q_error[:, None] + q_length[:, None] * error[None, :]
        low = np.where(query_ids[:, None] == own_ids[None, :], -np.inf, near - slack)
        floor = np.full(len(query_ids), -np.inf)
        if len(own_ids) >= k:
            floor = np.partition(low, -k, axis=1)[:, -k]
        full = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
        keep = (near + slack >= np.maximum(floor, full)[:, None]) & (low > -np.inf)
        for i in np.flatnonzero(keep.any(axis=1)):
            js = np.flatnonzero(keep[i])
            scores = (own[js] * queries[i]).sum(axis=1) / (norm[js] * q_norm[i])
            if len(js) > k:  # ids ascend, so a stable sort leaves the smallest ids first among ties
                best = np.argsort(-scores, kind="stable")[:k]
                js, scores = js[best], scores[best]
            for item in zip(scores.tolist(), (-own_ids[js]).tolist()):
                if len(heaps[i]) < k:
                    heapq.heappush(heaps[i], item)
                elif item > heaps[i][0]:
                    heapq.heapreplace(heaps[i], item)
    return heaps


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` for each of ``queries``.

    Both have ``vec_id, embedding``. A query is never its own neighbour; ties go
    to the smaller id. Vectors that are null, zero or hold null or non-finite
    components take no part, and vectors meet only those of their own length.
    """
    queries, vectors = usable(queries), usable(vectors)
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    blocks = max(1, -(-vectors.count() // CANDIDATE_BLOCK))

    def dealt(rows: DataFrame, own: str, number: int, other: str, others: int) -> DataFrame:
        return rows.select("vec_id", "embedding", F.size("embedding").alias("width"),
                           F.expr(f"pmod(xxhash64(vec_id), {number})").alias(own),
                           F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other))

    left = dealt(queries, "query_block", query_blocks, "block", blocks)
    right = dealt(vectors, "block", blocks, "query_block", query_blocks)

    def tile(asked: pa.Table, table: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if len(asked) and len(table):
            query_ids, own = _matrix(asked)
            for query, heap in zip(query_ids.tolist(), tile_neighbours(query_ids, own, *_matrix(table), k)):
                rows += [(query, -minus, score) for score, minus in heap]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["query_block", "block", "width"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(tile, SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_table(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors)
