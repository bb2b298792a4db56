"""Exact nearest neighbours by a block matrix join.

Queries and candidates meet in tiles.  A tile multiplies int8 versions of the
vectors, which gives every distance up to the known length of the two rounding
errors.  Only pairs that these bounds cannot rule out of a query's nearest
rows are computed again from the original vectors in double precision, and a
heap per query keeps the nearest of them while the candidates stream past.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from quarry.llm.blocks import compare_cells, vectors
from quarry.llm.embedding_dedup import usable

QUERIES_AT_ONCE = 256
EXACT_AT_ONCE = 1 << 16


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as int8 steps, the step size of each row, and the length of its rounding error."""
    step = np.abs(x).max(axis=1, keepdims=True) / 127
    whole = np.rint(x / step).astype(np.int8)
    return whole, step, np.linalg.norm(x - whole * step, axis=1)


def bounds(q, c) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all distances between two sets of quantised rows."""
    (a, sa, ea), (b, sb, eb) = q, c
    # int8 products summed in single precision stay whole numbers up to 1,024 terms.
    kind = np.float32 if a.shape[1] <= 1024 else np.float64
    dot = a.astype(kind) @ b.astype(kind).T
    square = lambda m, s: (m.astype(float) ** 2).sum(axis=1) * s[:, 0] ** 2
    total = square(a, sa)[:, None] + square(b, sb)
    rough = np.sqrt(np.maximum(total - 2 * (sa * sb.T) * dot, 0))
    error = ea[:, None] + eb + 1e-7 * np.sqrt(total)
    return rough - error, rough + error


def offer(heap: list[tuple[float, int]], item: tuple[float, int], k: int) -> None:
    """Keep the ``k`` largest (-distance, -id) in ``heap``, each id once."""
    if len(heap) == k and item <= heap[0]:
        return
    for n, (_, own_id) in enumerate(heap):
        if own_id == item[1]:
            if item > heap[n]:
                heap[n] = item
                heapq.heapify(heap)
            return
    (heapq.heappush if len(heap) < k else heapq.heapreplace)(heap, item)


def _nearest(k: int):
    def search(best, limit, ids, x, rough, own_ids, y):
        low, high = bounds(rough, quantised(y))
        low[ids[:, None] == own_ids] = np.inf
        high[ids[:, None] == own_ids] = np.inf
        order = np.argsort(own_ids, kind="stable")
        starts = np.flatnonzero(np.diff(own_ids[order], prepend=own_ids[order[0]] - 1))
        if len(starts) < len(own_ids):  # repeated ids count once
            high = np.minimum.reduceat(high[:, order], starts, axis=1)
        if high.shape[1] > k:
            limit = np.minimum(limit, np.partition(high, k - 1, axis=1)[:, k - 1])
        i, j = np.nonzero((low <= limit[:, None]) & (low < np.inf))
        for m in range(0, len(i), EXACT_AT_ONCE):
            p, q = i[m:m + EXACT_AT_ONCE], j[m:m + EXACT_AT_ONCE]
            exact = np.sqrt(((x[p] - y[q]) ** 2).sum(axis=1))
            for row, item in zip(p.tolist(), zip((-exact).tolist(), (-own_ids[q]).tolist())):
                offer(best[row], item, k)
        return np.array([-h[0][0] if len(h) == k else np.inf for h in best])

    def handler(homes, visitors, first):
        ids, x = homes.column("id").to_numpy(), vectors(homes.column("vector")).astype(float)
        rough = quantised(x)
        best = [[] for _ in ids]
        limit = np.full(len(ids), np.inf)
        for rows in visitors:
            other, y = rows.column("id").to_numpy(), vectors(rows.column("vector")).astype(float)
            for a in range(0, len(ids), QUERIES_AT_ONCE):
                s = slice(a, a + QUERIES_AT_ONCE)
                limit[s] = search(best[s], limit[s], ids[s], x[s], [r[s] for r in rough], other, y)
        found = [(q, -i, -d) for q, heap in zip(ids.tolist(), best) for d, i in heap]
        if found:
            yield dict(zip(("query_id", "vec_id", "score"), map(list, zip(*found))))

    return handler


def nearest(rows: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other ids of each query id.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a query with fewer candidates gets all of them.  Vectors
    that are null, zero, or hold null or non-finite components take no part,
    nor do rows without an id; vectors are compared with those of their own
    length.  An id counts once however many rows have it: if their vectors
    differ, its distance to another id is the smallest between any two of their
    vectors.  The result is exact.
    """
    good = rows.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    part = lambda d, home: d.select(F.size(vector_col).cast("long").alias("cell"), F.lit(home).alias("home"),
                                    F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    schema = StructType([StructField("query_id", LongType()), StructField("vec_id", LongType()),
                         StructField("score", DoubleType())])
    found = compare_cells(part(good.where(is_query), True).unionByName(part(good, False)), "id",
                          _nearest(k), schema, among_homes=False)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
