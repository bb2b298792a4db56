"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are turned by random sign flips and fast Hadamard transforms; the
nearest corner of the cross-polytope (the largest coordinate and its sign) of
two such rotations is the bucket of one hash table.  Each vector lives in its
nearest bucket of every table and also visits its next-nearest ones, so few
tables find nearly all close pairs: with 6 tables and 3 buckets per table,
99.8 % of 64-dimensional pairs at cosine 0.93, more of closer ones.  Every
pair that meets is verified with its cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from quarry.llm.blocks import compare_cells, stars, vectors
from quarry.operators.components import connected_components
from quarry.session import saved

NEAREST = 4  # corners of each rotation that buckets are combined from
PAIRS_AT_ONCE = 1 << 22


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, d = x.shape
    h = 1
    while h < d:
        x = x.reshape(n, d // (2 * h), 2, h)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        h *= 2
    return x.reshape(n, d) / np.sqrt(d)


def buckets(x: np.ndarray, tables: int, probes: int, seed: int) -> np.ndarray:
    """Bucket numbers ``[row, table * probes]``, nearest first within each table."""
    n, size = x.shape
    d = 1 << max(1, size - 1).bit_length()
    padded = np.zeros((n, d))
    padded[:, :size] = x / np.linalg.norm(x, axis=1, keepdims=True)
    rng = np.random.default_rng([seed, d])
    out = []
    for _ in range(tables):
        corner, loss = [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], d))
            both = np.concatenate([turned, -turned], axis=1)
            near = np.argsort(-both, axis=1, kind="stable")[:, :NEAREST]
            value = np.take_along_axis(both, near, axis=1)
            corner.append(near)
            loss.append((value[:, :1] - value) ** 2)
        code = (corner[0][:, :, None] * (2 * d) + corner[1][:, None, :]).reshape(n, -1)
        cost = (loss[0][:, :, None] + loss[1][:, None, :]).reshape(n, -1)
        out.append(np.take_along_axis(code, np.argsort(cost, axis=1, kind="stable")[:, :probes], axis=1))
    return np.concatenate(out, axis=1).astype(np.int32)


def _hashed(reps: DataFrame, tables: int, probes: int, seed: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            column = batch.column("vector")
            sizes = np.diff(column.offsets.to_numpy())
            codes = np.zeros((batch.num_rows, tables * probes), np.int32)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                codes[rows] = buckets(vectors(column.take(pa.array(rows))).astype(float), tables, probes, seed)
            lists = pa.ListArray.from_arrays(
                np.arange(0, codes.size + 1, tables * probes, dtype=np.int32), codes.ravel())
            yield pa.record_batch([*batch.columns, lists], [*batch.schema.names, "codes"])

    return reps.mapInArrow(run, StructType([*reps.schema, StructField("codes", ArrayType(IntegerType()))]))


def _verify(cosine: float, tables: int, probes: int):
    def parts(rows):
        x = vectors(rows.column("vector")).astype(float)
        codes = vectors(rows.column("codes")).reshape(-1, tables, probes)
        return (rows.column("id").to_numpy(), rows.column("copies").to_numpy(),
                x / np.linalg.norm(x, axis=1, keepdims=True), codes, rows.column("table").to_numpy(),
                rows.column("label").to_numpy(zero_copy_only=False))

    def first_meeting(a, b):
        """The first table where one of the two is at home in a bucket of the other, and that bucket."""
        a_home, b_home = a[:, :, 0], b[:, :, 0]
        a_in_b, b_in_a = (a_home[:, :, None] == b).any(2), (b_home[:, :, None] == a).any(2)
        table = np.argmax(a_in_b | b_in_a, axis=1)
        row = np.arange(len(a))
        none = np.iinfo(np.int32).max
        bucket = np.minimum(np.where(a_in_b[row, table], a_home[row, table], none),
                            np.where(b_in_a[row, table], b_home[row, table], none))
        return table, bucket

    def linked(a, b, same):
        ids, copies, x, codes, table, label = a
        ids2, copies2, y, codes2, table2, label2 = b
        if x.shape[1] != y.shape[1]:
            return
        step = max(1, PAIRS_AT_ONCE // len(y))
        found = []
        for k in range(0, len(x), step):
            i, j = np.nonzero(x[k:k + step] @ y.T >= cosine)
            i = i + k
            if same:
                i, j = i[i < j], j[i < j]
            for m in range(0, len(i), PAIRS_AT_ONCE // 64):
                p, q = i[m:m + PAIRS_AT_ONCE // 64], j[m:m + PAIRS_AT_ONCE // 64]
                at, bucket = first_meeting(codes[p], codes2[q])
                ok = ((at == table[p]) & (at == table2[q]) & (bucket == codes[p, table[p], 0])
                      & (label[p] == label2[q]))
                found.append((p[ok], q[ok]))
        if not found:
            return
        i, j = (np.concatenate(f) for f in zip(*found))
        if not len(i):
            return
        nodes = ids if same else np.concatenate([ids, ids2])
        weight = copies if same else np.concatenate([copies, copies2])
        j = j if same else j + len(ids)
        links = np.bincount(i, weight[j], len(nodes)) + np.bincount(j, weight[i], len(nodes))
        some = np.flatnonzero(links)
        u, v = stars(len(nodes), i, j)
        yield {"u": np.concatenate([nodes[some], nodes[u]]), "v": np.concatenate([nodes[some], nodes[v]]),
               "links": np.concatenate([links[some], np.zeros(len(u))]).astype(np.int64)}

    def handler(homes, visitors, first):
        a = parts(homes)
        if first and len(homes) > 1:
            yield from linked(a, a, True)
        for rows in visitors:
            yield from linked(a, parts(rows), False)

    return handler


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", cosine: float = 0.93, tables: int = 6,
                           probes: int = 3, seed: int = 7) -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every row.

    Two rows are linked when their labels are equal and not null and the
    cosine of their vectors is at least ``cosine``.  ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest id reachable
    over links, and ``kept`` marks the row that has that id.  Vectors that are
    null, zero, or hold null or non-finite components, and rows without a
    label or id, are linked with nothing.  Equal vectors of one label are
    compared once and counted with their number of copies.  Rows with one id are
    vectors of their own: each has its own links, and others count each of them.
    """
    every = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                        F.col(label_col).alias("label"))
    good = every.where(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
    # Links hold the number of a vector, as ids can be repeated.
    reps = saved(good.groupBy("label", "vector")
                 .agg(F.min("id").alias("lowest"), F.count(F.lit(1)).alias("copies"))
                 .withColumn("id", F.monotonically_increasing_id()), "vectors")
    at = F.posexplode("codes").alias("at", "code")
    placed = (saved(_hashed(reps, tables, probes, seed), "hashed-vectors").select("*", at)
              .withColumn("table", (F.col("at") / probes).cast("int"))
              .select(F.xxhash64("label", F.size("vector"), "table", "code").alias("cell"),
                      (F.col("at") % probes == 0).alias("home"),
                      "id", "copies", "label", "vector", "codes", "table"))
    schema = StructType([StructField(n, LongType()) for n in ("u", "v", "links")])
    found = saved(compare_cells(placed, "id", _verify(cosine, tables, probes), schema, slice_rows=16384), "links")
    counts = found.groupBy("u").agg(F.sum("links").alias("links"))
    groups = saved(connected_components(found.where("u != v")).withColumnRenamed("node", "id")
                   .join(reps.select("id", "lowest"), "id"), "groups")
    names = groups.groupBy("component").agg(F.min("lowest").alias("component_id"))
    groups = groups.join(names, "component").select("id", "component_id")
    labelled = (reps.join(counts, reps["id"] == counts["u"], "left").drop("u").join(groups, "id", "left")
                .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                        F.coalesce("component_id", "lowest").alias("component_id")))
    linked = good.join(labelled, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = (every.where(~usable(F.col("vector")) | F.col("label").isNull() | F.col("id").isNull())
             .select("id", F.lit(0).cast("long"), "id"))
    return linked.union(alone).select(F.col("id").cast(rows.schema[id_col].dataType).alias(id_col), "n_links",
                                      "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
