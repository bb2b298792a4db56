"""Short codes for vectors: product quantisation with bounded rescans.

Vectors become integers and are cut into equal parts.  Every part position has
a small codebook, trained by a fixed number of rounds in which each part goes
to its nearest entry and each entry moves to the middle of its parts.  All
arithmetic is in integers, so results do not depend on how rows are spread.

Most parts keep their entry from one round to the next.  To see that without
looking at every entry again, each part keeps two distances, to its own entry
and to the nearest other one, and the round in which each was measured.  All
earlier codebooks are kept too.  By the triangle inequality a distance has since
changed by no more than the way from where its entry stood in that round to
where it stands now.  This is tighter than adding up the way of every round,
as entries often move back and forth.  Only where these bounds overlap is a
part measured anew.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from quarry.llm.blocks import vectors
from quarry.session import new_dir, remove, saved

LARGEST = 1 << 28  # integers beyond this would overflow squared distances
FARTHEST = 1 << 62
# What is known of a part: its entry, two squared distances and the rounds in which they were measured.
ENTRY, OWN, OWN_AT, OTHER, OTHER_AT = range(5)
KNOWN = 5


class VectorCodes(NamedTuple):
    """``codes``: id, label, code (one byte a part), error; ``codebooks``: integers [part, entry, position]."""

    codes: DataFrame
    codebooks: np.ndarray


def storable(vector: Column, scale: int) -> Column:
    """Not null, and all components finite numbers that stay within ``LARGEST`` when scaled."""
    small = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) <= LARGEST)
    return F.coalesce(F.forall(vector, small), F.lit(False))


def squared_distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((x - y) ** 2).sum(axis=-1)


def reassign(x: np.ndarray, known: np.ndarray, history: np.ndarray) -> int:
    """Move every part to its nearest entry of the last codebook, ties to the lower index.

    ``x`` is [row, part, position], ``known`` [row, part, KNOWN] and is brought
    up to date, ``history`` [round, part, entry, position].  Returns how many
    parts were compared with all entries.
    """
    now, scans = len(history) - 1, 0
    for p in range(x.shape[1]):
        book = history[now, p]
        moved = np.sqrt(squared_distance(history[:, p], book))
        others = np.stack([np.delete(moved, e, axis=1).max(axis=1, initial=0) for e in range(len(book))], axis=1)
        part = known[:, p]
        entry = part[:, ENTRY]
        reach = np.sqrt(part[:, OTHER])
        low = reach - others[part[:, OTHER_AT], entry] - 1e-9 * (1 + reach)  # less than any rounding error
        high = np.sqrt(part[:, OWN]) + moved[part[:, OWN_AT], entry]
        near = np.flatnonzero(high >= low)
        part[near, OWN] = squared_distance(x[near, p], book[entry[near]])
        part[near, OWN_AT] = now
        left = near[np.sqrt(part[near, OWN]) >= low[near]]
        if len(left):
            distance = squared_distance(x[left, p][:, None], book)
            best = distance.argmin(axis=1)
            row = np.arange(len(left))
            part[left, ENTRY], part[left, OWN] = best, distance[row, best]
            distance[row, best] = FARTHEST
            part[left, OTHER] = distance.min(axis=1)
            part[left, OTHER_AT] = now
            scans += len(left)
    return scans


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    n, size = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * size, pa.int32()), pa.array(rows.ravel(), kind))


def _assigned(batch: pa.RecordBatch, history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of a batch and what is known of them after going to the last codebook."""
    x = vectors(batch.column("vector")).astype(np.int64).reshape(batch.num_rows, history.shape[1], -1)
    known = (vectors(batch.column("known")).reshape(batch.num_rows, -1, KNOWN).copy() if len(history) > 1
             else np.zeros((batch.num_rows, history.shape[1], KNOWN), np.int64))
    reassign(x, known, history)
    return x, known


def _round(history: np.ndarray, schema: StructType):
    """Assign all parts; one more row per task holds the count and sum of the parts of each entry."""
    _, parts, entries, width = history.shape

    def run(batches):
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            x, known = _assigned(batch, history)
            for p in range(parts):
                np.add.at(totals[p, :, 1:], known[:, p, ENTRY], x[:, p])
                totals[p, :, 0] += np.bincount(known[:, p, ENTRY], minlength=entries)
            yield pa.record_batch([batch.column("id"), batch.column("label"), batch.column("vector"),
                                   _lists(known.reshape(len(known), -1), pa.int64()),
                                   pa.nulls(len(known), pa.list_(pa.int64()))], schema.names)
        yield pa.record_batch([*(pa.nulls(1, t) for t in types),
                               _lists(totals.reshape(1, -1), pa.int64())], schema.names)

    types = [f.type for f in to_arrow_schema(schema)][:-1]
    return run


def _last(history: np.ndarray, names: list[str]):
    def run(batches):
        for batch in batches:
            x, known = _assigned(batch, history)
            entry = known[:, :, ENTRY]
            error = squared_distance(x, history[-1][np.arange(x.shape[1]), entry]).sum(axis=1)
            code = pa.array([bytes(e) for e in entry.astype(np.uint8)], pa.binary())
            yield pa.record_batch([batch.column("id"), batch.column("label"), code, pa.array(error)], names)

    return run


def _moved(book: np.ndarray, totals: list[int]) -> np.ndarray:
    """Each entry in the middle of its parts, rounded down; unused entries stay."""
    parts, entries, width = book.shape
    new = book.copy()
    sums = np.array(totals, dtype=object).reshape(parts, entries, width + 1)
    for p, e in np.argwhere(sums[:, :, 0] > 0):
        new[p, e] = [s // sums[p, e, 0] for s in sums[p, e, 1:]]
    return new


def encode_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", parts: int = 8, entries: int = 16, rounds: int = 6,
                   scale: int = 4096) -> VectorCodes:
    """Train codebooks on all rows and encode every row with them.

    Component x counts as floor(scale * x).  The first codebooks are the parts
    of the ``entries`` smallest ids, fewer if there are fewer; of rows that
    share such an id the smallest vector is taken, and rows without an id come
    last.  Left out are vectors that are null, hold null or non-finite
    components or ones beyond ``LARGEST`` once scaled, and vectors whose length is not the
    most common one that can be cut into ``parts``.  Repeated rows are rows of
    their own.  An empty table gives no codes and empty codebooks.

    Between rounds the rows and their bounds are a stored table, which replaces
    that of the round before; only sums per entry reach the driver.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte a part")
    spark = rows.sparkSession
    good = rows.where(storable(F.col(vector_col), scale)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).try_cast("int")).alias("vector"))
    size = F.size("vector")
    length = (good.where((size > 0) & (size % parts == 0)).groupBy(size.alias("size")).count()
              .orderBy(F.desc("count"), F.desc("size")).first())
    given = [StructField(n, good.schema[n].dataType) for n in ("id", "label")]
    coded = StructType([*given, StructField("code", BinaryType()), StructField("error", LongType())])
    if not length:
        return VectorCodes(spark.createDataFrame([], coded), np.zeros((parts, 0, 0), np.int64))
    table = good.where(size == length["size"])
    first = [r["id"] for r in table.select("id").distinct().orderBy(F.col("id").asc_nulls_last()).limit(entries)
             .collect()]
    seeds = (table.where(F.col("id").isin(first) | F.col("id").isNull() if None in first else F.col("id").isin(first))
             .groupBy("id").agg(F.min("vector").alias("vector")).orderBy(F.col("id").asc_nulls_last()).collect())
    book = np.array([r["vector"] for r in seeds], np.int64).reshape(len(seeds), parts, -1).transpose(1, 0, 2)
    history = book[None]
    longs = ArrayType(LongType())
    schema = StructType([*given, StructField("vector", ArrayType(IntegerType())), StructField("known", longs),
                         StructField("totals", longs)])
    before = None
    for _ in range(rounds):
        path = new_dir(spark, "vector-round")
        table.mapInArrow(_round(history, schema), schema).write.parquet(path)
        if before:
            remove(spark, before)
        before, stored = path, spark.read.schema(schema).parquet(path)
        totals = (stored.where(F.col("totals").isNotNull()).select(F.posexplode("totals").alias("at", "sum"))
                  .groupBy("at").agg(F.sum("sum").alias("sum")).orderBy("at").collect())
        history = np.concatenate([history, _moved(history[-1], [r["sum"] for r in totals])[None]])
        table = stored.where(F.col("totals").isNull()).drop("totals")
    codes = saved(table.mapInArrow(_last(history, coded.names), coded), "vector-codes")
    if before:
        remove(spark, before)
    return VectorCodes(codes, history[-1])
