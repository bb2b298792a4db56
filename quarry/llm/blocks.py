"""Comparing rows cell by cell in bounded blocks.

Pairwise operators first give each row one or more *cells* in which its
partners can be found.  A row is at home in some cells and a visitor in
others; home rows meet each other and every visitor.  A cell may hold any
share of all rows, so :func:`compare_cells` cuts its home rows into blocks and
its visitors into slices, and each (block, slice) is a piece of work of its
own.  A task holds one block of home rows in memory and streams the visitors
past it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.session import saved

Handler = Callable[[pa.RecordBatch, Iterator[pa.RecordBatch], bool], Iterator[dict]]

OUTPUT_ROWS = 50_000


def compare_cells(rows: DataFrame, key: str, handler: Handler, schema: StructType,
                  block: int = 4096, slice_rows: int = 32768, among_homes: bool = True) -> DataFrame:
    """Run ``handler(homes, visitors, first)`` over every block of every cell.

    ``rows`` has ``cell`` (long), ``home`` (boolean), ``key`` (spreads a large
    cell over blocks) and whatever the handler reads.  The handler gets one
    block of home rows, the visitors batch by batch, and whether this call is
    the one that must compare the home rows among themselves.  It yields
    columns of results as a dict.  With ``among_homes``, home rows of one block
    are visitors of the later blocks of their cell, so that each pair of them
    meets exactly once.
    """
    names = rows.columns
    large = saved(rows.groupBy("cell")
                  .agg(F.count_if("home").alias("homes"), F.count(F.lit(1)).alias("n"))
                  .where((F.col("homes") > block) | (F.col("n") > slice_rows))
                  .select("cell", F.ceil(F.col("homes") / block).cast("int").alias("blocks"),
                          F.ceil(F.col("n") / slice_rows).cast("int").alias("slices")), "cells")
    blocks = F.greatest(F.coalesce("blocks", F.lit(1)), F.lit(1))
    slices = F.coalesce("slices", F.lit(1))
    own_block = F.pmod(F.xxhash64(key, F.lit(1)), blocks).cast("int")
    own_slice = F.pmod(F.xxhash64(key, F.lit(2)), slices).cast("int")

    def place(b, s, home: bool):
        return F.struct(b.alias("block"), s.alias("slice"), F.lit(home).alias("at_home"))

    stays = F.transform(F.sequence(F.lit(0), slices - 1), lambda s: place(own_block, s, True))
    every_block = F.sequence(F.lit(0), blocks - 1)
    visits = F.transform(every_block, lambda b: place(b, own_slice, False))
    if among_homes:
        later = F.filter(every_block, lambda b: b > own_block)
        stays = F.concat(stays, F.transform(later, lambda b: place(b, own_slice, False)))
    placed = (rows.join(large, "cell", "left")
              .withColumn("place", F.explode(F.when(F.col("home"), stays).otherwise(visits)))
              .select(*[F.col(n) for n in names if n != "home"], "place.*"))
    cell = ["cell", "block", "slice"]
    return (placed.repartition(*cell).sortWithinPartitions(*cell, F.desc("at_home"))
            .mapInArrow(_runner(handler, to_arrow_schema(schema)), schema))


def batches_of(results: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Join many small column dicts into record batches of a useful size."""
    held: list[pa.RecordBatch] = []
    size = 0
    for columns in results:
        batch = pa.record_batch([pa.array(columns[f.name], f.type) for f in schema], schema=schema)
        held.append(batch)
        size += batch.num_rows
        if size >= OUTPUT_ROWS:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(cell, block, slice), at_home, rows`` for every stretch of equal values.

    A row that is alone in its cell meets nobody and is left out.
    """
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                         for c in ("cell", "block", "slice")], axis=1)
        home = batch.column("at_home").to_numpy(zero_copy_only=False)
        new_cell = np.any(keys[1:] != keys[:-1], axis=1)
        cells = np.concatenate([[0], np.flatnonzero(new_cell) + 1, [n]])
        alone = np.diff(cells) == 1
        alone[[0, -1]] = False  # these may go on in the neighbouring batch
        for k in np.flatnonzero(~alone):
            a, z = int(cells[k]), int(cells[k + 1])
            middle = a + int(home[a:z].sum())
            where = tuple(keys[a])
            if middle > a:
                yield where, True, batch.slice(a, middle - a)
            if middle < z:
                yield where, False, batch.slice(middle, z - middle)


def _runner(handler: Handler, schema: pa.Schema):
    def results(batches):
        for (_, _, part), pieces in groupby(_pieces(batches), key=lambda p: p[0]):
            homes, others = [], iter(())
            for _, at_home, rows in pieces:
                if not at_home:
                    others = chain([rows], (r for _, _, r in pieces))
                    break
                homes.append(rows)
            if homes:
                yield from handler(pa.concat_batches(homes), others, part == 0)

    def run(batches):
        yield from batches_of(results(batches), schema)

    return run


def unused_names(df: DataFrame, *stems: str) -> list[str]:
    """Column names made from ``stems`` that ``df`` does not have, whatever the case."""
    taken = {c.lower() for c in df.columns}
    return [next(name for k in count() if (name := f"_{stem}{k or ''}").lower() not in taken) for stem in stems]


def vectors(column: pa.Array) -> np.ndarray:
    """A list column whose rows all have one length, as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def stars(n: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links ``i - j`` among ``n`` nodes by links to each group's smallest node.

    The groups stay the same, but a group of m nodes has m - 1 links instead
    of up to m * (m - 1) / 2.
    """
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        for end in (i, j):
            np.minimum.at(new, label[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            node = np.flatnonzero(label != np.arange(n))
            return node, label[node]
        label = new
