"""Running aggregates along a very long ordered sequence, without one task per sequence.

A window partitioned by file alone would put a whole file (billions of
lines) into one task.  These operators cut each sequence into fixed-size
chunks of the order key, aggregate each chunk, run the window over the
small per-chunk table, and finish inside each chunk.  Every window therefore
holds at most one chunk of rows or one row per chunk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

CHUNK = 1 << 16


def prefix_max(df: DataFrame, by: Sequence[str], order: str, values: Mapping[str, Column],
               chunk: int = CHUNK) -> DataFrame:
    """Add, per value, the maximum over all *earlier* rows of the same ``by`` group.

    ``order`` is a non-negative integer column that is unique within a group
    (such as a line number).  Values may be structs; NULLs are ignored and a
    row with no earlier non-NULL value gets NULL.
    """
    names = list(values)
    d = df.select("*", *[values[n].alias(f"__v_{n}") for n in names],
                  F.floor(F.col(order) / F.lit(chunk)).alias("__chunk"))
    keys = [*by, "__chunk"]
    per_chunk = d.groupBy(*keys).agg(*[F.max(f"__v_{n}").alias(f"__c_{n}") for n in names])
    w_chunks = Window.partitionBy(*by).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    before_chunk = per_chunk.select(*keys, *[F.max(f"__c_{n}").over(w_chunks).alias(f"__p_{n}")
                                             for n in names])
    w_rows = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.select("*", *[F.max(f"__v_{n}").over(w_rows).alias(f"__l_{n}") for n in names])
    out = d.join(before_chunk, keys, "left")
    return out.select(*df.columns, *[F.greatest(f"__l_{n}", f"__p_{n}").alias(n) for n in names])


def row_numbers(df: DataFrame, by: Sequence[str], order: Sequence[str], chunk_of: Column,
                name: str = "row_no") -> DataFrame:
    """1-based position of each row within its ``by`` group in ``order``.

    ``chunk_of`` maps a row to a chunk id that is monotone in ``order`` (for
    example ``line_no div 65536``).  Chunk sizes are counted, turned into
    offsets over the small per-chunk table, and added to a row number taken
    inside each chunk.
    """
    d = df.withColumn("__chunk", chunk_of)
    keys = [*by, "__chunk"]
    sizes = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    w_chunks = Window.partitionBy(*by).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("__n").over(w_chunks), F.lit(0)).alias("__off"))
    w_rows = Window.partitionBy(*keys).orderBy(*order)
    d = d.withColumn("__rn", F.row_number().over(w_rows))
    out = d.join(offsets, keys, "left")
    return out.select(*df.columns, (F.col("__off") + F.col("__rn")).cast("long").alias(name))
