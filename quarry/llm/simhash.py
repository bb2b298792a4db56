"""SimHash fingerprints and near-duplicate groups within a small bit distance.

Each text gets a 64-bit fingerprint from the hashes of its word shingles.
Fingerprints are compared exactly, tile against tile, with numpy's
exclusive-or and bit counts.  A tile holds the fingerprints that agree in the
population counts of their four quarters.  Changing one bit changes one of
those counts by one, so two tiles whose counts differ by more than the radius
cannot hold a pair and are never brought together.
"""

from __future__ import annotations

from itertools import islice, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.blocks import compare_cells, stars, unused_names
from quarry.operators.components import connected_components
from quarry.session import saved

QUARTERS, QUARTER_BITS = 4, 16
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space.  A text shorter
    than one shingle is hashed as a whole.  A bit is set if more than half of
    the shingle hashes, repeats included, have it set.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(islice(words, k, None) for k in range(min(shingle, len(words))))))
    hashes = (xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams)
    total, n = np.zeros(64, np.int64), 0
    while len(some := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), "<u8")):
        total += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(some)
    return int(np.packbits(total * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """``id_col, fingerprint`` (long) for every row; a null text counts as empty."""
    def run(batches):
        for batch in batches:
            prints = [fingerprint(t, shingle) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())],
                                  [id_col, "fingerprint"])

    schema = StructType([docs.schema[id_col], StructField("fingerprint", LongType())])
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, schema)


def _near(radius: int):
    def handler(homes, visitors, first):
        ids, prints = (homes.column(c).to_numpy() for c in ("id", "fingerprint"))
        prints = prints.view(np.uint64)
        if first:
            yield from linked(ids, prints, ids, prints, True)
        for rows in visitors:
            yield from linked(ids, prints, rows.column("id").to_numpy(),
                              rows.column("fingerprint").to_numpy().view(np.uint64), False)

    def linked(ids, a, other_ids, b, same):
        step = max(1, PAIRS_AT_ONCE // len(b))
        found = []
        for k in range(0, len(a), step):
            i, j = np.nonzero(np.bitwise_count(a[k:k + step, None] ^ b) <= radius)
            found.append((i + k, j))
        i, j = (np.concatenate(x) for x in zip(*found))
        if same:
            i, j = i[i < j], j[i < j]
        if len(i):
            nodes = ids if same else np.concatenate([ids, other_ids])
            u, v = stars(len(nodes), i, j if same else j + len(ids))
            yield {"u": nodes[u], "v": nodes[v]}

    return handler


def _tiles(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint at home in its own tile and a visitor of half the tiles within the radius."""
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", QUARTER_BITS * q)
                          .bitwiseAND(F.lit((1 << QUARTER_BITS) - 1))) for q in range(QUARTERS)]
    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS)
             if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]

    def tile(step):
        moved = [c + d for c, d in zip(counts, step)]
        inside = F.lit(True)
        cell = F.lit(0).cast("long")
        for m, d in zip(moved, step):
            cell = cell * (QUARTER_BITS + 1) + m
            if d:
                inside = inside & m.between(0, QUARTER_BITS)
        return F.when(inside, F.struct(cell.alias("cell"), F.lit(not any(step)).alias("home")))

    return (prints.withColumn("tile", F.explode(F.array_compact(F.array(*map(tile, steps)))))
            .select("id", "fingerprint", "tile.*"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 2) -> DataFrame:
    """``id_col, fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Ids are integers; repeated ids count as one document, and a row
    without an id gets the group of its fingerprint.  Equal fingerprints are
    compared once, however many rows share them.  An empty table gives an
    empty result.
    """
    prints = saved(fingerprints(docs.select(F.col(id_col).cast("long").alias("id"), text_col),
                                "id", text_col, shingle), "fingerprints")
    distinct = saved(prints.where(F.col("id").isNotNull()).groupBy("fingerprint")
                     .agg(F.min("id").alias("id")), "distinct-fingerprints")
    edge = StructType([StructField("u", LongType()), StructField("v", LongType())])
    links = compare_cells(_tiles(distinct, radius), "id", _near(radius), edge)
    groups = connected_components(links)
    labels = (distinct.join(groups, distinct["id"] == groups["node"], "left")
              .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(labels, "fingerprint", "left")
            .select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
                    "fingerprint", "component_id"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id.

    Rows without an id come after all others, and rows with equal ids go by a
    hash of their text.  So a group without any id keeps a row too, and of
    copies under one id a single one stays.
    """
    # Ids can be missing or repeated; the stored row numbers are neither.
    row, = unused_names(docs, "row")
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    groups = near_duplicates(rows.select(row, text_col), row, text_col, shingle, radius)
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                     F.xxhash64(text_col).alias("text"), F.col(row).alias("row"))
    placed = saved(rows.select(F.col(row).alias("row"), order.alias("order"))
                   .join(groups.select(F.col(row).alias("row"), "component_id"), "row"), "placed-rows")
    first = placed.groupBy("component_id").agg(F.min("order").alias("first")).select("first.row")
    # The other rows are few as a rule; their numbers then travel to the texts, not the texts to them.
    others = saved(placed.join(first, "row", "left_anti").select(F.col("row").alias(row)), "other-rows")
    return rows.join(others, row, "left_anti").select(*docs.columns)
