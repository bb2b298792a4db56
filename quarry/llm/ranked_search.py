"""The documents that match each of many search texts best, ranked by rare words.

One pass over the documents counts the words that any search text holds.  The
ranking then takes a few thousand documents at a time.  Every word has a bitmap
of the documents that hold it.  For one search text, combining the bitmaps of
its words gives each document a mask of the words it matches, and documents
with equal masks form a group.  No document of a group can score more than
the highest contributions of its words, so groups are scored from the highest
such sum down, until none that is left can reach the best documents found so
far.  The same limit first rules out documents that hold only weak words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from quarry.llm.licenses import words_of
from quarry.session import saved

ITEMS_AT_ONCE, TERMS_AT_ONCE = 4096, 1 << 16
DOCS_SCORED_AT_ONCE = 64
SPREAD = 64  # an item's finds are first reduced in so many groups
COUNTED = StructType([StructField("id", LongType()), StructField("n", LongType()),
                      StructField("terms", ArrayType(IntegerType())), StructField("times", ArrayType(LongType()))])

Items = dict[object, set[bytes]]


def item_blocks(rows: Iterable[tuple]) -> Iterator[Items]:
    """Search items with their words, in blocks of bounded size.  Rows with one id are one item."""
    block: Items = {}
    size = 0
    for item, text in rows:
        words = set(words_of(text or b""))
        if item not in block and block and (len(block) >= ITEMS_AT_ONCE or size + len(words) > TERMS_AT_ONCE):
            yield block
            block, size = {}, 0
        block.setdefault(item, set()).update(words)
        size += len(words)
    if block:
        yield block


def _counts(numbers: dict[bytes, int]):
    """Per document its length in words, and which of the wanted words it holds how often."""
    kinds = to_arrow_schema(COUNTED)

    def run(batches):
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text or b"")
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found))
                times.append(list(found.values()))
            yield pa.record_batch([batch.column(0), *(pa.array(c, f.type) for c, f in zip(
                (lengths, terms, times), list(kinds)[1:]))], schema=kinds)

    return run


class Postings:
    """The wanted words of some documents: bitmaps by word, and what each word adds to a document's score."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, gains: np.ndarray, n_terms: int):
        self.ids, self.starts, self.terms, self.gains = ids, starts, terms, gains
        doc = np.repeat(np.arange(len(ids)), np.diff(starts))
        self.bitmaps = np.zeros((n_terms, (len(ids) + 7) // 8), np.uint8)
        np.bitwise_or.at(self.bitmaps, (terms, doc >> 3), (1 << (doc & 7)).astype(np.uint8))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, terms, gains)

    def masks(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Which of ``terms`` each of ``docs`` holds: [term, document] of 0 and 1."""
        return self.bitmaps[np.ix_(terms, docs >> 3)] >> (docs & 7).astype(np.uint8) & 1

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The exact scores of ``docs`` for the terms marked in ``wanted``."""
        length = self.starts[docs + 1] - self.starts[docs]
        ends = np.cumsum(length)
        at = np.repeat(self.starts[docs] - ends + length, length) + np.arange(ends[-1])
        sums = np.concatenate([[0], np.cumsum(np.where(wanted[self.terms[at]], self.gains[at], 0))])
        return sums[ends] - sums[ends - length]


class Best:
    """The highest-scoring documents of one item so far, an id once, ties to the smaller id."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a document has to score to be of interest."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        some = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[some]]), np.concatenate([self.ids, ids[some]])
        order = np.lexsort((ids, -scores))
        first = np.sort(np.unique(ids[order], return_index=True)[1])[:self.k]
        self.scores, self.ids = scores[order][first], ids[order][first]


def rank_groups(postings: Postings, terms: np.ndarray, best: Best) -> int:
    """Bring ``best`` up to date with the documents of ``postings``; returns how many were scored."""
    highest = postings.highest[terms]
    terms, highest = terms[highest > 0], highest[highest > 0]
    order = np.argsort(-highest, kind="stable")
    terms, highest = terms[order], highest[order]
    # A document that holds only the last of these words cannot reach the best ones.
    needed = int((np.cumsum(highest[::-1])[::-1] >= best.least).sum())
    if not needed:
        return 0
    some = np.bitwise_or.reduce(postings.bitmaps[terms[:needed]], axis=0)
    docs = np.flatnonzero(np.unpackbits(some, bitorder="little"))
    held = postings.masks(terms, docs)
    packed = np.ascontiguousarray(np.packbits(held, axis=0).T)
    _, first, group = np.unique(packed.view(f"S{packed.shape[1]}").ravel(), return_index=True, return_inverse=True)
    limit = highest @ held[:, first].astype(np.int64)
    place = np.argsort(-limit[group], kind="stable")
    docs, limit = docs[place], limit[group][place]
    wanted = np.zeros(len(postings.highest), bool)
    wanted[terms] = True
    done = 0
    while done < len(docs) and limit[done] >= best.least:
        # The next groups, each as a whole.
        end = int(np.searchsorted(-limit, -limit[min(done + DOCS_SCORED_AT_ONCE, len(docs)) - 1], side="right"))
        best.add(postings.scores(docs[done:end], wanted), postings.ids[docs[done:end]])
        done = end
    return done


def _ranked(items: list[tuple[object, np.ndarray]], weights: np.ndarray, n_docs: int, n_words: int, k: int,
            schema: StructType):
    kinds = to_arrow_schema(schema)

    def run(batches):
        found = [Best(k) for _ in items]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, n = (batch.column(c).to_numpy() for c in ("id", "n"))
            starts = batch.column("terms").offsets.to_numpy().astype(np.int64)
            terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            # Python's integers: lengths times the number of documents can outgrow 64 bits.
            spread = (10 + 90 * n.astype(object) * n_docs // n_words).astype(np.int64)
            spread = np.repeat(spread, np.diff(starts))
            gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * spread))
            postings = Postings(ids, starts - starts[0], terms, gains, len(weights))
            for (_, wanted), best in zip(items, found):
                rank_groups(postings, wanted, best)
        columns = ([item for (item, _), b in zip(items, found) for _ in b.ids],
                   np.concatenate([b.ids for b in found]), np.concatenate([b.scores for b in found]))
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds)

    return run


def _rank_block(items: Items, docs: DataFrame, k: int, schema: StructType) -> DataFrame:
    numbers = {w: i for i, w in enumerate(sorted(set().union(*items.values())))}
    counted = saved(docs.mapInArrow(_counts(numbers), COUNTED).where("n > 0"), "word-counts")
    n_docs, n_words = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = np.zeros(len(numbers), np.int64)
    for r in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        holding[r["t"]] = r["count"]
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    wanted = [(item, np.array(sorted(numbers[w] for w in words), np.int64)) for item, words in items.items() if words]
    return (counted.where((F.size("terms") > 0) & F.col("id").isNotNull())
            .mapInArrow(_ranked(wanted, weights, n_docs, n_words or 1, k, schema), schema))


def best_documents(items: DataFrame, docs: DataFrame, k: int = 10, item_col: str = "item_id",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``item_col, rank, id_col, score``: the ``k`` best documents of every item, from rank 1.

    Both tables hold their text in ``text_col``.  Words are stretches of ASCII
    letters and digits and non-ASCII characters; only A-Z are lower-cased.  A
    document's score adds up over the item's distinct words: the rarer the word
    among documents, the more often it stands here and the shorter the
    document, the more it adds.  Scores are integers, ties go to the smaller
    id, and a score of 0 is no match.

    Items are taken in blocks of bounded size, each in its own passes over the
    documents.  Rows that share an item's id are one item with the words of
    all; an item without words finds nothing.  Every row of ``docs`` with a
    word counts as a document, but an id takes one rank, with its best row,
    and rows without an id are not ranked.
    """
    schema = StructType([StructField("item", items.schema[item_col].dataType), StructField("id", LongType()),
                         StructField("score", LongType())])
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary"))
    by_id = items.select(item_col, F.col(text_col).cast("binary")).orderBy(item_col)
    found = [_rank_block(block, texts, k, schema) for block in item_blocks(by_id.toLocalIterator())]
    some = reduce(DataFrame.union, found) if found else items.sparkSession.createDataFrame([], schema)
    order = F.desc("score"), "id"
    spread = F.pmod("id", F.lit(SPREAD)).alias("spread")
    once = (some.select("*", spread).repartition("item", "spread")
            .groupBy("item", "spread", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("item", "spread").orderBy(*order)))
            .where(F.col("rank") <= k))
    return (once.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
            .where(F.col("rank") <= k)
            .select(F.col("item").alias(item_col), "rank", F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
                    "score"))
