"""Text quality from compression with a good and a bad dictionary.

One zstandard dictionary is built from labelled good texts and one from bad
ones.  A text that resembles good writing compresses better with the first.
The normalised difference of the two sizes, next to how far the text
compresses at all and how long it is, is turned into a probability by a small
logistic calibration fitted on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.session import saved

DICTIONARY_BYTES = 64 << 10
LEVEL = 3
PIECE_BYTES = 8192


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    kind = (zstandard.DICT_TYPE_FULLDICT if dictionary[:4] == b"\x37\xa4\x30\xec"  # a trained dictionary's mark
            else zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False,
                                    dict_data=zstandard.ZstdCompressionDict(dictionary, dict_type=kind))


def build_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary from sample texts; too few samples to train on are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES] or b" " * 8


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def features(self, text: bytes) -> np.ndarray:
        """Compressed sizes of the whole text, taken in equal pieces.

        A long text also compresses well by repeating itself.  Pieces no longer
        than the texts of the calibration keep the sizes comparable.
        """
        step = max(1, ceil(len(text) / max(1, ceil(len(text) / PIECE_BYTES))))
        pieces = [text[k:k + step] for k in range(0, max(1, len(text)), step)]
        good, bad = (sum(len(_compressor(d).compress(p)) for p in pieces) for d in (self.good, self.bad))
        x = np.array([(bad - good) / max(good, bad), np.log(good / (len(text) + 1)), np.log(step + 1) / 10])
        return np.concatenate([[1.0], x, np.outer(x, x)[np.triu_indices(3)]])

    def score(self, text: bytes) -> float:
        """Probability that ``text`` is good, from its whole length."""
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ np.array(self.weights), -40, 40))))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression by Newton's method.

    Each step is halved until it lowers the loss.  Full steps can overshoot
    without end where the labels are nearly separable.
    """
    def loss(w):
        return np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ w)).sum() + ridge / 2 * w @ w

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, x.T @ (y - p) - ridge * w)
        while np.abs(step).max() >= 1e-8 and not loss(w + step) <= loss(w):
            step /= 2
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality", per_class: int = 3000,
          most: int = 64 << 20) -> CompressionModel:
    """Fit on a bounded sample of labelled rows.

    At most ``per_class`` labels of either kind (1 good, 0 bad) are taken, in
    the order of a hash of their id, and of these as many whole texts as ``most``
    characters hold, so the driver's share does not grow with the table.  A text
    that alone takes more than a 64th of that is not learnt from.  Half of them build the dictionaries, the other
    half the calibration.  ``usable`` limits the label rows to learn from.
    Without texts of both labels every score is the share of good labels, or
    one half.
    """
    known = labels.where(usable) if usable is not None else labels
    known = known.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    turn = F.xxhash64("_id")
    picked = [known.where(F.col("_label") == v).orderBy(turn, "_id").limit(per_class) for v in (0, 1)]
    texts = saved(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
                  .where(F.length("_text") <= most // 64)
                  .join(F.broadcast(picked[0].union(picked[1])), "_id").distinct(), "labelled-texts")
    before = F.sum(F.length("_text")).over(Window.orderBy(turn, "_id", "_label", "_text"))
    rows = (texts.withColumn("_sum", before).where(F.col("_sum") <= most)
            .select("_id", "_label", F.col("_text").cast("binary"), F.pmod(turn, F.lit(2)) == 0).collect())
    rows = sorted(map(tuple, rows))
    texts = lambda label, half: [bytes(r[2]) for r in rows if r[1] == label and r[3] == half]
    good, bad = (build_dictionary(texts(v, True)) for v in (1, 0))
    share = np.mean([r[1] for r in rows]) if rows else 0.5
    blank = CompressionModel(good, bad, (float(np.log((share + 0.01) / (1.01 - share))), *[0.0] * 9))
    rest = [(t, v) for v in (0, 1) for t in texts(v, False)]
    if len({v for _, v in rest}) < 2 or not texts(0, True) or not texts(1, True):
        return blank
    x = np.array([blank.features(t) for t, _ in rest])
    return CompressionModel(good, bad, tuple(_logistic(x, np.array([float(v) for _, v in rest])).tolist()))


def score_texts(docs: DataFrame, model: CompressionModel, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``id_col, score`` (0 to 1, higher is better) for every row; a null text counts as empty."""
    def run(batches):
        for batch in batches:
            scores = [model.score(t or b"") for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    schema = StructType([docs.schema[id_col], StructField("score", DoubleType())])
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, schema)


def keep_good(docs: DataFrame, model: CompressionModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``."""
    place = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([model.score(t or b"") >= least for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
