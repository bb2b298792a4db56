"""Secrets in text: known credential formats, and strings that look random.

Known formats are found by pattern.  Any other long unbroken string goes
through a battery of tests.  First its encoding is inferred (hexadecimal,
base 32, base 64 and so on).  A secret has to look like random symbols of that
alphabet: a chi-squared test of uniform use, a runs test and a serial
correlation test must all accept it.  Ordinary long words and names can pass
by luck, the more so the shorter they are, so each string also gets the
probability that ordinary writing of its length looks as mixed.  Those
probabilities are judged together for all strings of similar length in the
table with the Benjamini-Hochberg rule, which bounds the expected share of
false finds in each length class.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import erfc, exp, floor, log, log2, log10, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN_MIN = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# What the randomness tests read: "=" only pads the end, so the value in name=value stands on its own.
TESTED_MIN = 20
TESTED = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{TESTED_MIN},}}(?:=+(?![A-Za-z0-9+/_=-]))?")

# Alphabets in the order in which they are tried.
ENCODINGS = tuple((re.compile(rf"[{chars}]+"), size) for chars, size in (
    ("0-9a-f", 16), ("0-9A-F", 16), ("A-Z2-7", 32), ("a-z0-9", 36), ("A-Z0-9", 36),
    ("A-Za-z0-9", 62), ("A-Za-z0-9+/", 64), ("A-Za-z0-9_-", 64), ("A-Za-z0-9+/_-", 66)))
ACCEPT = 0.001  # a randomness test rejects below this probability

# Ordinary writing: sums of squared and cubed letter frequencies, and how often
# neighbouring characters differ in class (lower case, upper case, digit, mark).
LETTERS_2, LETTERS_3 = 0.066, 0.0056
CLASS_CHANGE = 0.12

BINS_PER_DECADE, MOST_DECADES = 4, 60
SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                   StructField("end", IntegerType())])


def _tail(z: float) -> float:
    return erfc(z / sqrt(2)) / 2


def looks_random(symbols: list[int], size: int) -> bool:
    """Whether symbols 0 .. size - 1 pass the uniformity, runs and serial correlation tests."""
    n = len(symbols)
    chi = size * sum(c * c for c in Counter(symbols).values()) / n - n
    df = size - 1
    uniform = _tail(((chi / df) ** (1 / 3) - 1 + 2 / (9 * df)) / sqrt(2 / (9 * df)))  # Wilson-Hilferty
    high = [2 * s >= size for s in symbols]
    up = sum(high)
    down = n - up
    if not up or not down:
        return False
    mean = 2 * up * down / n + 1
    spread = sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    centre = sum(symbols) / n
    off = [s - centre for s in symbols]
    serial = sum(a * b for a, b in zip(off, off[1:])) / sum(a * a for a in off)
    return (uniform >= ACCEPT and 2 * _tail(abs(runs - mean) / spread) >= ACCEPT
            and 2 * _tail(abs(serial + 1 / n) * sqrt(n)) >= ACCEPT)


def ordinary(token: str) -> float:
    """How likely ordinary writing of this length is to look at least as mixed."""
    n = len(token)
    same = sum(c * (c - 1) for c in Counter(token.lower()).values()) / (n * (n - 1))
    spread = sqrt(4 * (LETTERS_3 - LETTERS_2 ** 2) / n + 2 * (LETTERS_2 - LETTERS_2 ** 2) / (n * (n - 1)))
    even = _tail((LETTERS_2 - same) / spread)
    kinds = [(c.islower(), c.isupper(), c.isdigit()) for c in token]
    rate = sum(a != b for a, b in zip(kinds, kinds[1:])) / (n - 1)
    mixed = 1.0
    if rate > CLASS_CHANGE:  # Chernoff's bound on a binomial tail
        part = lambda p, q: p * log(p / q) if p else 0.0
        mixed = exp(-(n - 1) * (part(rate, CLASS_CHANGE) + part(1 - rate, 1 - CLASS_CHANGE)))
    return min(1.0, 2 * min(even, mixed))


def evidence(token: str) -> float:
    """The probability of :func:`ordinary`, or 1 for a string that does not look random."""
    token = token.rstrip("=")
    if len(token) < TESTED_MIN or token.isdigit():
        return 1.0
    for chars, size in ENCODINGS:
        if chars.fullmatch(token):
            places = _places(chars)
            return ordinary(token) if looks_random([places[c] for c in token], size) else 1.0
    return 1.0


@lru_cache
def _places(chars: re.Pattern) -> dict[str, int]:
    """The number of each character of an alphabet."""
    return {c: k for k, c in enumerate(c for c in map(chr, range(33, 127)) if chars.fullmatch(c))}


def length_class(token: str) -> int:
    return floor(2 * log2(len(token)))


def _step(p: float) -> int:
    return min(floor(-log10(max(p, 1e-300)) * BINS_PER_DECADE), MOST_DECADES * BINS_PER_DECADE)


def _tested(text: str) -> Iterator[tuple[int, int, int, int]]:
    """``start, end, length class, evidence step`` of every unbroken string that is long enough."""
    for m in TESTED.finditer(text):
        yield m.start(), m.end(), length_class(m.group()), _step(evidence(m.group()))


def thresholds(docs: DataFrame, text_col: str, rate: float) -> dict[int, int]:
    """The least evidence step per length class at which false finds stay below ``rate``.

    One pass over all texts counts strings by length class and evidence; only
    those counts, at most a few thousand whatever the input, reach the driver.
    """
    def count(batches):
        total = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total.update(t[2:] for t in _tested(text or ""))
        rows = [(*k, n) for k, n in total.items()]
        yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["size", "step", "n"])

    counted = (docs.select(text_col).mapInArrow(count, "size long, step long, n long")
               .groupBy("size", "step").agg(F.sum("n").alias("n")).collect())
    limits = {}
    for size in {r["size"] for r in counted}:
        steps = sorted(((r["step"], r["n"]) for r in counted if r["size"] == size), reverse=True)
        total, found = sum(n for _, n in steps), 0
        for step, n in steps:
            found += n
            if step and 10 ** (-step / BINS_PER_DECADE) <= rate * found / total:
                limits[size] = step
    return limits


def spans_of(text: str | None, limits: dict[int, int]) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every secret, by start and then by kind; ends are exclusive."""
    if not text:
        return []
    found = []
    low = text.encode("utf-8", "surrogatepass").lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text)
                  if len(m.group(2)) >= ASSIGN_MIN]
    for m in UNBROKEN.finditer(text):
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            found += [(kind, x.start(), x.end()) for x in pattern.finditer(text, m.start(), m.end())]
    known = sorted(s[1:] for s in found)
    k = reached = 0
    for m in TESTED.finditer(text):
        while k < len(known) and known[k][0] <= m.start():
            reached = max(reached, known[k][1])
            k += 1
        limit = limits.get(length_class(m.group()))
        if limit is not None and reached < m.end() and _step(evidence(m.group())) >= limit:
            found.append(("random", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_finds: float = 0.01) -> DataFrame:
    """``id_col, spans, listing, known_sha256`` for every row.

    ``spans`` is an array of (kind, start, end) in code points, ``listing`` the
    same as text, and ``known_sha256`` the digest of the listing of the known
    formats alone (kinds assign, access and hex), which does not depend on the
    rest of the table.  A null or empty text has no spans.  ``false_finds`` is
    the accepted share of ordinary strings among those found by the tests.
    """
    limits = thresholds(docs, text_col, false_finds)
    schema = StructType([docs.schema[id_col], StructField("spans", ArrayType(SPAN)),
                         StructField("listing", StringType()), StructField("known_sha256", StringType())])

    def run(batches):
        for batch in batches:
            spans = [spans_of(t, limits) for t in batch.column(1).to_pylist()]
            known = [listed([s for s in row if s[0] != "random"]) for row in spans]
            yield pa.record_batch([
                batch.column(0),
                pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in spans],
                         pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
                pa.array(map(listed, spans), pa.string()),
                pa.array([hashlib.sha256(k.encode()).hexdigest() for k in known], pa.string()),
            ], schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def mask(text: str | None, limits: dict[int, int], label: str) -> str | None:
    """``text`` with every secret replaced by ``label``; overlapping spans become one."""
    out, at = [], 0
    for _, start, end in spans_of(text, limits):
        if end <= at:
            continue
        if start >= at:
            out += [text[at:start], label]
        at = end
    return text if not at else "".join(out) + text[at:]


def mask_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = None,
                 label: str = "[secret]", false_finds: float = 0.01) -> DataFrame:
    """``docs`` with the secrets in ``text_col`` masked, and ``length_col`` set to the new length."""
    limits = thresholds(docs, text_col, false_finds)
    place = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            texts = pa.array([mask(t, limits, label) for t in batch.column(place).to_pylist()],
                             batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    out = docs.mapInArrow(run, docs.schema)
    return out.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType)) if length_col else out
