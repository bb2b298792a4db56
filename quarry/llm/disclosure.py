"""Personal data in text, and the words around it that would give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Masking them is not enough where other words point to the same person, such as
a name that only ever stands beside one phone number.  How much a word reveals
about an identifier is estimated from the whole corpus: the pointwise mutual
information of the two, as a share of all that there is to know about the
identifier.  A word above a threshold is sanitised wherever it occurs.  It is
generalised to its initial (or the first digits of a number) unless that still
reveals too much; then it is removed.

Copies of one passage are weak evidence, since any of its words stands beside
its identifiers.  So a word counts only if the places where the two meet have
different surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from quarry.llm.blocks import unused_names
from quarry.session import saved

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")

WORD = re.compile(r"[^\W_]{3,}")
BESIDE, AROUND = 6, 3  # words on either side that may reveal an identifier, and words beyond that tell places apart
REACH = 240  # characters in which those words are looked for
HASH_BITS = 22

SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                   StructField("end", IntegerType()), StructField("shown", StringType())])
# An identifier, its surroundings, a word beside it in some form, and whether that form is new in the document.
MEETING = [StructField(n, LongType()) for n in ("entity", "place", "form", "first")]
OCCURRENCE = [StructField("word", LongType()), StructField("coarse", LongType()), StructField("start", IntegerType()),
              StructField("end", IntegerType()), StructField("shown", StringType())]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each address has one @, so the name before it is looked for from there backwards."""
    low = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > low and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            low = m.end()


def identifiers(text: str) -> list[tuple[str, int, int, str]]:
    """``kind, start, end, value`` of every identifier, by kind and then by start; ends are exclusive."""
    found = [("email", a, z, text[a:z].lower()) for a, z in (emails(text) if "@" in text else ())]
    found += [("ip", *m.span(), m.group()) for m in IP.finditer(text)
              if all(len(n) < 4 and int(n or 0) < 256 for n in (part.lstrip("0") for part in m.group().split(".")))]
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NOT_DIGITS.sub("", m.group())
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span(), digits))
    for m in PHONE.finditer(text):
        digits = NOT_DIGITS.sub("", m.group())
        if 8 <= len(digits) <= 15:
            found.append(("phone", *m.span(), digits))
    return found


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def coarser(word: str) -> str:
    """The first half of a number's digits, or the initial of any other word."""
    return word[:len(word) // 2] + "*" * (len(word) - len(word) // 2) if word.isdigit() else word[0] + "."


def _forms(word: str) -> tuple[int, int]:
    return _hash(word.lower()), _hash(coarser(word).lower())


def meetings(text: str, found: list[tuple[str, int, int, str]]) -> Iterator[tuple[int, int, int | None, int]]:
    """Rows of ``MEETING``: per identifier one without a form, and one for each form of each word beside it."""
    pieces, at = [], 0
    for _, start, end, _ in sorted(found, key=lambda f: f[1:3]):
        if end > at:
            pieces += [text[at:start], " " * (end - max(at, start))]
            at = end
    plain = "".join(pieces) + text[at:]
    met, forms = set(), set()
    for kind, start, end, value in found:
        before = WORD.findall(plain, max(0, start - REACH), start)[-BESIDE - AROUND:]
        after = WORD.findall(plain, end, end + REACH)[:BESIDE + AROUND]
        entity = _hash(f"{kind} {value}")
        place = _hash(" ".join([*before[:-BESIDE], "|", *after[BESIDE:]]))
        beside = {form for word in (*before[-BESIDE:], *after[:BESIDE]) for form in _forms(word)}
        for form in (None, *beside):
            if (entity, form) not in met:
                met.add((entity, form))
                yield entity, place, form, int(form not in forms)
                forms.add(form)


def _scan(schema: StructType):
    """One row per document with its identifiers, and further rows for the words beside them."""
    kinds = to_arrow_schema(schema)
    names = schema.names

    def run(batches):
        for batch in batches:
            spans, met = [], []
            for text in batch.column(2).to_pylist():
                found = identifiers(text or "")
                spans.append([dict(zip(SPAN.names, (k, a, z, f"[{k}]"))) for k, a, z, _ in found])
                if found:
                    met += meetings(text, found)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(spans, kinds.field("spans").type),
                                   *(pa.nulls(len(spans), pa.int64()) for _ in MEETING)], names)
            if met:
                yield pa.record_batch([*(pa.nulls(len(met), kinds.field(i).type) for i in range(3)),
                                       *(pa.array(c, pa.int64()) for c in zip(*met))], names)

    return run


def _share_known(together: Column, identifier: Column, word: Column, every: int) -> Column:
    """Mutual information of an identifier and a word over the information in the identifier itself."""
    total = F.lit(float(every))
    return F.try_divide(F.log(together * total / (identifier * word)), F.log(total / identifier))


def suspects(met: DataFrame, every: int, threshold: float, places: int) -> DataFrame:
    """``entity, form, together, identifier``: pairs that may reveal too much, going by the words near identifiers.

    The last two count the documents with both and with the identifier.  A word
    is in no fewer documents of the corpus than it is near identifiers, so no
    pair is left out that the whole corpus would confirm.  Different places are
    counted by their weight: many copies of one count as little more than one.
    """
    words = met.where(F.col("form").isNotNull())
    pairs = (words.groupBy("entity", "form", "place").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("entity", "form").agg(F.sum("n").alias("together"),
                                            (F.sum("n") ** 2 / F.sum(F.col("n") ** 2)).alias("places"))
             .where(F.col("places") >= places))
    identifiers = met.where(F.col("form").isNull()).groupBy("entity").agg(F.count(F.lit(1)).alias("identifier"))
    near = words.groupBy("form").agg(F.sum("first").alias("documents"))
    return (pairs.join(identifiers, "entity").join(near, "form")
            .where(_share_known(F.col("together"), F.col("identifier"), F.col("documents"), every) >= threshold)
            .select("entity", "form", "together", "identifier"))


def _occurrences(bits: np.ndarray):
    """Where the words of a hashed set stand, by document; a few other words may pass as well."""
    schema = to_arrow_schema(StructType([StructField("key", StringType()), *OCCURRENCE]))

    def listed(form: int) -> bool:
        at = form & (1 << HASH_BITS) - 1
        return bool(bits[at >> 6] >> np.uint64(at & 63) & np.uint64(1))

    def run(batches):
        for batch in batches:
            rows, known = [], {}
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = set(WORD.findall(text))
                for word in words.difference(known):
                    forms = _forms(word)
                    known[word] = forms if any(map(listed, forms)) else None
                if any(known[w] for w in words):
                    rows += [(key, *known[m.group()], *m.span(), coarser(m.group()))
                             for m in WORD.finditer(text) if known[m.group()]]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema),
                                                                       schema)], schema=schema)

    return run


def revealing_words(texts: DataFrame, keys: DataFrame, met: DataFrame, threshold: float,
                    places: int) -> DataFrame | None:
    """``key, extra``: the spans of words that reveal an identifier, by text; None if there are none.

    ``texts`` has the key and text of every document, ``keys`` only the key.
    """
    every = keys.count()
    pairs = saved(suspects(met, every, threshold, places), "suspects")
    at = F.col("form").bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    bits = np.zeros(1 << HASH_BITS - 6, np.uint64)
    for r in (pairs.groupBy(F.shiftright(at, 6).alias("at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(form & 63 as int))")).alias("bits")).collect()):
        bits[r["at"]] = r["bits"] % (1 << 64)
    if not bits.any():
        return None
    rows = StructType([StructField("key", StringType()), *OCCURRENCE])
    found = saved(texts.where(F.length("text") > 0).mapInArrow(_occurrences(bits), rows).distinct(), "occurrences")
    copies = keys.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    frequency = (found.select("key", F.explode(F.array("word", "coarse")).alias("form")).distinct()
                 .join(copies, "key").groupBy("form").agg(F.sum("copies").alias("documents")))
    known = _share_known(F.col("together"), F.col("identifier"), F.col("documents"), every)
    revealing = saved(pairs.join(frequency, "form").where(known >= threshold).select("form").distinct(), "revealing")
    still = revealing.select(F.col("form").alias("coarse"), F.lit("[removed]").alias("removed"))
    return (found.join(revealing, found["word"] == revealing["form"], "left_semi").join(still, "coarse", "left")
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct(
                F.lit("term").alias("kind"), "start", "end", F.coalesce("removed", "shown").alias("shown"))))
                .alias("extra")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                       places: int = 5) -> DataFrame:
    """``id_col, key, spans`` for every row: the personal data of its text.

    ``spans`` has kind, start and end in code points, and ``shown``, what may
    stand there instead; by kind (email, ip, card, phone, then term, the
    revealing words) and then by start.  ``threshold`` is the share of an
    identifier's information that a word may not reach, and ``places`` how many
    different surroundings the two must have been met in.  A null or empty text
    has no spans.  Rows are judged by their text alone, so ids may be missing
    or repeated.  ``key`` is a digest of the text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.md5(F.coalesce(text_col, F.lit(""))).alias("key"),
                        F.col(text_col).alias("text"))
    schema = StructType([StructField("id", texts.schema["id"].dataType), StructField("key", StringType()),
                         StructField("spans", ArrayType(SPAN)), *MEETING])
    rows = saved(texts.mapInArrow(_scan(schema), schema), "identifiers")
    base = rows.where(F.col("spans").isNotNull()).select("id", "key", "spans")
    extra = revealing_words(texts.select("key", "text"), base.select("key"), rows.where(F.col("entity").isNotNull()),
                            threshold, places)
    if extra is not None:
        base = base.join(extra, "key", "left").select(
            "id", "key", F.concat("spans", F.coalesce("extra", F.array().cast(ArrayType(SPAN)))).alias("spans"))
    return base.withColumnRenamed("id", id_col)


def masked(text: str, spans: Iterable[dict]) -> str:
    """``text`` with what may be shown in place of every span; of overlapping spans the first one counts."""
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["end"] <= at:
            continue
        if s["start"] >= at:
            out += [text[at:s["start"]], s["shown"]]
        at = s["end"]
    return "".join(out) + text[at:]


def sanitise(docs: DataFrame, text_col: str = "text", threshold: float = 0.8, places: int = 5) -> DataFrame:
    """``docs`` without the personal data in ``text_col``: identifiers masked, revealing words generalised or removed.

    Texts without finds stay as they are, null included.
    """
    key, spans = unused_names(docs, "key", "spans")
    found = find_personal_data(docs.select(text_col, F.lit(0).alias(key)), key, text_col, threshold, places)
    finds = found.where(F.size("spans") > 0).dropDuplicates(["key"]).select(F.col("key").alias(key),
                                                                             F.col("spans").alias(spans))
    names = docs.columns
    place = names.index(text_col)

    def run(batches):
        for batch in batches:
            *columns, found = batch.columns
            texts = [masked(t, s) if s else t for t, s in zip(columns[place].to_pylist(), found.to_pylist())]
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.record_batch(columns, names)

    digest = F.md5(F.coalesce(text_col, F.lit("")))
    return docs.join(finds, digest == F.col(key), "left").drop(key).mapInArrow(run, docs.schema)
