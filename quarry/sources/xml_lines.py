"""Parse archive XML held as a table of text lines into row elements.

Input columns: ``path`` (``folder/File.xml``), ``line_no`` (1-based) and
``line``.  A file's text is its lines in ``line_no`` order joined by newlines.
No file is gathered in one place, and its text is normally read once:

1. Each file is cut into chunks of lines, and every chunk goes through a
   standard XML parser as if it started between two pieces of markup.  A chunk
   also reports how it ends, which tags it leaves open and which it closes.
2. From those short reports, a walk over each file's chunks finds where chunks
   really start and whether tags nest.  If a chunk ends inside markup, the chunks
   of its file are parsed once more and also report how they would end from any
   other state (inside a comment, an attribute value and so on), which takes
   longer than parsing them.
3. Chunks that begin inside markup of an earlier chunk are rare.  They are
   joined to it and parsed again; chunks wholly inside a comment, CDATA section
   or processing instruction hold nothing and are left out of that.

4. What stands before a file's first element is read as one chunk, however long
   it is.  If it holds a document type declaration, the file's other chunks are
   parsed again with that text in front, since any of them may use its entities
   and default attributes.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType

from quarry.session import saved

ROW = "row"
CHUNK_LINES = 8192
DECLARED = 0  # line number given to the declarations that are put in front of a later chunk

# Where a chunk can start: text, comment, CDATA section, processing instruction, tag, and "- and '-quoted value.
STATES = "TCDPGQA"
CLOSED_BY = {"C": "-->", "D": "]]>", "P": "?>", "Q": '"', "A": "'"}
OPENED_BY = {"<!--": "C", "<![CDATA[": "D", "<?": "P"}
MARKUP = re.compile(r"""<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<!DOCTYPE(?:[^\[>]|\[.*?\]\s*(?=>))*>
    |</([^\s>]*)\s*>|<([^\s/>!?<"']+)[^<>"']*(?:"[^"]*"[^<>"']*|'[^']*'[^<>"']*)*>|(<)""", re.DOTALL | re.VERBOSE)
TAG_PART = re.compile("[\"'>]")
ILLEGAL = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")

REPORT = (StructType().add("moves", "string").add("dashes", "boolean").add("ends", ArrayType(StringType()))
          .add("opens", ArrayType(StringType())).add("elements", "long").add("text", "boolean").add("bad", "boolean")
          .add("no_element", "boolean").add("declares", "string"))
PARSED = (StructType().add("path", "string").add("chunk", "long").add("line_no", "long").add("k", "integer")
          .add("attr_names", ArrayType(StringType())).add("attr_values", ArrayType(StringType()))
          .add("report", REPORT))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


@dataclass
class ParsedXml:
    """``elements``: one row per ``row`` element, with the name of its ``file``; ``bad_files``: malformed paths."""

    elements: DataFrame
    bad_files: DataFrame
    paths: DataFrame


def _leave(text: str, state: str, at: int = 0) -> tuple[int | None, str]:
    """Where markup that is open in ``state`` ends, or None and the state at the end of ``text``."""
    while True:
        if state in CLOSED_BY:
            found = text.find(CLOSED_BY[state], at)
            if found < 0:
                return None, state
            at = found + len(CLOSED_BY[state])
            if state in "CDP":
                return at, "T"
        part = TAG_PART.search(text, at)
        if not part:
            return None, "G"
        at = part.end()
        if part.group() == ">":
            return at, "T"
        state = "Q" if part.group() == '"' else "A"


def _left_open(text: str, at: int) -> str:
    """The state at the end of ``text`` when the markup that starts at ``at`` does not end."""
    for mark, state in OPENED_BY.items():
        if text.startswith(mark, at):
            return state
    return _leave(text, "G", at + 1)[1]


def _moves(text: str, starts: list[int], stops: list[int], end: str) -> str:
    """For each start state the state at the end; in lower case if the open markup does not end here."""
    out = end
    for state in STATES[1:]:
        at, left = _leave(text, state)
        if at is None:
            out += left.lower()
            continue
        while True:  # until this reading meets the markup seen from the start of the text
            k = bisect_right(starts, at) - 1
            if k < 0 or stops[k] <= at or starts[k] == at:
                out += end
                break
            m = MARKUP.search(text, at)
            if not m or m.group(3):
                out += _left_open(text, m.start()) if m else "T"
                break
            at = m.end()
    return out


def _parse(text: str, numbers: list[int], first: bool, declared: str = "",
           every_state: bool = False) -> tuple[list[int], list[int], list[str], dict]:
    """Row elements of a chunk that starts outside markup, and its report.

    The elements are given by their line numbers, by where the attributes of
    each one end, and by the names and values of all attributes in turn.
    ``declared`` is one line with the declarations of the file's first chunk.
    With ``every_state``, the report tells how the chunk ends from each state,
    not only from outside markup.
    """
    starts, stops, ends, opens, body, stop, end = [], [], [], [], None, len(text), "T"
    for m in MARKUP.finditer(text):
        starts.append(m.start())
        if m.group(3):
            stop, end = m.start(), _left_open(text, m.start())
            stops.append(len(text))
            break
        stops.append(m.end())
        closing, opening = m.group(1), m.group(2)
        if body is None and (closing is not None or opening):
            body = m.start()
        if closing is not None:
            if opens:
                opens.pop()
            else:
                ends.append(closing)
        elif opening and text[m.end() - 2] != "/":
            opens.append(opening)
    no_element = first and body is None
    body = (stop if body is None else body) if first else 0
    if first and any(text.startswith("<!DOCTYPE", at) for at in starts if at < body):
        declared = text[:body].replace("\n", " ")
    report = {"moves": _moves(text, starts, stops, end) if every_state else end, "dashes": "--" in text, "ends": ends, "opens": opens,
              "elements": 0, "text": False, "bad": bool(ILLEGAL.search(text)), "no_element": no_element,
              "declares": declared or None}
    found, row_ends, pairs = [], [0], []
    outer = len(ends) + 1  # tags put in front so that the chunk's end tags have partners
    depth, seen = 0, 0

    def start(name, attributes):
        nonlocal depth, seen
        seen += 1
        if seen > outer:
            report["elements"] += depth == 1
            if name == ROW:
                found.append(numbers[min(parser.CurrentLineNumber, len(numbers)) - 1])
                pairs.extend(attributes)
                row_ends.append(len(pairs) // 2)
        depth += 1

    def stop_element(name):
        nonlocal depth
        depth -= 1

    def characters(data):
        if depth == 1 and data.strip(" \t\r\n"):
            report["text"] = True

    def section():
        report["text"] |= depth == 1

    parser = expat.ParserCreate("utf-8")
    parser.ordered_attributes = parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = start, stop_element
    parser.CharacterDataHandler, parser.StartCdataSectionHandler = characters, section
    try:
        parser.Parse("".join([text[:body] if first else declared, "<_>", *(f"<{n}>" for n in reversed(ends)), text[body:stop],
                              *(f"</{n}>" for n in reversed(opens)), "</_>"]), True)
    except expat.ExpatError:
        report["bad"] = True
    return found, row_ends, pairs, report


def _parsed(batches: Iterator[pa.RecordBatch], every_state: bool = False) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(PARSED)
    lines = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for (path, chunk), group in groupby(lines, key=lambda r: r[:2]):
        numbers, texts, declared = [], [], ""
        for _, _, number, line in group:
            if number == DECLARED:
                declared = line
            elif not numbers or numbers[-1] != number:
                numbers.append(number)
                texts.append(line.removesuffix("\r").replace("\r", " "))
        if chunk == 0:
            texts[0] = texts[0].removeprefix("\ufeff")
        found, ends, attributes, report = _parse("\n".join(texts), numbers, chunk == 0, declared, every_state)
        n = len(found)
        # Flat lists turn into columns several times faster than a list for each row.  The report comes last.
        lists = [pa.ListArray.from_arrays(pa.array([*ends[:-1], None, ends[-1]], pa.int32()), pa.array(flat, pa.string()))
                 for flat in (attributes[::2], attributes[1::2])]
        columns = [[path] * (n + 1), [chunk] * (n + 1), [*found, None], [*range(n), None], *lists, [None] * n + [report]]
        yield pa.record_batch([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                               for c, f in zip(columns, schema)], schema=schema)


def _joined(reports: pd.DataFrame) -> pd.DataFrame:
    """Chunks that start inside markup or continue in the next one, and the chunk that they belong to."""
    out, state, owner = [], "T", 0
    for r in reports.sort_values("chunk").itertuples():
        move = r.moves[STATES.index(state)]
        owner = r.chunk if state == "T" else owner
        hidden = move in "cdp"
        out.append((r.path, r.chunk, owner, hidden, hidden and move == "c" and r.dashes))
        state = move.upper()
    table = pd.DataFrame(out, columns=["path", "chunk", "owner", "hidden", "bad"])
    return table[table.groupby("owner")["chunk"].transform("size") > 1]


def _badly_nested(reports: pd.DataFrame) -> pd.DataFrame:
    """The path, if its chunks do not add up to one well-formed document."""
    reports = reports.sort_values("chunk")
    stack, roots, bad = [], 0, False
    for r in reports.itertuples():
        bad = bad or r.bad
        for name in r.ends:
            bad = bad or not stack or stack.pop() != name
        if not stack:
            roots += r.elements
            bad = bad or r.text
        stack.extend(r.opens)
        if bad:
            break
    bad = bad or bool(stack) or roots != 1 or reports["moves"].iloc[-1][0] != "T"
    return reports[["path"]].head(int(bad))


def parse_lines(dump_lines: DataFrame, files: Iterable[str] | None = None,
                chunk_lines: int = CHUNK_LINES) -> ParsedXml:
    """Parse the files of ``dump_lines`` whose name is in ``files`` (all ``.xml`` if None).

    The elements of named files are stored by file name, so that a later step
    reads only those of its own file.
    """
    wanted = F.col("path").endswith(".xml") if files is None else file_name(F.col("path")).isin(list(files))
    lines = dump_lines.where(wanted).select(
        "path", F.floor((F.col("line_no") - 1) / chunk_lines).alias("chunk"), "line_no", "line")

    def parse(d: DataFrame, every_state: bool = False) -> DataFrame:
        order = d.repartition("path", "chunk").sortWithinPartitions("path", "chunk", "line_no")
        return saved(order.mapInArrow(partial(_parsed, every_state=every_state), PARSED).withColumn("file", file_name(F.col("path"))), "xml",
                     partition_by=None if files is None else "file")

    def reports_of(p: DataFrame) -> DataFrame:
        return p.where(F.col("report").isNotNull()).select("path", "chunk", "report.*")

    parsed = parse(lines)
    reports = reports_of(parsed)
    head = 1
    while True:  # chunks are added to the first one until it holds an element
        later = reports.where("chunk > 0").select("path").distinct()
        short = saved(reports.where("chunk = 0 and no_element and not bad").select("path").join(later, "path"), "heads")
        if short.isEmpty():
            break
        head *= 4
        in_head = F.col("short") & (F.col("chunk") < head)
        marked = short.withColumn("short", F.lit(True))
        lines = (lines.join(marked, "path", "left")
                 .withColumn("chunk", F.when(in_head, 0).otherwise(F.col("chunk"))).drop("short"))
        parsed = (parsed.join(marked, "path", "left").where(~F.coalesce(in_head, F.lit(False))).drop("short")
                  .unionByName(parse(lines.where("chunk = 0").join(short, "path"))))
        reports = reports_of(parsed)
    unended = saved(reports.where(~F.col("moves").startswith("T")).select("path").distinct(), "unended")
    if not unended.isEmpty():
        parsed = (parsed.join(unended, "path", "left_anti")
                  .unionByName(parse(lines.join(unended, "path"), every_state=True)))
        reports = reports_of(parsed)
    joined = saved(reports.groupBy("path").applyInPandas(
        _joined, "path string, chunk long, owner long, hidden boolean, bad boolean"), "joined-chunks")
    bad_files = joined.where("bad").select("path")
    declared = saved(reports.where("chunk = 0 and declares is not null")
                     .select("path", F.lit(DECLARED).cast("long").alias("line_no"), F.col("declares").alias("line")),
                     "declarations")
    if not (joined.isEmpty() and declared.isEmpty()):
        alone = (reports.where("chunk > 0").join(declared, "path", "left_semi").join(joined, ["path", "chunk"], "left_anti")
                 .select("path", "chunk", F.col("chunk").alias("owner"), F.lit(False).alias("hidden")))
        again = saved(joined.drop("bad").unionByName(alone), "chunks-again")
        owners = again.where("owner > 0 and not hidden").select("path", F.col("owner").alias("chunk")).distinct()
        texts = (lines.join(again.where("not hidden"), ["path", "chunk"])
                 .select("path", F.col("owner").alias("chunk"), "line_no", "line"))
        parsed = parsed.join(again, ["path", "chunk"], "left_anti").unionByName(
            parse(texts.unionByName(owners.join(declared, "path"))))
        reports = reports_of(parsed)
    nested = reports.groupBy("path").applyInPandas(_badly_nested, "path string")
    elements = parsed.where(F.col("report").isNull()).select("file", "path", "line_no", "k", "attr_names", "attr_values")
    return ParsedXml(elements, saved(nested.union(bad_files).distinct(), "malformed"),
                     reports.select("path").distinct())
