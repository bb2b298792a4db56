"""Typed tables, long-form records and attribute profiles from archive XML."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, functions as F

from quarry import schema as S
from quarry.functions import coerce as C
from quarry.operators.scan import CHUNK, row_numbers
from quarry.sources.xml_lines import ParsedXml, file_name, parse_lines


class MalformedXml(ValueError):
    """A declared archive file is not well-formed XML."""


def declared_files() -> list[str]:
    return [S.TABLES[t].file for t in S.TABLE_ORDER]


def require_well_formed(parsed: ParsedXml, files: Iterable[str]) -> None:
    """Raise :class:`MalformedXml` if any of ``files`` is malformed in any folder."""
    bad = parsed.bad_files.where(file_name(F.col("path")).isin(list(files))).select("path")
    some = bad.orderBy("path").limit(20).collect()
    if some:
        raise MalformedXml(f"{bad.count()} files are not well-formed XML, such as " + ", ".join(r.path for r in some))


def _raw(attribute: str) -> str:
    return f"__raw_{attribute}"


def with_attributes(elements: DataFrame, attributes: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """One column ``__raw_<name>`` per attribute (NULL when absent).

    Every attribute is looked up once per row, so later typing expressions
    refer to plain columns instead of repeating the lookup.
    """
    place = lambda a: F.array_position(F.col("attr_names"), F.lit(a)).cast("int") - 1
    return elements.select(*keep, "path", *[F.get(F.col("attr_values"), place(a)).alias(_raw(a))
                                            for a in dict.fromkeys(attributes)])


def rejects(column: S.Column) -> Column | None:
    """Whether the declared type rejects a raw value outright; None for types that turn any value into NULL."""
    raw = F.col(_raw(column.attribute))
    if column.kind in (S.INT, S.SMALLINT):
        return F.coalesce(C.int_out_of_range(raw, column.kind), F.lit(False))
    if column.kind == S.UUID:
        return F.coalesce(raw.isNotNull() & ~C.is_uuid(raw), F.lit(False))
    return None


def typed_rows(elements: DataFrame, spec: S.TableSpec, keep: Iterable[str] = (),
               mark_rejected: str | None = None, count_rejected: str | None = None) -> DataFrame:
    """One typed row per row element of ``spec``'s file, columns in declared order.

    With ``mark_rejected``, a last column of that name tells rows without a
    typed id or with a value that its column's type rejects outright.  With
    ``count_rejected``, one tells how many such values the row has.
    """
    keep = list(keep)
    rows = elements.where(F.col("file") == spec.file)
    raw = with_attributes(rows, [c.attribute for c in spec.columns], keep)
    cols = [C.coerce(F.col(_raw(c.attribute)), c.kind).cast(c.spark_type).alias(c.name) for c in spec.columns]
    if mark_rejected:
        bad = [r for r in map(rejects, spec.columns) if r is not None]
        no_id = C.coerce(F.col(_raw("Id")), S.INT).isNull()
        cols.append(reduce(or_, bad, no_id).alias(mark_rejected))
    if count_rejected:
        bad = [r.cast("int") for r in map(rejects, spec.columns) if r is not None]
        cols.append(reduce(add, bad, F.lit(0)).alias(count_rejected))
    return raw.select(*keep, *cols)


def typed_load(dump_lines: DataFrame, table: str) -> DataFrame:
    """Every row element of one declared file, in any folder, as a typed table.

    Raises :class:`MalformedXml` when that file is malformed.
    """
    spec = S.TABLES[table]
    parsed = parse_lines(dump_lines, [spec.file])
    require_well_formed(parsed, [spec.file])
    return typed_rows(parsed.elements, spec)


def domain_violations_of(elements: DataFrame, specs: Iterable[S.TableSpec]) -> DataFrame:
    """Values the declared types reject outright: out-of-range integers, malformed guids.

    ``table, id, column, raw_value``; repeated rows give repeated findings.
    Each file's rows are read once and only their integer and guid columns are
    looked at.
    """
    return reduce(DataFrame.unionByName, [_domain_violations_in(elements, spec) for spec in specs])


def _domain_violations_in(elements: DataFrame, spec: S.TableSpec) -> DataFrame:
    checked = [(c.attribute, bad) for c in spec.columns if (bad := rejects(c)) is not None]
    rows = with_attributes(elements.where(F.col("file") == spec.file), ["Id", *[a for a, _ in checked]])
    found = F.array(*[F.when(bad, F.struct(F.lit(a).alias("column"), F.col(_raw(a)).alias("raw_value")))
                      for a, bad in checked])
    # A plain explode would have Spark check for empty arrays before the attributes are looked up, which
    # repeats the lookup for every mention of an attribute.
    return (rows.select(F.lit(spec.label).alias("table"), C.to_int(F.col(_raw("Id"))).alias("id"),
                        F.explode_outer(F.filter(found, lambda f: f.isNotNull())).alias("f"))
            .where(F.col("f").isNotNull())
            .select("table", "id", F.col("f.column").alias("column"), F.col("f.raw_value").alias("raw_value")))


def domain_violations(dump_lines: DataFrame) -> DataFrame:
    files = declared_files()
    parsed = parse_lines(dump_lines, files)
    require_well_formed(parsed, files)
    return domain_violations_of(parsed.elements, [S.TABLES[t] for t in S.TABLE_ORDER])


def numbered(elements: DataFrame) -> DataFrame:
    """Add ``row_no``: position of each row element in its file, in document order."""
    return row_numbers(elements, ["path"], ["line_no", "k"],
                       F.floor(F.col("line_no") / F.lit(CHUNK)), "row_no")


def xml_row_scan(dump_lines: DataFrame) -> DataFrame:
    """Long-form records of the declared files: ``path, row_no, attribute, value``."""
    files = declared_files()
    parsed = parse_lines(dump_lines, files)
    require_well_formed(parsed, files)
    rows = numbered(parsed.elements)
    return (rows.select("path", "row_no",
                        F.explode(F.arrays_zip(F.col("attr_names").alias("attribute"),
                                               F.col("attr_values").alias("value"))).alias("a"))
            .select("path", "row_no", F.col("a.attribute").alias("attribute"),
                    F.col("a.value").alias("value")))


def attribute_discovery(dump_lines: DataFrame, file: str = "Posts.xml") -> DataFrame:
    """Distinct attribute names on the row elements of every file named ``file``.

    Every row is scanned; commented-out rows do not count.
    """
    parsed = parse_lines(dump_lines, [file])
    return (parsed.elements.select(F.explode("attr_names").alias("attribute")).distinct())


def dump_profile(dump_lines: DataFrame, limit: int | None = None) -> DataFrame:
    """``file, attribute, error`` for every ``.xml`` path, ordered by file then attribute.

    A malformed file gives one row with a NULL attribute and ``error`` true,
    and the other files are still profiled.  With ``limit``, only the first
    ``limit`` row elements of each file are examined.
    """
    parsed = parse_lines(dump_lines, None)
    elements = parsed.elements
    if limit is not None:
        elements = numbered(elements).where(F.col("row_no") <= limit)
    good = (elements.join(parsed.bad_files, "path", "left_anti")
            .select(F.col("path").alias("file"), F.explode("attr_names").alias("attribute"))
            .distinct().withColumn("error", F.lit(False)))
    bad = parsed.bad_files.select(F.col("path").alias("file"), F.lit(None).cast("string").alias("attribute"),
                                  F.lit(True).alias("error"))
    return good.unionByName(bad).orderBy("file", "attribute")
