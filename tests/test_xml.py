"""Archive XML read from text lines: odd layouts, typing rules and a brute-force check."""

import os
import re
import xml.etree.ElementTree as ET
from datetime import datetime

import pandas as pd
import pytest

from conftest import rows
from quarry import schema as S
from quarry.functions.coerce import int_out_of_range
from quarry.sources import typed_load
from quarry.sources.xml_lines import STATES, _parse, parse_lines

LINES = "path string, line_no long, line string"


def lines_of(spark, files):
    data = []
    for path, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            data.append((path, i, line))
    return spark.createDataFrame(data, LINES)


# Made-up archive files exercising layouts a dump can have.
VOTES = ("﻿<?xml version=\"1.0\" encoding=\"utf-8\"?>\r\n<votes>\r\n"
         "  <row Id=\"1\" PostId=\"10\" VoteTypeId=\"2\" CreationDate=\"2020-01-02T03:04:05Z\" />\r\n"
         "  <row Id='2' PostId='11' VoteTypeId=' 3 ' CreationDate='2020-01-02' />"
         "<row Id=\"3\" PostId=\"+5\" VoteTypeId=\"1.5\" CreationDate=\"2020-02-30\" />\r\n"
         "  <!-- <row Id=\"4\" PostId=\"12\" VoteTypeId=\"2\" /> -->\r\n"
         "  <row Id=\"5\"\r\n       PostId=\"13\" VoteTypeId=\"32768\" CreationDate=\"2020\" Extra=\"x\" />\r\n"
         "</votes>")
COMMENTS = ("<?xml version=\"1.0\"?>\n<comments>\n"
            "  <row Id=\"1\" Text='he said Name=\"x\" &amp; left&#xA;' UserId=\"007\" />\n"
            "  <!-- a comment over\n  <row Id=\"99\" Text=\"hidden\" />\n  two lines -->\n"
            "  <row Id=\"2\" Text=\" pad \" Score=\"-1\" CreationDate=\"2020-01-02T03:04:05.123456\" />\n"
            "</comments>")


def test_odd_layouts(spark):
    df = lines_of(spark, {"a/Votes.xml": VOTES, "a/Comments.xml": COMMENTS})
    votes = sorted(rows(typed_load.typed_load(df, "votes")), key=lambda r: r[0])
    assert votes == [
        (1, 10, 2, datetime(2020, 1, 2, 3, 4, 5)),
        (2, 11, 3, datetime(2020, 1, 2)),
        (3, 5, None, None),
        (5, 13, None, None),
    ]
    comments = sorted(rows(typed_load.typed_load(df, "comments")), key=lambda r: r[0])
    assert comments == [
        (1, None, None, 'he said Name="x" & left\n', None, 7),
        (2, None, -1, " pad ", datetime(2020, 1, 2, 3, 4, 5, 123456), None),
    ]


def test_domain_violations(spark):
    df = lines_of(spark, {"a/Votes.xml": VOTES})
    parsed = parse_lines(df, ["Votes.xml"])
    found = rows(typed_load.domain_violations_of(parsed.elements, [S.TABLES["votes"]]))
    assert found == [("Votes", 5, "VoteTypeId", "32768")]


def test_a_table_reads_its_own_file_and_looks_each_attribute_up_once(spark):
    parsed = parse_lines(lines_of(spark, {"a/Votes.xml": VOTES, "a/Comments.xml": COMMENTS}), ["Votes.xml", "Comments.xml"])
    votes = S.TABLES["votes"]
    for found in (typed_load.typed_rows(parsed.elements, votes), typed_load.domain_violations_of(parsed.elements, [votes])):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(file" in plan
        assert 0 < plan.count("array_position(") <= len(votes.columns)


def test_integers_just_outside_their_range(spark):
    values = ["2147483647", "2147483648", " -2147483648 ", "-2147483649", "+0000000000000000000000000000000000000000007",
              "9" * 50, "1.5", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [bool(r[0]) for r in df.select(int_out_of_range(df.v, S.INT)).collect()] == [
        False, True, False, True, False, True, False, False, False]


def test_malformed_file_is_reported_and_others_profiled(spark):
    bad = "<?xml version=\"1.0\"?>\n<drafts>\n  <row Id=\"1\" Title=\"fish & chips\" />\n</drafts>"
    unclosed = "<drafts>\n  <row Id=\"2\" Title=\"unclosed />\n</drafts>"
    df = lines_of(spark, {"a/Drafts.xml": bad, "b/Drafts.xml": unclosed, "a/Votes.xml": VOTES})
    prof = rows(typed_load.dump_profile(df))
    assert ("a/Drafts.xml", None, True) in prof and ("b/Drafts.xml", None, True) in prof
    assert [r[1] for r in prof if r[0] == "a/Votes.xml"] == [
        "CreationDate", "Extra", "Id", "PostId", "VoteTypeId"]
    with pytest.raises(typed_load.MalformedXml):
        typed_load.typed_load(lines_of(spark, {"a/Tags.xml": bad}), "tags")


def test_late_attribute_found_by_full_scan_not_by_sample(spark):
    body = "\n".join([f'  <row Id="{i}" />' for i in range(1, 101)] + ['  <row Id="101" FavoriteCount="3" />'])
    df = lines_of(spark, {"a/Posts.xml": "<posts>\n" + body + "\n</posts>"})
    assert {r.attribute for r in typed_load.attribute_discovery(df).collect()} == {"Id", "FavoriteCount"}
    assert [r.attribute for r in typed_load.dump_profile(df, limit=100).collect()] == ["Id"]


def test_guid_forms(spark):
    ph = ("<posthistory>\n"
          '  <row Id="1" RevisionGUID="6EB2C489-1ED1-BB71-CCA7-DD9691F7CF6A" />\n'
          '  <row Id="2" RevisionGUID="{6eb2c4891ed1bb71cca7dd9691f7cf6a}" />\n'
          '  <row Id="3" RevisionGUID="not-a-guid" />\n'
          '  <row Id="4" RevisionGUID="" />\n'
          "</posthistory>")
    got = {r.id: r.revision_guid for r in typed_load.typed_load(lines_of(spark, {"x/PostHistory.xml": ph}),
                                                                  "post_history").collect()}
    assert got == {1: "6eb2c489-1ed1-bb71-cca7-dd9691f7cf6a", 2: "6eb2c489-1ed1-bb71-cca7-dd9691f7cf6a",
                   3: None, 4: None}


def _brute(value, kind):
    if value is None:
        return None
    if kind in (S.INT, S.SMALLINT):
        lo, hi = (-2**15, 2**15 - 1) if kind == S.SMALLINT else (-2**31, 2**31 - 1)
        if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", value):
            return None
        n = int(value.strip())
        return n if lo <= n <= hi else None
    if kind == S.TIMESTAMP:
        s = value.replace("Z", "")
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?", s):
            return None
        try:
            return datetime.fromisoformat(s)
        except ValueError:
            return None
    if kind == S.BOOL:
        return value.lower() in ("true", "1")
    if kind == S.UUID:
        m = re.fullmatch(r"\{?([0-9a-fA-F]{32}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})\}?", value)
        if not m or value.startswith("{") != value.endswith("}"):
            return None
        h = m.group(1).replace("-", "").lower()
        return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
    return value


@pytest.mark.parametrize("table", S.TABLE_ORDER)
def test_typed_load_matches_element_tree(spark, sf01, table):
    spec = S.TABLES[table]
    raw = pd.read_parquet(os.path.join(sf01, "dump_lines.parquet")).sort_values(["path", "line_no"])
    expected = []
    for path, g in raw.groupby("path"):
        if path.split("/")[-1] != spec.file:
            continue
        root = ET.fromstring("\n".join(g.line).lstrip("﻿").encode())
        for el in root.iter("row"):
            expected.append(tuple(_brute(el.attrib.get(c.attribute), c.kind) for c in spec.columns))
    df = spark.read.parquet(os.path.join(sf01, "dump_lines.parquet"))
    got = rows(typed_load.typed_load(df, table))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


# Made-up documents, well-formed and not; every verdict must match a standard parser's.
DOCUMENTS = [
    "<a><row/></a>", "<a><b></a></b>", "</a><a>", "<a/><b/>", "<a/>text", "text<a/>", "<a>&#x1;</a>", "<a>&#xFFFF;</a>",
    "<a>\x02</a>", "<a><!-- x -- y --></a>", "<a>\n<?xml version=\"1.0\"?></a>", "\n<?xml version=\"1.0\"?><a/>",
    "<a 1b=\"x\"/>", "<a>]]></a>", "<a><![CDATA[ <row X=\"1\"/> <!-- ]]></a>", "<a><?pi <!-- ?><row Y=\"1\"/></a>",
    "<a>&#99999999999999999999999;</a>", "<a b=\"&#x" + "0" * 90 + "41;\"/>", "<a b=\"1\" b=\"2\"/>", "<a b='<'/>",
    "<a b=\"1\"c=\"2\"/>", "", "  \n ", "<!-- only -->", "<a><b>\n</b>\n<!-- <row Z=\"1\"/>\n -->\n</a>\n<!-- end -->",
    "<a><row A=\"x > y\n z\" B='\"'/>\n</a>", "<a>\n<row A=\"1\"\n B=\"2\"\n/>\n</a>", "<a>\n<!--\n--\n-->\n</a>",
    "<a>\n<!--\nx\n", "<a>\n<row A=\"1\n", "<a>\n<![CDATA[\n]]\n>\n]]>\n</a>", "<a>\n</a>\n<b>\n</b>", "<a>\n</a>\nx",
    "<!DOCTYPE a>\n<a/>", "<!DOCTYPE a [\n<!ENTITY e \"x\ny\">\n<!ATTLIST row D CDATA \"d\">\n]>\n<a>\n<row A=\"&e;\"/>\n<b>&e;</b>\n</a>",
    "<?xml version=\"1.0\"?>\n<!-- first\n -->\n<!DOCTYPE a [<!ENTITY e \"1\">]>\n<a>\n<!-- a\n -->\n<row A=\"&e;\"/>\n<row B=\"&f;\"/></a>",
    "<!DOCTYPE a SYSTEM \"a.dtd\">\n<a>\n<row A=\"1\"/>\n</a>", "<!DOCTYPE a [\n<!ENTITY e \"1\">\n", "<!DOCTYPE a>\n<!DOCTYPE a>\n<a/>",
    "<!DOCTYPE a [<!ENTITY e '<row E=\"2\"/>'>]>\n<a>\n&e;\n</a>",
    "<a>&unknown;</a>", "<a>\n<b>\n<row Q=\"1\"/>\n</c>\n</a>", "<a>\n<?p\nx\n?>\n</a>",
]


@pytest.mark.parametrize("chunk_lines", [8192, 1])
def test_verdicts_and_attributes_match_a_standard_parser(spark, chunk_lines):
    df = lines_of(spark, {f"{i}/X.xml": text for i, text in enumerate(DOCUMENTS)})
    parsed = parse_lines(df, chunk_lines=chunk_lines)
    wanted, broken = {}, set()
    for i, text in enumerate(DOCUMENTS):
        try:
            wanted[f"{i}/X.xml"] = [dict(e.attrib) for e in ET.fromstring(text).iter("row")]
        except ET.ParseError:
            broken.add(f"{i}/X.xml")
    assert {r.path for r in parsed.bad_files.collect()} == broken
    found = {path: [] for path in wanted}
    for r in sorted(parsed.elements.collect(), key=lambda r: (r.path, r.line_no, r.k)):
        if r.path in found:
            found[r.path].append(dict(zip(r.attr_names, r.attr_values)))
    assert found == wanted


def test_values_with_a_final_line_break_do_not_parse(spark):
    text = ('<posthistory>\n<row Id="1" CreationDate="2020-01-02&#xA;" RevisionGUID="6eb2c4891ed1bb71cca7dd9691f7cf6a&#xA;"/>\n'
            '<row Id="2" CreationDate="0000-01-02" PostId="7&#x9;"/>\n</posthistory>')
    df = lines_of(spark, {"x/PostHistory.xml": text})
    got = {r.id: r for r in typed_load.typed_load(df, "post_history").collect()}
    assert (got[1].creation_date, got[1].revision_guid, got[2].creation_date, got[2].post_id) == (None,) * 4
    assert {(r.id, r.column) for r in typed_load.domain_violations(df).collect()} == {(1, "RevisionGUID")}


def test_declared_entities_hold_in_the_whole_of_a_long_file(spark):
    rows_of = lambda a, z: "\n".join(f'<row Id="{i}" Title="t"/>' for i in range(a, z))
    text = f'<!DOCTYPE posts [<!ENTITY who "someone">]>\n<posts>\n{rows_of(0, 9000)}\n<row Id="9000" Body="by &who;"/>\n</posts>'
    df = lines_of(spark, {"a/Posts.xml": text})
    got = {r.id: r.body for r in typed_load.typed_load(df, "posts").collect()}
    assert len(got) == 9001 and got[9000] == "by someone"
    assert {r.attribute for r in typed_load.attribute_discovery(df).collect()} == {"Id", "Title", "Body"}


def test_states_are_reported_only_for_files_with_a_chunk_that_ends_inside_markup(spark):
    rows_of = lambda a, z: "\n".join(f'<row Id="{i}"/>' for i in range(a, z))
    plain = f"<votes>\n{rows_of(0, 20)}\n</votes>"
    broken = f"<tags>\n{rows_of(0, 5)}\n<!-- {rows_of(5, 12)}\n-->\n{rows_of(12, 20)}\n</tags>"
    parsed = parse_lines(lines_of(spark, {"a/Votes.xml": plain, "a/Tags.xml": broken}), ["Votes.xml", "Tags.xml"], 4)
    assert parsed.bad_files.isEmpty()
    assert {r.file: r["count"] for r in parsed.elements.groupBy("file").count().collect()} == {"Votes.xml": 20, "Tags.xml": 13}
    chunk = rows_of(0, 4), [1, 2, 3, 4], False
    assert _parse(*chunk)[-1]["moves"] == "T"
    assert len(_parse(*chunk, every_state=True)[-1]["moves"]) == len(STATES)
