"""Referential integrity: dangling references, repair and key checks.

A reference dangles when it is non-NULL and equals no id of its parent table.
All references and all ids meet in one grouping by (table, id).  Each table is
read once for it, and only narrow rows move: a value that many rows share, such
as the owner of a tenth of all posts, is counted before it leaves its task.
What is left over, the dangling values, is stored.  Repair and listings then
join the tables to those values alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from quarry.schema import PARENT_TABLES, REFERENCES, TABLE_ORDER, Reference
from quarry.session import saved


def _meetings(tables: Mapping[str, DataFrame], rules: list[Reference], keys: Iterable[str],
              children: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """``at, id, own, r0, r1, ...``: per table and id its rows there, and the references to it by rule.

    ``at`` numbers the tables of ``keys``, whose own ids take part.  References
    are those of ``children``, if given.
    """
    place = {t: i for i, t in enumerate(keys)}
    if children is not None:
        of = [_meetings_of(name, df, place, []) for name, df in tables.items() if name in place]
        of += [_meetings_of(name, df, {}, rules, place) for name, df in children.items()]
    else:
        of = [_meetings_of(name, df, place, rules) for name, df in tables.items()]
    return (reduce(DataFrame.unionByName, filter(None, of)).groupBy("at", "id")
            .agg(F.count_if(F.col("rule").isNull()).alias("own"),
                 *[F.count_if(F.col("rule") == i).alias(f"r{i}") for i in range(len(rules))]))


def _meetings_of(name: str, df: DataFrame, keys: Mapping[str, int], rules: list[Reference],
                 places: Mapping[str, int] | None = None) -> DataFrame | None:
    """``at, id, rule`` for each row's own id, if its table is one of ``keys``, and each of its references."""
    places = keys if places is None else places
    met = lambda at, column, rule: F.struct(F.lit(places[at]).alias("at"), df[column].cast("long").alias("id"),
                                            F.lit(rule).cast("int").alias("rule"))
    refs = [met(r.parent, r.column, i) for i, r in enumerate(rules) if r.table == name]
    own = [met(name, "id", None)] if name in keys else []
    if not refs and not own:
        return None
    return df.select(F.explode(F.array(*own, *refs)).alias("m")).select("m.*").where("rule is null or id is not null")


def dangling(tables: Mapping[str, DataFrame], rules: Iterable[Reference] = REFERENCES,
             children: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """``rule, value, n``: every value that matches no parent id, with its number of rows, stored by rule.

    ``rule`` is the position in ``rules``.  With ``children``, only the
    references of those rows are looked at.
    """
    rules = list(rules)
    if not rules:
        raise ValueError("no references to check")
    loose = _meetings(tables, rules, dict.fromkeys(r.parent for r in rules), children).where("own = 0")
    counts = F.array(*[F.struct(F.lit(i).alias("rule"), F.col("id").alias("value"), F.col(f"r{i}").alias("n"))
                       for i in range(len(rules))])
    found = loose.select(F.explode(F.filter(counts, lambda c: c["n"] > 0)).alias("c")).select("c.*")
    return saved(found, "dangling", partition_by="rule")


def flag_dangling(child: DataFrame, column: str, values: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: true when ``column`` is one of the distinct ``values``.

    The values are stored, so Spark knows their true size when it plans the
    join: a small set is broadcast and the wide child table is not shuffled, a
    large one is joined by shuffling.  NULL references, which may be most rows,
    are then spread over all tasks by row id.
    """
    key = f"__{flag}_value"
    bad = values.select(F.col("value").alias(key), F.lit(True).alias(f"__{flag}_hit"), F.lit(0).alias(f"__{flag}_spread"))
    spread = F.when(child[column].isNull(), F.pmod(F.hash(child["id"]), F.lit(1 << 20))).otherwise(F.lit(0))
    j = child.join(bad, (child[column] == bad[key]) & (spread == bad[f"__{flag}_spread"]), "left")
    return (j.withColumn(flag, F.col(f"__{flag}_hit").isNotNull())
            .drop(key, f"__{flag}_hit", f"__{flag}_spread"))


def check_rules(rules: Iterable[Reference]) -> list[Reference]:
    """Reject rule sets that would delete from a parent table.

    With parents untouched, rule order does not matter, nothing cascades and
    one pass repairs everything.
    """
    rules = list(rules)
    for r in rules:
        if r.action == Reference.DELETE and r.table in PARENT_TABLES:
            raise ValueError(f"rule deletes from parent table {r.table}: {r}")
        if r.action not in (Reference.DELETE, Reference.SET_NULL):
            raise ValueError(f"unknown action {r.action!r}")
    return rules


def _repaired(table: str, df: DataFrame, rules: list[Reference], bad: DataFrame) -> DataFrame:
    columns, drops = df.columns, []
    for i, r in enumerate(rules):
        if r.table != table:
            continue
        flag = f"__dangling_{i}"
        df = flag_dangling(df, r.column, bad.where(F.col("rule") == i), flag)
        if r.action == Reference.SET_NULL:
            df = df.withColumn(r.column, F.when(~F.col(flag), F.col(r.column)))
        else:
            drops.append(flag)
    for flag in drops:
        df = df.where(~F.col(flag))
    return df.select(*columns)


def repair_table(table: str, tables: Mapping[str, DataFrame], rules: Iterable[Reference] = REFERENCES) -> DataFrame:
    """Apply every rule of ``table`` in one plan: NULL out or drop dangling references."""
    mine = [r for r in check_rules(rules) if r.table == table]
    needed = {n: tables[n] for n in {table, *(r.parent for r in mine)}}
    return _repaired(table, tables[table], mine, dangling(needed, mine)) if mine else tables[table]


def repair(tables: Mapping[str, DataFrame], rules: Iterable[Reference] = REFERENCES,
           bad: DataFrame | None = None) -> dict[str, DataFrame]:
    """All tables repaired against the parents as given; ``bad`` may hold what :func:`dangling` found."""
    rules = check_rules(rules)
    bad = dangling(tables, rules) if bad is None else bad
    return {name: _repaired(name, df, rules, bad) for name, df in tables.items()}


def _named(df: DataFrame, rules: list[Reference], *attributes: str) -> DataFrame:
    """The columns ``attributes`` of each row's rule, then the other columns of ``df``."""
    of = lambda a: F.element_at(F.array(*[F.lit(getattr(r, a)) for r in rules]), F.col("rule") + 1).alias(a)
    return df.select(*map(of, attributes), *[c for c in df.columns if c != "rule"])


def rule_hits(tables: Mapping[str, DataFrame], rules: Iterable[Reference] = REFERENCES,
              bad: DataFrame | None = None) -> DataFrame:
    """One row per rule: ``table, column, action, dangling`` (rows whose reference dangles)."""
    rules = check_rules(rules)
    bad = dangling(tables, rules) if bad is None else bad
    every = bad.sparkSession.createDataFrame([(i, 0) for i in range(len(rules))], "rule int, n long")
    hits = bad.select("rule", "n").unionByName(every).groupBy("rule").agg(F.sum("n").alias("dangling"))
    return _named(hits, rules, "table", "column", "action")


def _orphans(tables: Mapping[str, DataFrame], rules: list[Reference], bad: DataFrame) -> DataFrame:
    """``rule, row_id, value`` of every dangling reference, from one narrow scan per table."""
    parts = []
    for name, df in tables.items():
        refs = [F.struct(F.lit(i).alias("rule"), df[r.column].cast("long").alias("value"))
                for i, r in enumerate(rules) if r.table == name]
        if refs:
            rows = df.select(df["id"].cast("long").alias("row_id"),
                             F.explode(F.filter(F.array(*refs), lambda r: r["value"].isNotNull())).alias("r"))
            parts.append(rows.select("r.rule", "row_id", "r.value"))
    return (reduce(DataFrame.unionByName, parts).join(bad.select("rule", "value"), ["rule", "value"])
            .select("rule", "row_id", "value"))


def orphan_references(tables: Mapping[str, DataFrame], rules: Iterable[Reference] = REFERENCES) -> DataFrame:
    """Every dangling reference: ``table, column, row_id, value`` (repeated rows repeat)."""
    rules = list(rules)
    return _named(_orphans(tables, rules, dangling(tables, rules)), rules, "table", "column")


def repair_preview(tables: Mapping[str, DataFrame], rules: Iterable[Reference] = REFERENCES) -> DataFrame:
    """What a repair would change: ``table, column, action, dangling, row_id, value``.

    One row per rule and input row that it hits, with the rule's number of hits
    in ``dangling``; a rule without hits gives one row with NULLs.
    """
    rules = check_rules(rules)
    bad = dangling(tables, rules)
    totals = {r["rule"]: r["n"] for r in bad.groupBy("rule").agg(F.sum("n").alias("n")).collect()}
    hits = F.element_at(F.array(*[F.lit(totals.get(i, 0)).cast("long") for i in range(len(rules))]), F.col("rule") + 1)
    none = bad.sparkSession.createDataFrame([(i, None, None) for i in range(len(rules)) if i not in totals],
                                            "rule int, row_id long, value long")
    found = _orphans(tables, rules, bad).unionByName(none).select("rule", hits.alias("dangling"), "row_id", "value")
    return _named(found, rules, "table", "column", "action")


def key_violations(df: DataFrame, key: str = "id") -> DataFrame:
    """Ids occurring in more than one row, plus one row for NULL ids: ``id, n_rows``."""
    counts = df.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where((F.col("n_rows") > 1) | F.col("id").isNull())


def primary_key_check(tables: Mapping[str, DataFrame], order: Iterable[str] = TABLE_ORDER) -> DataFrame:
    """Key violations of every table: ``table, id, n_rows``."""
    parts = [key_violations(tables[t]).select(F.lit(t).alias("table"), F.col("id").cast("long").alias("id"),
                                              "n_rows")
             for t in order]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_check(tables: Mapping[str, DataFrame], rules: Iterable[Reference] = REFERENCES,
                     order: Iterable[str] = TABLE_ORDER) -> DataFrame:
    """One row per primary key and foreign key: ``table, column, kind, violations, passed``.

    All constraints are checked together: one scan per table, one grouping.
    A key is violated by every id that occurs more than once and by every row
    without an id.
    """
    rules, order = list(rules), list(order)
    met = _meetings(tables, rules, order)
    broken = F.when(F.col("id").isNull(), F.col("own")).otherwise((F.col("own") > 1).cast("long"))
    sums = ([F.sum(F.when(F.col("at") == i, broken)) for i in range(len(order))]
            + [F.sum(F.when(F.col("own") == 0, F.col(f"r{i}"))) for i in range(len(rules))])
    named = [(t, "id", "primary") for t in order] + [(r.table, r.column, "foreign") for r in rules]
    totals = met.agg(*[F.coalesce(n, F.lit(0)).alias(f"n{i}") for i, n in enumerate(sums)])

    def row(i: int, table: str, column: str, kind: str) -> Column:
        return F.struct(F.lit(table).alias("table"), F.lit(column).alias("column"), F.lit(kind).alias("kind"),
                        F.col(f"n{i}").alias("violations"), (F.col(f"n{i}") == 0).alias("passed"))

    return totals.select(F.explode(F.array(*[row(i, *n) for i, n in enumerate(named)])).alias("c")).select("c.*")


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# integrity jobs, built from the same reference list; tests compare with it.
def _orphan_sql(r: Reference) -> str:
    return (f"SELECT '{r.table}' AS \"table\", '{r.column}' AS \"column\", id AS row_id, {r.column} AS value "
            f"FROM {r.table} WHERE {r.column} IS NOT NULL AND {r.column} NOT IN (SELECT id FROM {r.parent})")


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_sql(r) for r in REFERENCES)

PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", id, count(*) AS n_rows FROM {t} GROUP BY id "
    f"HAVING count(*) > 1 OR id IS NULL" for t in TABLE_ORDER)

CONSTRAINT_CHECK_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS \"table\", 'id' AS \"column\", 'primary' AS kind, "
     f"coalesce((SELECT sum(CASE WHEN id IS NULL THEN n ELSE 1 END) FROM "
     f"(SELECT id, count(*) AS n FROM {t} GROUP BY id HAVING count(*) > 1 OR id IS NULL)), 0) AS violations"
     for t in TABLE_ORDER]
    + [f"SELECT '{r.table}', '{r.column}', 'foreign', (SELECT count(*) FROM ({_orphan_sql(r)}))"
       for r in REFERENCES])
CONSTRAINT_CHECK_SQL = f"SELECT *, violations = 0 AS passed FROM ({CONSTRAINT_CHECK_SQL})"

REPAIR_DUMP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.table}' AS \"table\", '{r.column}' AS \"column\", '{r.action}' AS action, "
    f"(SELECT count(*) FROM ({_orphan_sql(r)})) AS dangling" for r in REFERENCES)


def _repaired_sql(table: str, columns: list[str]) -> str:
    mine = [r for r in REFERENCES if r.table == table]
    nulled = {r.column: r for r in mine if r.action == Reference.SET_NULL}
    cols = [f"CASE WHEN {c} IN (SELECT id FROM {nulled[c].parent}) THEN {c} END AS {c}" if c in nulled else c
            for c in columns]
    keep = [f"({r.column} IS NULL OR {r.column} IN (SELECT id FROM {r.parent}))"
            for r in mine if r.action == Reference.DELETE]
    where = (" WHERE " + " AND ".join(keep)) if keep else ""
    return f"SELECT {', '.join(cols)} FROM {table}{where}"


def _columns(table: str) -> list[str]:
    from quarry.schema import TABLES

    return TABLES[table].column_names


REPAIRED_POSTS_SQL = _repaired_sql("posts", _columns("posts"))
REPAIRED_TAGS_SQL = _repaired_sql("tags", _columns("tags"))
REPAIRED_VOTES_SQL = _repaired_sql("votes", _columns("votes"))
REPAIRED_BADGES_SQL = _repaired_sql("badges", _columns("badges"))
REPAIRED_POST_HISTORY_SQL = _repaired_sql("post_history", _columns("post_history"))
REPAIRED_POST_LINKS_SQL = _repaired_sql("post_links", _columns("post_links"))
REPAIRED_COMMENTS_SQL = _repaired_sql("comments", _columns("comments"))
