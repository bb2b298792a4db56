"""Bringing a stored archive up to date with a newly delivered dump."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from quarry import schema as S
from quarry.operators import integrity
from quarry.plans import pairs, reports
from quarry.plans.load import LoadRejected, merged
from quarry.plans.repair import write_tables
from quarry.session import saved
from quarry.sources.typed_load import declared_files, require_well_formed, typed_rows
from quarry.sources.xml_lines import parse_lines

PLACE = ["path", "line_no", "k"]  # where a row element stands, in file order
COUNTS = ("delivered", "rejected", "added", "replaced", "deleted", "rows")


def latest_rows(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """The last accepted row of each id, with the columns of ``stored``."""
    columns = [F.col(c).cast(stored.schema[c].dataType).alias(c) for c in stored.columns]
    return (delivered.where(~F.col("rejected")).groupBy("id")
            .agg(F.max_by(F.struct(*stored.columns), F.struct(*PLACE)).alias("r"))
            .select("r.*").select(*columns))


def refresh_archive(stored: Mapping[str, DataFrame], dump_lines: DataFrame, target: str,
                    stored_is_repaired: bool = False) -> DataFrame:
    """Merge a delivery into the eight tables, repair and check them, and write them with both reports.

    Below ``target``: ``tables``, ``quarantine`` (delivered rows without an id
    or with a value that its column's type must reject; nothing else uses them)
    and ``reports``.  A delivered row replaces all stored rows of its id; of
    several the last in file order counts.  A missing file delivers nothing, a
    malformed one fails the job before anything is written.

    A merge never takes an id away.  So where the stored tables are known to be
    repaired (``stored_is_repaired``), only the delivered rows are checked for
    dangling references, and the result is the same.

    Returns per table: row elements ``delivered`` and ``rejected``, ids
    ``added`` and ``replaced``, merged rows ``deleted`` by the repair, and the
    ``rows`` it has now.
    """
    spark, target = dump_lines.sparkSession, target.rstrip("/")
    parsed = parse_lines(dump_lines, declared_files())
    require_well_formed(parsed, declared_files())
    latest, whole, delivered = {}, {}, {}
    for name in S.TABLE_ORDER:
        delivered[name] = saved(typed_rows(parsed.elements, S.TABLES[name], PLACE, mark_rejected="rejected"), "delivered")
        latest[name] = saved(latest_rows(delivered[name], stored[name]), "latest")
        whole[name] = merged(stored[name], latest[name])
    if stored_is_repaired:
        fixed = integrity.repair(latest, bad=integrity.dangling(whole, children=latest))
        fixed = {name: stored[name].join(latest[name].select("id"), "id", "left_anti").select(*stored[name].columns)
                 .unionByName(df) for name, df in fixed.items()}
    else:
        fixed = integrity.repair(whole)
    paths = write_tables(fixed, f"{target}/tables", mode="error")
    final = {name: spark.read.parquet(path) for name, path in paths.items()}
    broken = integrity.constraint_check(final).where((F.col("kind") == "foreign") & ~F.col("passed")).collect()
    if broken:
        raise LoadRejected("foreign keys fail after repair: " + ", ".join(f"{r.table}.{r.column}" for r in broken))
    write_tables({name: df.where("rejected").drop("rejected") for name, df in delivered.items()}, f"{target}/quarantine",
                 mode="error")
    write_tables({"tag_pair_stats": pairs.tag_pair_stats(final["posts"], final["users"]),
                  "negative_accepted_answers": reports.negative_accepted_answers(final["posts"], final["users"])},
                 f"{target}/reports", mode="error")

    def count(df: DataFrame, name: str, **kinds: Column | int) -> DataFrame:
        return df.select(F.lit(name).alias("table"), *[F.lit(kinds.get(c, 0)).cast("long").alias(c) for c in COUNTS])

    parts = []
    for name in S.TABLE_ORDER:
        before = stored[name].select("id").distinct().withColumn("was", F.lit(1))
        ids = latest[name].select("id").join(before, "id", "left")
        parts += [count(delivered[name], name, delivered=1, rejected=F.col("rejected").cast("long")),
                  count(ids, name, added=F.col("was").isNull().cast("long"), replaced=F.col("was").isNotNull().cast("long")),
                  count(whole[name], name, deleted=1), count(final[name], name, deleted=-1, rows=1)]
    none = spark.createDataFrame([(n,) for n in S.TABLE_ORDER], "table string")  # tables without any rows
    parts.append(none.select("table", *[F.lit(0).cast("long").alias(c) for c in COUNTS]))
    return reduce(DataFrame.unionByName, parts).groupBy("table").agg(*[F.sum(c).alias(c) for c in COUNTS])
