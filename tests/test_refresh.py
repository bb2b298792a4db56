"""A delivery merged into stored tables, with rejected rows and repair."""

from collections import Counter

from quarry import jobs, schema as S
from quarry.operators import integrity
from quarry.plans import refresh
from quarry.session import new_dir, read_table
from quarry.sources import typed_load


def contents(tables):
    return {n: Counter(map(str, df.collect())) for n, df in tables.items()}


def tables_at(spark, target):
    return {n: spark.read.parquet(f"{target}/tables/{n}.parquet") for n in S.TABLE_ORDER}


def test_refresh_counts_and_repeats(spark, data_root):
    folder = f"{data_root}/sf0.001"
    stored, lines = jobs.all_tables(spark, folder), read_table(spark, folder, "dump_lines")
    first, second, third = (new_dir(spark, "refreshed") for _ in range(3))
    report = {r.table: r for r in refresh.refresh_archive(stored, lines, first).collect()}
    assert set(report) == set(S.TABLE_ORDER)
    bad = Counter((r.table, r.id) for r in typed_load.domain_violations(lines).collect())
    final = tables_at(spark, first)
    for name, r in report.items():
        rows = typed_load.typed_load(lines, name).collect()
        label = S.TABLES[name].label
        clean = {x.id for x in rows if x.id is not None and (label, x.id) not in bad}
        before = Counter(x.id for x in stored[name].select("id").collect())
        assert r.delivered == len(rows) and r.rejected >= sum(x.id is None for x in rows)
        assert clean <= {x.id for x in rows} and r.added + r.replaced >= len(clean)
        assert r.rows == final[name].count()
        assert r.rows + r.deleted == sum(n for i, n in before.items() if i not in clean) + len(clean)
        assert spark.read.parquet(f"{first}/quarantine/{name}.parquet").count() == r.rejected
    assert integrity.constraint_check(final).where("kind = 'foreign' and not passed").isEmpty()
    # The same delivery again changes nothing, whether all references are checked or only the delivered ones.
    refresh.refresh_archive(final, lines, second).collect()
    refresh.refresh_archive(final, lines, third, stored_is_repaired=True).collect()
    assert contents(tables_at(spark, second)) == contents(tables_at(spark, third)) == contents(final)
