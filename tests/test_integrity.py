"""Repair rules, key checks and their invariants."""

import pytest
from pyspark.sql import functions as F

from conftest import rows
from quarry import jobs
from quarry.operators import integrity
from quarry.schema import Reference


def test_comment_rules_by_hand(spark):
    comments = spark.createDataFrame([(1, 10, 1), (2, None, None), (3, 777, 1), (4, 10, 99), (5, 777, 99),
                                      (6, 51, None)], "id long, post_id long, user_id long")
    posts = spark.createDataFrame([(10,), (51,), (51,)], "id long")
    users = spark.createDataFrame([(1,), (2,)], "id long")
    tables = {"comments": comments, "posts": posts, "users": users}
    kept = sorted(r.id for r in integrity.repair_table("comments", tables).collect())
    assert kept == [1, 2, 6]


def test_set_null_keeps_rows(spark):
    posts = spark.createDataFrame([(10, None, 999, 1), (11, 10, None, 99), (51, 888, None, 1)],
                                  "id long, parent_id long, accepted_answer_id long, owner_user_id long")
    users = spark.createDataFrame([(1,)], "id long")
    tables = {"posts": posts.withColumn("last_editor_user_id", F.lit(None).cast("long")), "users": users}
    out = {r.id: r for r in integrity.repair_table("posts", tables).collect()}
    assert out[10].accepted_answer_id is None and out[11].owner_user_id is None
    assert out[51].parent_id is None and out[11].parent_id == 10


def test_rule_sets_deleting_parents_are_rejected():
    with pytest.raises(ValueError):
        integrity.check_rules([Reference("posts", "parent_id", "posts", Reference.DELETE)])


def test_repair_is_idempotent_and_passes_constraints(spark, sf01):
    tables = jobs.all_tables(spark, sf01)
    once = {n: df.cache() for n, df in integrity.repair(tables).items()}
    twice = integrity.repair(once)
    for name in once:
        assert sorted(map(repr, rows(once[name]))) == sorted(map(repr, rows(twice[name])))
    assert once["posts"].count() == tables["posts"].count()
    assert once["users"].count() == tables["users"].count()
    foreign = integrity.constraint_check(once).where(F.col("kind") == "foreign")
    assert foreign.where(~F.col("passed")).count() == 0


def test_orphan_counts_agree(spark, sf01):
    tables = jobs.all_tables(spark, sf01)
    hits = {(r.table, r.column): r.dangling for r in integrity.rule_hits(tables).collect()}
    listed = {(r.table, r.column): r.n for r in integrity.orphan_references(tables)
              .groupBy("table", "column").agg(F.count("*").alias("n")).collect()}
    assert {k: v for k, v in hits.items() if v} == listed


def test_primary_keys(spark):
    t = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id long")
    tables = {n: t for n in ["users", "posts", "tags", "votes", "badges", "post_history", "post_links",
                             "comments"]}
    got = rows(integrity.primary_key_check(tables).where(F.col("table") == "users"))
    assert sorted(got, key=repr) == sorted([("users", 1, 2), ("users", None, 2)], key=repr)
    check = {r.table: r.violations for r in integrity.constraint_check(tables, rules=[]).collect()}
    assert check["users"] == 3


def test_repair_preview_lists_every_hit(spark, sf01):
    from quarry import jobs

    hits = {(r.table, r.column): r.dangling for r in jobs.repair_dump(spark, sf01).collect()}
    found = jobs.repair_dump_dry_run(spark, sf01).collect()
    assert {(r.table, r.column): r.dangling for r in found} == hits and len(hits) == 14
    assert len(found) == sum(max(n, 1) for n in hits.values())


def test_repair_does_not_shuffle_bodies_for_a_few_dangling_values(spark, sf01):
    from quarry import jobs

    tables = jobs.all_tables(spark, sf01)
    small = integrity.repair_table("posts", tables)
    assert "hashpartitioning" not in small._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = integrity.repair_table("posts", tables)
        assert sorted(rows(large), key=repr) == sorted(rows(small), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_all_constraints_take_one_scan_per_table(spark, sf01):
    from quarry import jobs

    plan = jobs.constraint_check(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 8 and plan.count("Exchange ") == 2
