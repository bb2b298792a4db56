"""Tag pair reports on a hand-worked thread and the laws between them."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import rows
from quarry import jobs
from quarry.plans import pairs

POSTS_SCHEMA = ("id long, post_type_id short, parent_id long, accepted_answer_id long, "
                "creation_date timestamp_ntz, score int, owner_user_id long, tags string")
T0 = datetime(2024, 1, 1)

# A made-up thread: id, type, parent, accepted, hours after T0, score, owner, tags
THREAD = [
    (10, 1, None, 11, 0, 5, 1, "|postgresql|index|json|"),
    (11, 2, 10, None, 1, -2, 1, None),
    (12, 2, 10, None, 2, 3, 2, None),
    (13, 2, 10, None, 3, 0, 1, None),
    (14, 2, 10, None, 4.5, 1, 2, None),
    (15, 2, 10, None, 9, 1, 99, None),
    (20, 1, None, 21, 0, 1, 1, "|index|postgresql|"),
    (21, 2, 20, None, -1, 0, 3, None),
    (30, 1, None, 31, 0, 1, 2, "|postgresql-9.4|index|"),
    (31, 2, 30, None, 1, -5, None, None),
    (32, 2, 30, None, 2, 1, 1, None),
    (40, 1, None, 999, 0, 1, 2, "|postgresql|vacuum|"),
    (41, 2, 40, None, 1, -1, 1, None),
    (42, 2, 40, None, 1, 1, 1, None),
    (43, 2, 40, None, 1, 1, 2, None),
    (51, 2, 888, None, 1, -9, 1, None),
]


@pytest.fixture()
def thread(spark):
    posts = spark.createDataFrame(
        [(i, t, p, a, T0 + timedelta(hours=h), s, o, g) for i, t, p, a, h, s, o, g in THREAD], POSTS_SCHEMA)
    users = spark.createDataFrame([(1, 100, "ann"), (2, 201, "bo"), (3, None, "cy")],
                                  "id long, reputation int, display_name string")
    return posts, users


def test_pair_report_by_hand(thread):
    posts, users = thread
    assert rows(pairs.tag_pair_stats(posts, users)) == [
        ("index", "postgresql", 5, 1.90, 151),
        ("index", "json", 4, 2.63, 151),
        ("json", "postgresql", 4, 2.63, 151),
    ]
    # Ties at the cut are broken by tag1, then tag2.
    assert rows(pairs.tag_pair_stats(posts, users, k=2)) == [
        ("index", "postgresql", 5, 1.90, 151), ("index", "json", 4, 2.63, 151)]


def test_repeated_tag_counts_twice_and_empty_lists(spark, thread):
    posts, users = thread
    extra = spark.createDataFrame(
        [(60, 1, None, None, T0, 1, 1, "|postgresql|a|a|"), (61, 2, 60, None, T0, 1, 1, None),
         (62, 1, None, None, T0, 1, 1, "||"), (63, 2, 62, None, T0, 1, 1, None)], POSTS_SCHEMA)
    got = {(r.tag1, r.tag2): r.pair_count for r in pairs.tag_pair_groups(posts.unionByName(extra), users)
           .collect()}
    assert got[("a", "postgresql")] == 2


def test_preaggregated_topics_equal_direct_report(spark, sf01):
    posts = spark.read.parquet(f"{sf01}/posts.parquet")
    users = spark.read.parquet(f"{sf01}/users.parquet")
    totals = pairs.pair_totals(posts, users).cache()
    for topic in ["postgresql", "index", "mysql", "PostgreSQL", "no-such-tag"]:
        assert rows(pairs.topic_pair_report(totals, topic)) == rows(pairs.tag_pair_stats(posts, users, topic))


def test_year_split_sums_to_groups(spark, sf01):
    posts = spark.read.parquet(f"{sf01}/posts.parquet")
    users = spark.read.parquet(f"{sf01}/users.parquet")
    by_year = pairs.tag_pair_stats_by_year(posts, users, min_count=1)
    summed = {(r.tag1, r.tag2): r.n for r in by_year.groupBy("tag1", "tag2").agg(F.sum("pair_count").alias("n"))
              .collect()}
    groups = {(r.tag1, r.tag2): r.pair_count for r in pairs.tag_pair_groups(posts, users).collect()}
    assert summed == groups


def test_answer_rows_aggregate_to_groups(spark, sf01):
    detail = jobs.answer_tag_pairs(spark, sf01)
    counts = {(r.tag1, r.tag2): r.n for r in detail.groupBy("tag1", "tag2").agg(F.count("*").alias("n")).collect()}
    groups = {(r.tag1, r.tag2): r.pair_count for r in jobs.tag_pair_groups(spark, sf01).collect()}
    assert counts == groups


def test_whole_tag_questions_are_substring_questions(spark, sf01):
    whole = {r.question_id for r in jobs.topic_questions(spark, sf01).collect()}
    sub = {r.question_id for r in jobs.topic_questions_substring(spark, sf01).collect()}
    assert whole < sub
