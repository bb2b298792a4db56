"""A topic cut out of an archive."""

import pytest
from pyspark.sql import functions as F

from conftest import rows
from quarry import jobs
from quarry.operators import integrity
from quarry.plans import topic
from quarry.schema import TABLES
from quarry.session import new_dir


def made_up(spark, **tables):
    """Tables with the given rows; columns that a row does not name are NULL."""
    def table(name, spec):
        given = tables.get(name, [])
        return spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in given], spec.stored())

    return {name: table(name, spec) for name, spec in TABLES.items()}


def test_rows_are_kept_for_those_that_refer_to_them(spark):
    # A made-up archive: question 1 has the topic; 2 accepts an answer of 4, which accepts one of 6.
    tables = made_up(
        spark,
        users=[{"id": i} for i in range(1, 9)],
        posts=[{"id": 1, "post_type_id": 1, "tags": "|sql|index|", "accepted_answer_id": 3, "owner_user_id": 1},
               {"id": 2, "post_type_id": 2, "parent_id": 1, "owner_user_id": 2},
               {"id": 3, "post_type_id": 2, "parent_id": 4, "owner_user_id": 3},
               {"id": 4, "post_type_id": 1, "tags": "|sqlite|", "accepted_answer_id": 5, "last_editor_user_id": 4},
               {"id": 5, "post_type_id": 2, "parent_id": 6}, {"id": 6, "post_type_id": 1, "tags": None},
               {"id": 7, "post_type_id": 2, "parent_id": 4, "owner_user_id": 7}, {"id": 8, "post_type_id": 5, "owner_user_id": 5}],
        tags=[{"id": 1, "tag_name": "sql"}, {"id": 2, "tag_name": "index", "wiki_post_id": 8}, {"id": 3, "tag_name": "sqlite"}],
        votes=[{"id": 1, "post_id": 2}, {"id": 1, "post_id": 2}, {"id": 2, "post_id": 3}, {"id": 3}],
        comments=[{"id": 1, "post_id": 1, "user_id": 6}, {"id": 2, "post_id": 4, "user_id": 7}],
        post_history=[{"id": 1, "post_id": 7, "user_id": 8}],
        post_links=[{"id": 1, "post_id": 1, "related_post_id": 2}, {"id": 2, "post_id": 1, "related_post_id": 4}],
        badges=[{"id": 1, "user_id": 5}, {"id": 2, "user_id": 7}, {"id": 3}])
    target = new_dir(spark, "topic")
    found = sorted(rows(topic.topic_archive(tables, "sql", target)))
    wanted = {"users": [1, 2, 3, 4, 5, 6], "posts": [1, 2, 3, 4, 5, 6, 8], "tags": [1, 2], "votes": [1, 1],
              "comments": [1], "post_history": [], "post_links": [1], "badges": [1]}
    assert found == sorted((name, i) for name, ids in wanted.items() for i in ids)
    back = spark.read.parquet(f"{target}/posts.parquet")
    assert back.columns == tables["posts"].columns
    assert sorted(rows(back), key=repr) == sorted(rows(tables["posts"].where("id <> 7")), key=repr)


def test_a_tag_that_no_question_carries(spark, data_root):
    assert rows(jobs.topic_archive(spark, f"{data_root}/sf0.001", "no such tag")) == []


def test_tables_that_were_not_repaired_are_refused(spark):
    tables = made_up(spark, posts=[{"id": 1, "post_type_id": 1, "tags": "|sql|", "owner_user_id": 99}])
    with pytest.raises(ValueError, match="posts.owner_user_id"):
        topic.topic_archive(tables, "sql", new_dir(spark, "topic"))


def test_the_topic_of_a_topic_archive_is_itself(spark, data_root):
    tables = integrity.repair(jobs.all_tables(spark, f"{data_root}/sf0.001"))
    first, second = new_dir(spark, "topic"), new_dir(spark, "topic")
    once = topic.topic_archive(tables, "postgresql", first)
    again = topic.topic_archive(jobs.all_tables(spark, first), "postgresql", second)
    assert once.where(F.col("table") == "posts").count() > 0
    assert sorted(rows(once)) == sorted(rows(again))
