"""One topic cut out of an archive as a smaller archive of its own."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from quarry.functions.tags import tag_list
from quarry.operators import integrity
from quarry.plans.pairs import ANSWER, topic_questions
from quarry.plans.repair import write_tables
from quarry.schema import REFERENCES, TABLE_ORDER
from quarry.session import saved


def _referred(tables: Mapping[str, DataFrame], parent: str) -> DataFrame:
    """``id`` of every row of ``parent`` that a row of ``tables`` refers to, each once."""
    parts = []
    for name, df in tables.items():
        columns = [r.column for r in REFERENCES if r.table == name and r.parent == parent]
        if columns:
            parts.append(df.select(F.explode(F.array(*[F.col(c).cast("long") for c in columns])).alias("id")))
    return reduce(DataFrame.unionByName, parts).where(F.col("id").isNotNull()).distinct()


def _with_ancestors(found: DataFrame, posts: DataFrame) -> DataFrame:
    """``found`` and every post that one of them refers to, directly or through other posts.

    Each round follows the references of the posts that the last one added, so
    there are as many rounds as the longest chain has links.
    """
    columns = [r.column for r in REFERENCES if r.table == r.parent == "posts"]
    links = saved(posts.select("id", F.explode(F.array(*columns)).alias("to"))
                  .where(F.col("to").isNotNull() & (F.col("to") != F.col("id"))), "post-references")
    reached = [found]
    while not reached[-1].isEmpty():
        step = links.join(reached[-1], "id", "left_semi").select(F.col("to").alias("id")).distinct()
        known = reduce(DataFrame.unionByName, reached)
        reached.append(saved(step.join(known, "id", "left_anti"), "topic-posts"))
    return reduce(DataFrame.unionByName, reached)


def topic_archive(tables: Mapping[str, DataFrame], tag: str, target: str) -> DataFrame:
    """Write the part of the archive about ``tag`` below ``target``; returns ``table, id`` of its rows.

    It holds the questions that carry the tag, their answers, the votes,
    comments and revisions of both, the links among them and the tags of these
    questions.  To these come all rows that they refer to, however indirectly,
    and the badges of every user.  Rows are unchanged and repeated rows stay
    repeated; posts or users that share an id are kept or left out together.
    A tag without questions gives eight empty tables.

    ``tables`` must be repaired: a reference that dangles there would dangle
    here, and fails the job once the tables are written.

    The wide tables are only filtered by stored sets of ids.  A small set is
    broadcast; where a large one makes Spark shuffle, a post with very many
    votes can still be split over tasks, as the join only filters.
    """
    posts = tables["posts"]
    questions = saved(topic_questions(posts, tag).select(F.col("question_id").alias("id"), "tags"), "topic-questions")
    answers = (posts.where(F.col("post_type_id") == ANSWER).select("id", "parent_id")
               .join(questions.select(F.col("id").alias("parent_id")), "parent_id", "left_semi"))
    seeds = saved(questions.select("id").unionByName(answers.select("id")).distinct(), "topic-posts")

    def about(name: str, *columns: str) -> DataFrame:
        return reduce(lambda df, c: df.join(seeds.withColumnRenamed("id", c), c, "left_semi"), columns, tables[name])

    used = questions.select(F.explode(tag_list("tags")).alias("tag_name")).distinct()
    kept = {"votes": about("votes", "post_id"), "comments": about("comments", "post_id"),
            "post_history": about("post_history", "post_id"), "post_links": about("post_links", "post_id", "related_post_id"),
            "tags": tables["tags"].join(used, "tag_name", "left_semi")}
    final = _written(kept, tables, target)
    described = _referred({"tags": final["tags"]}, "posts").join(seeds, "id", "left_anti")
    found = _with_ancestors(saved(seeds.unionByName(described), "topic-posts"), posts)
    final |= _written({"posts": posts.join(found, "id", "left_semi")}, tables, target)
    people = saved(_referred(final, "users"), "topic-users")
    final |= _written({"users": tables["users"].join(people, "id", "left_semi"),
                       "badges": tables["badges"].join(people.withColumnRenamed("id", "user_id"), "user_id", "left_semi")},
                      tables, target)
    broken = integrity.constraint_check(final).where((F.col("kind") == "foreign") & ~F.col("passed")).collect()
    if broken:
        raise ValueError("the archive was not repaired: " + ", ".join(f"{r.table}.{r.column}" for r in broken))
    return reduce(DataFrame.unionByName, [final[n].select(F.lit(n).alias("table"), F.col("id").cast("long").alias("id"))
                                          for n in TABLE_ORDER])


def _written(parts: Mapping[str, DataFrame], tables: Mapping[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """``parts`` written with the columns in the order of ``tables``, and read back."""
    paths = write_tables({n: df.select(*tables[n].columns) for n, df in parts.items()}, target, mode="error")
    return {n: parts[n].sparkSession.read.schema(tables[n].schema).parquet(path) for n, path in paths.items()}


# Reference SQL (DuckDB dialect) on the unrepaired tables; tests compare the job with it.
def _rows_sql(name: str, where: str) -> str:
    return f"SELECT '{name}' AS \"table\", id FROM fixed_{name} WHERE {where}"


_FIXED = {"users": "SELECT * FROM users", "posts": integrity.REPAIRED_POSTS_SQL, "tags": integrity.REPAIRED_TAGS_SQL,
          "votes": integrity.REPAIRED_VOTES_SQL, "badges": integrity.REPAIRED_BADGES_SQL,
          "post_history": integrity.REPAIRED_POST_HISTORY_SQL, "post_links": integrity.REPAIRED_POST_LINKS_SQL,
          "comments": integrity.REPAIRED_COMMENTS_SQL}
TOPIC_ARCHIVE_SQL = f"""
WITH RECURSIVE {", ".join(f"fixed_{n} AS MATERIALIZED ({sql})" for n, sql in _FIXED.items())},
question AS (SELECT id, tags FROM fixed_posts WHERE post_type_id = 1 AND contains(tags, '|postgresql|')),
seed AS (SELECT id FROM question UNION
         SELECT id FROM fixed_posts WHERE post_type_id = 2 AND parent_id IN (SELECT id FROM question)),
topic_tag AS (SELECT * FROM fixed_tags WHERE tag_name IN
              (SELECT unnest(string_split(trim(tags, '|'), '|')) FROM question WHERE trim(tags, '|') <> '')),
reference AS (SELECT id, parent_id AS target FROM fixed_posts UNION SELECT id, accepted_answer_id FROM fixed_posts),
post AS (SELECT id FROM seed UNION SELECT excerpt_post_id FROM topic_tag UNION SELECT wiki_post_id FROM topic_tag
         UNION SELECT target FROM post JOIN reference USING (id)),
person AS (SELECT owner_user_id AS id FROM fixed_posts WHERE id IN (FROM post)
           UNION SELECT last_editor_user_id FROM fixed_posts WHERE id IN (FROM post)
           UNION SELECT user_id FROM fixed_comments WHERE post_id IN (FROM seed)
           UNION SELECT user_id FROM fixed_post_history WHERE post_id IN (FROM seed))
{" UNION ALL ".join([
    _rows_sql("users", "id IN (FROM person)"), _rows_sql("posts", "id IN (FROM post)"),
    "SELECT 'tags', id FROM topic_tag", _rows_sql("badges", "user_id IN (FROM person)"),
    _rows_sql("post_links", "post_id IN (FROM seed) AND related_post_id IN (FROM seed)"),
    *[_rows_sql(n, "post_id IN (FROM seed)") for n in ("votes", "comments", "post_history")]])}
"""
