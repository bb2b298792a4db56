"""Reports on who asks and answers: experts per tag, retention, answerer ranks and skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.functions.tags import tag_list
from quarry.plans.threads import answers, questions
from quarry.session import saved

DAMPING = 0.85
RANK_CHANGE = 1e-6  # largest relative change of any rank in the last round


def tag_experts(posts: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known users with the highest total answer score for each tag.

    ``tag, place, user_id, display_name, answers, accepted, total_score``; ties
    go to more answers, then to the smaller user id.
    """
    asked = questions(posts).select(F.col("id").alias("parent_id"), "accepted_answer_id",
                                    F.array_distinct(tag_list("tags")).alias("tags"))
    given = answers(posts).where(F.col("owner_user_id").isNotNull()).select("id", "parent_id", "owner_user_id", "score")
    per_user = (given.join(asked, "parent_id")
                .select(F.explode("tags").alias("tag"), F.col("owner_user_id").alias("user_id"), "score",
                        F.coalesce((F.col("id") == F.col("accepted_answer_id")).cast("int"), F.lit(0)).alias("hit"))
                .groupBy("tag", "user_id")
                .agg(F.count(F.lit(1)).alias("answers"), F.sum("hit").alias("accepted"),
                     F.coalesce(F.sum("score"), F.lit(0)).alias("total_score")))
    best = Window.partitionBy("tag").orderBy(F.desc("total_score"), F.desc("answers"), "user_id")
    names = users.select(F.col("id").alias("user_id"), "display_name")
    return (per_user.join(names.select("user_id"), "user_id", "left_semi")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
            .join(names, "user_id")
            .select("tag", "place", "user_id", "display_name", "answers", "accepted", "total_score"))


def _month(time: Column) -> Column:
    """Calendar months since year 0, from the wall-clock time."""
    return F.year(time) * 12 + F.month(time) - 1


def user_retention(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Users of each sign-up month who post or comment in each later month.

    ``cohort`` ('yyyy-MM'), ``months_since, cohort_size, active, share``.
    """
    people = users.select(F.col("id").alias("user_id"), _month(F.col("creation_date")).alias("joined"))
    sizes = people.groupBy("joined").agg(F.count(F.lit(1)).alias("cohort_size"))
    acts = (posts.where(F.col("post_type_id").isin(1, 2)).select(F.col("owner_user_id").alias("user_id"), "creation_date")
            .unionByName(comments.select("user_id", "creation_date")))
    months = acts.where(F.col("user_id").isNotNull()).select("user_id", _month(F.col("creation_date")).alias("month")).distinct()
    active = (months.join(people, "user_id").where(F.col("month") >= F.col("joined"))
              .groupBy("joined", (F.col("month") - F.col("joined")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    name = F.format_string("%04d-%02d", F.floor(F.col("joined") / 12), F.col("joined") % 12 + 1)
    return (active.join(sizes, "joined")
            .select(name.alias("cohort"), F.col("months_since").cast("int").alias("months_since"), "cohort_size",
                    "active", (F.col("active") / F.col("cohort_size")).alias("share")))


def answer_skew(posts: DataFrame, users: DataFrame) -> DataFrame:
    """How answers gather on single authors and single questions.

    ``kind`` ('author' or 'question'), ``key_id, answers, share, matched``:
    ``matched`` tells whether a join on that key finds its user or question.
    """
    given = posts.where(F.col("post_type_id") == 2)
    total = given.count()

    def grouped(kind: str, column: str, partners: DataFrame) -> DataFrame:
        known = partners.select(F.col("id").alias("key_id"), F.lit(True).alias("found")).distinct()
        return (given.groupBy(F.col(column).alias("key_id")).agg(F.count(F.lit(1)).alias("answers"))
                .join(known, "key_id", "left")
                .select(F.lit(kind).alias("kind"), "key_id", "answers", (F.col("answers") / total).alias("share"),
                        F.coalesce("found", F.lit(False)).alias("matched")))

    return grouped("author", "owner_user_id", users).unionByName(grouped("question", "parent_id", questions(posts)))


def answerer_rank(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Rank users by whose questions they answer: ``user_id, answers, rank``.

    Each answer is a link from the asker to the answerer, and rank flows along
    links as in PageRank with damping 0.85.  Rounds go on until no rank changes
    by more than a millionth of itself, whatever the size of the graph.
    """
    known = users.select(F.col("id").alias("user_id")).distinct()
    asked = questions(posts).select(F.col("id").alias("parent_id"), F.col("owner_user_id").alias("asker"))
    links = (answers(posts).select("parent_id", F.col("owner_user_id").alias("answerer")).join(asked, "parent_id")
             .where(F.col("asker") != F.col("answerer"))
             .groupBy("asker", "answerer").agg(F.count(F.lit(1)).alias("n"))
             .join(known.withColumnRenamed("user_id", "asker"), "asker", "left_semi")
             .join(known.withColumnRenamed("user_id", "answerer"), "answerer", "left_semi"))
    links = saved(links, "links")
    ends = (links.select(F.col("asker").alias("user_id"), F.col("n").alias("out"), F.lit(0).cast("long").alias("answers"))
            .unionByName(links.select(F.col("answerer").alias("user_id"), F.lit(0).cast("long").alias("out"),
                                      F.col("n").alias("answers")))
            .groupBy("user_id").agg(F.sum("out").alias("out"), F.sum("answers").alias("answers")))
    ranks = saved(ends.withColumn("rank", F.lit(1.0)).withColumn("before", F.lit(0.0)), "ranks")
    count = ranks.count()
    while count:
        change, resting = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank")),
                                           F.sum(F.when(F.col("out") == 0, F.col("rank")).otherwise(0.0))).first()
        if change <= RANK_CHANGE:
            break
        sent = ranks.where("out > 0").select(F.col("user_id").alias("asker"), (F.col("rank") / F.col("out")).alias("each"))
        got = (links.join(sent, "asker").groupBy(F.col("answerer").alias("user_id"))
               .agg(F.sum(F.col("n") * F.col("each")).alias("got")))
        flow = F.coalesce("got", F.lit(0.0)) + resting / count
        ranks = saved(ranks.join(got, "user_id", "left")
                      .select("user_id", "out", "answers", (1 - DAMPING + DAMPING * flow).alias("rank"),
                              F.col("rank").alias("before")), "ranks")
    return ranks.select("user_id", "answers", (F.col("rank") / count if count else F.col("rank")).alias("rank"))


# Reference SQL (DuckDB dialect, tables as views under their names); tests compare the jobs with it.
_QUESTION_TAGS_SQL = """
SELECT id, accepted_answer_id, unnest(list_distinct(CASE WHEN trim(tags, '|') = '' THEN []::VARCHAR[]
                                                         ELSE string_split(trim(tags, '|'), '|') END)) AS tag
FROM posts WHERE post_type_id = 1
"""

TAG_EXPERTS_SQL = f"""
WITH q AS ({_QUESTION_TAGS_SQL}),
s AS (SELECT q.tag, a.owner_user_id AS user_id, count(*) AS answers,
             count(*) FILTER (WHERE a.id = q.accepted_answer_id) AS accepted, coalesce(sum(a.score), 0) AS total_score
      FROM posts a JOIN q ON a.parent_id = q.id WHERE a.post_type_id = 2 GROUP BY 1, 2),
r AS (SELECT s.*, u.display_name, row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, answers DESC, user_id) AS place
      FROM s JOIN users u ON u.id = s.user_id)
SELECT tag, place::INT AS place, user_id, display_name, answers, accepted, total_score::BIGINT AS total_score
FROM r WHERE place <= 10
"""

USER_RETENTION_SQL = """
WITH u AS (SELECT id, date_trunc('month', creation_date) AS joined FROM users),
a AS (SELECT owner_user_id AS id, date_trunc('month', creation_date) AS month FROM posts WHERE post_type_id IN (1, 2)
      UNION SELECT user_id, date_trunc('month', creation_date) FROM comments),
n AS (SELECT joined, count(*) AS size FROM u GROUP BY 1)
SELECT strftime(u.joined, '%Y-%m') AS cohort, date_diff('month', u.joined, a.month)::INT AS months_since,
       n.size AS cohort_size, count(*) AS active, count(*) / n.size AS share
FROM a JOIN u USING (id) JOIN n USING (joined) WHERE a.month >= u.joined GROUP BY u.joined, a.month, n.size
"""

ANSWER_SKEW_SQL = """
WITH a AS (SELECT owner_user_id, parent_id FROM posts WHERE post_type_id = 2), n AS (SELECT count(*) AS n FROM a),
g AS (SELECT 'author' AS kind, owner_user_id AS key_id, count(*) AS answers,
             coalesce(owner_user_id IN (SELECT id FROM users), false) AS matched FROM a GROUP BY owner_user_id
      UNION ALL SELECT 'question', parent_id, count(*),
             coalesce(parent_id IN (SELECT id FROM posts WHERE post_type_id = 1), false) FROM a GROUP BY parent_id)
SELECT kind, key_id, answers, answers / n.n AS share, matched FROM g, n
"""
