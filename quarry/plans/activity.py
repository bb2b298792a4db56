"""Activity summaries over votes, comments, badges, revisions and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.functions.coerce import canonical_uuid
from quarry.operators.dedup import one_per_id

UP = 2
DOWN = 3
DUPLICATE_LINK = 3


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def post_vote_totals(votes: DataFrame) -> DataFrame:
    """Per voted post: up, down and other votes, each vote id once, and the net."""
    v = one_per_id(votes.select("id", "post_id", "vote_type_id")).where(F.col("post_id").isNotNull())
    t = F.col("vote_type_id")
    agg = v.groupBy("post_id").agg(
        _count_if(t == UP).alias("up_votes"), _count_if(t == DOWN).alias("down_votes"),
        _count_if(t.isNull() | ~t.isin(UP, DOWN)).alias("other_votes"))
    return agg.withColumn("net", F.col("up_votes") - F.col("down_votes"))


def top_voted_questions(posts: DataFrame, votes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` questions with the largest net votes, ties by smaller id."""
    totals = post_vote_totals(votes).select(
        F.col("post_id").alias("question_id"), F.col("up_votes").alias("up"),
        F.col("down_votes").alias("down"))
    q = posts.where(F.col("post_type_id") == 1).select(F.col("id").alias("question_id"), "title")
    j = q.join(totals, "question_id", "left").select(
        "question_id", "title", F.coalesce("up", F.lit(0)).cast("long").alias("up"),
        F.coalesce("down", F.lit(0)).cast("long").alias("down"))
    return (j.withColumn("net", F.col("up") - F.col("down"))
            .orderBy(F.desc("net"), "question_id").limit(k))


def badge_summary(badges: DataFrame) -> DataFrame:
    """Per badge name and class: awards, distinct holders, and whether any is tag based."""
    b = one_per_id(badges.select("id", "user_id", "name", "class", "tag_based"))
    return (b.groupBy("name", "class")
            .agg(F.count(F.lit(1)).alias("awards"), F.countDistinct("user_id").alias("holders"),
                 F.coalesce(F.max("tag_based"), F.lit(False)).alias("tag_based")))


def post_revision_summary(post_history: DataFrame) -> DataFrame:
    """Per post: events, distinct revisions (by canonical guid), editors, first and last time."""
    h = (post_history.where(F.col("post_id").isNotNull())
         .select("post_id", canonical_uuid(F.col("revision_guid")).alias("guid"), "user_id",
                 "creation_date"))
    return h.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("guid").alias("revisions"),
        F.countDistinct("user_id").alias("editors"), F.min("creation_date").alias("first_event"),
        F.max("creation_date").alias("last_event"))


def user_activity(users: DataFrame, posts: DataFrame, comments: DataFrame,
                  badges: DataFrame) -> DataFrame:
    """Per user: questions, answers, distinct comments and distinct badges owned."""
    t = F.col("post_type_id")
    p = (posts.where(F.col("owner_user_id").isNotNull())
         .groupBy(F.col("owner_user_id").alias("user_id"))
         .agg(_count_if(t == 1).alias("questions"), _count_if(t == 2).alias("answers")))
    c = (one_per_id(comments.select("id", "user_id")).where(F.col("user_id").isNotNull())
         .groupBy("user_id").agg(F.count(F.lit(1)).alias("comments")))
    b = (one_per_id(badges.select("id", "user_id")).where(F.col("user_id").isNotNull())
         .groupBy("user_id").agg(F.count(F.lit(1)).alias("badges")))
    u = users.select(F.col("id").alias("user_id"), "display_name", "reputation")
    j = u.join(p, "user_id", "left").join(c, "user_id", "left").join(b, "user_id", "left")
    z = F.lit(0).cast("long")
    return j.select("user_id", "display_name", "reputation",
                    *[F.coalesce(F.col(n).cast("long"), z).alias(n)
                      for n in ("questions", "answers", "comments", "badges")])


def monthly_activity(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Per ``yyyy-MM`` month: new questions, answers, comments and votes."""
    month = F.date_format("creation_date", "yyyy-MM")
    t = F.col("post_type_id")
    p = (posts.where(F.col("creation_date").isNotNull()).groupBy(month.alias("month"))
         .agg(_count_if(t == 1).alias("questions"), _count_if(t == 2).alias("answers"),
              F.lit(0).cast("long").alias("comments"), F.lit(0).cast("long").alias("votes")))
    c = (one_per_id(comments.select("id", "creation_date")).where(F.col("creation_date").isNotNull())
         .groupBy(month.alias("month"))
         .agg(F.lit(0).cast("long").alias("questions"), F.lit(0).cast("long").alias("answers"),
              F.count(F.lit(1)).alias("comments"), F.lit(0).cast("long").alias("votes")))
    v = (one_per_id(votes.select("id", "creation_date")).where(F.col("creation_date").isNotNull())
         .groupBy(month.alias("month"))
         .agg(F.lit(0).cast("long").alias("questions"), F.lit(0).cast("long").alias("answers"),
              F.lit(0).cast("long").alias("comments"), F.count(F.lit(1)).alias("votes")))
    u = p.unionByName(c).unionByName(v)
    out = u.groupBy("month").agg(*[F.sum(n).cast("long").alias(n)
                                   for n in ("questions", "answers", "comments", "votes")])
    return out.where((F.col("questions") + F.col("answers") + F.col("comments") + F.col("votes")) > 0)


def most_linked_questions(post_links: DataFrame, posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` posts that the most distinct other posts link to, split by duplicate links."""
    links = (post_links.where(F.col("post_id") != F.col("related_post_id"))
             .groupBy("related_post_id", "post_id")
             .agg(F.max((F.col("link_type_id") == DUPLICATE_LINK).cast("int")).alias("dup")))
    per_target = links.groupBy(F.col("related_post_id").alias("post_id")).agg(
        F.count(F.lit(1)).alias("linkers"),
        _count_if(F.col("dup") == 1).alias("duplicates"))
    p = posts.select(F.col("id").alias("post_id"), "title")
    return (per_target.join(p, "post_id")
            .select("post_id", "title", "linkers", "duplicates")
            .orderBy(F.desc("linkers"), "post_id").limit(k))


POST_VOTE_TOTALS_SQL = """
WITH v AS (SELECT DISTINCT id, post_id, vote_type_id FROM votes WHERE post_id IS NOT NULL)
SELECT post_id, count(*) FILTER (WHERE vote_type_id = 2) AS up_votes,
       count(*) FILTER (WHERE vote_type_id = 3) AS down_votes,
       count(*) FILTER (WHERE vote_type_id IS NULL OR vote_type_id NOT IN (2, 3)) AS other_votes,
       count(*) FILTER (WHERE vote_type_id = 2) - count(*) FILTER (WHERE vote_type_id = 3) AS net
FROM v GROUP BY post_id
"""

TOP_VOTED_QUESTIONS_SQL = """
WITH v AS (SELECT DISTINCT id, post_id, vote_type_id FROM votes),
t AS (SELECT post_id, count(*) FILTER (WHERE vote_type_id = 2) AS up,
             count(*) FILTER (WHERE vote_type_id = 3) AS down FROM v GROUP BY post_id)
SELECT q.id AS question_id, q.title, coalesce(t.up, 0) AS up, coalesce(t.down, 0) AS down,
       coalesce(t.up, 0) - coalesce(t.down, 0) AS net
FROM posts q LEFT JOIN t ON t.post_id = q.id
WHERE q.post_type_id = 1
ORDER BY net DESC, question_id LIMIT 20
"""

BADGE_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT id, user_id, name, class, tag_based FROM badges)
SELECT name, class, count(*) AS awards, count(DISTINCT user_id) AS holders,
       coalesce(bool_or(tag_based), false) AS tag_based
FROM b GROUP BY name, class
"""

POST_REVISION_SUMMARY_SQL = """
WITH h AS (
    SELECT post_id, user_id, creation_date,
           CASE WHEN regexp_full_match(revision_guid,
                '([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})')
                  OR regexp_full_match(revision_guid,
                '\\{([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})\\}')
                THEN lower(regexp_replace(revision_guid, '[{}-]', '', 'g')) END AS guid
    FROM post_history WHERE post_id IS NOT NULL
)
SELECT post_id, count(*) AS events, count(DISTINCT guid) AS revisions,
       count(DISTINCT user_id) AS editors, min(creation_date) AS first_event,
       max(creation_date) AS last_event
FROM h GROUP BY post_id
"""

USER_ACTIVITY_SQL = """
WITH p AS (SELECT owner_user_id AS uid, count(*) FILTER (WHERE post_type_id = 1) AS questions,
                  count(*) FILTER (WHERE post_type_id = 2) AS answers FROM posts GROUP BY 1),
c AS (SELECT user_id AS uid, count(DISTINCT id) AS comments FROM comments GROUP BY 1),
b AS (SELECT user_id AS uid, count(DISTINCT id) AS badges FROM badges GROUP BY 1)
SELECT u.id AS user_id, u.display_name, u.reputation, coalesce(p.questions, 0) AS questions,
       coalesce(p.answers, 0) AS answers, coalesce(c.comments, 0) AS comments,
       coalesce(b.badges, 0) AS badges
FROM users u LEFT JOIN p ON p.uid = u.id LEFT JOIN c ON c.uid = u.id LEFT JOIN b ON b.uid = u.id
"""

MONTHLY_ACTIVITY_SQL = """
WITH x AS (
    SELECT strftime(creation_date, '%Y-%m') AS month, post_type_id = 1 AS q, post_type_id = 2 AS a,
           NULL::BIGINT AS cid, NULL::BIGINT AS vid FROM posts WHERE creation_date IS NOT NULL
    UNION ALL SELECT strftime(creation_date, '%Y-%m'), false, false, id, NULL FROM comments
      WHERE creation_date IS NOT NULL
    UNION ALL SELECT strftime(creation_date, '%Y-%m'), false, false, NULL, id FROM votes
      WHERE creation_date IS NOT NULL
)
SELECT month, count(*) FILTER (WHERE q) AS questions, count(*) FILTER (WHERE a) AS answers,
       count(DISTINCT cid) AS comments, count(DISTINCT vid) AS votes
FROM x GROUP BY month
HAVING count(*) FILTER (WHERE q) + count(*) FILTER (WHERE a) + count(DISTINCT cid)
       + count(DISTINCT vid) > 0
"""

MOST_LINKED_QUESTIONS_SQL = """
WITH l AS (SELECT related_post_id, post_id, max(CASE WHEN link_type_id = 3 THEN 1 ELSE 0 END) AS dup
           FROM post_links WHERE post_id <> related_post_id
           GROUP BY 1, 2),
t AS (SELECT related_post_id AS post_id,
             count(*) AS linkers,
             count(*) FILTER (WHERE dup = 1) AS duplicates FROM l GROUP BY 1)
SELECT t.post_id, p.title, t.linkers, t.duplicates
FROM t JOIN posts p ON p.id = t.post_id
ORDER BY linkers DESC, post_id LIMIT 20
"""
