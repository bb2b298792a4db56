"""Tag pair reports around one topic tag.

For the answered questions that carry a topic tag, every answer counts once
for every ordered pair of tags on its question, with the hours from question
to answer and the answerer's reputation.  The grain is answer x tag pair.

Where the measures allow it, answers are reduced to one row per question
(count, exact sum of answer times, sum of reputations) before its tag pairs are
generated.  ``tag_pair_stats`` generates them per answer instead, in the stage
that reads the answers, which saves a shuffle for the few questions of one
topic.  Partial aggregation absorbs a hot question or a prolific answerer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.functions import measures as M
from quarry.functions.tags import has_tag_substring, has_whole_tag, ordered_pairs, tag_list
from quarry.session import saved

QUESTION = 1
ANSWER = 2


def _epoch_micros(c):
    return M.epoch_micros(c)


def topic_questions(posts: DataFrame, tag: str = "postgresql") -> DataFrame:
    """Questions whose pipe-wrapped tag text contains ``|tag|`` (case-sensitive)."""
    return (posts.where((F.col("post_type_id") == QUESTION) & has_whole_tag("tags", tag))
            .select(F.col("id").alias("question_id"), "creation_date", "tags"))


def topic_questions_substring(posts: DataFrame, tag: str = "postgresql") -> DataFrame:
    """Questions whose tag text contains ``tag`` anywhere, so versioned tags match too."""
    return (posts.where((F.col("post_type_id") == QUESTION) & has_tag_substring("tags", tag))
            .select(F.col("id").alias("question_id"), "accepted_answer_id", "tags"))


def answers_with_authors(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Answers whose owner is a known user, with that user's reputation."""
    answers = posts.where((F.col("post_type_id") == ANSWER) & F.col("owner_user_id").isNotNull())
    authors = users.select(F.col("id").alias("owner_user_id"), "reputation")
    return (answers.join(authors, "owner_user_id", "inner")
            .select(F.col("id").alias("answer_id"), "parent_id", "creation_date",
                    "owner_user_id", "reputation"))


def question_answer_delays(posts: DataFrame, tag: str = "postgresql") -> DataFrame:
    """Every answer of a topic question with signed hours from question to answer."""
    q = topic_questions(posts, tag).select("question_id", F.col("creation_date").alias("q_date"))
    a = (posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull())
         .select(F.col("parent_id").alias("question_id"), F.col("id").alias("answer_id"),
                 F.col("creation_date").alias("a_date")))
    return (a.join(q, "question_id")
            .select("question_id", "answer_id",
                    M.hours_between(F.col("q_date"), F.col("a_date")).alias("hours_to_answer")))


def answer_tag_pairs(posts: DataFrame, users: DataFrame, tag: str = "postgresql") -> DataFrame:
    """Per-answer rows behind the pair report: one per answer and ordered tag pair."""
    q = topic_questions(posts, tag).select(
        "question_id", F.col("creation_date").alias("q_date"),
        ordered_pairs(tag_list("tags")).alias("pairs"))
    a = answers_with_authors(posts, users).select(
        "answer_id", F.col("parent_id").alias("question_id"),
        F.col("creation_date").alias("a_date"), "reputation")
    return (a.join(q, "question_id")
            .select("answer_id", "question_id", F.explode("pairs").alias("p"),
                    M.hours_between(F.col("q_date"), F.col("a_date")).alias("hours_to_answer"),
                    "reputation")
            .select("answer_id", "question_id", F.col("p.tag1").alias("tag1"),
                    F.col("p.tag2").alias("tag2"), "hours_to_answer", "reputation"))


def _answer_totals(posts: DataFrame, users: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per question in ``questions`` that has answers by known users.

    ``n`` answers, ``a_micros``/``a_n`` the exact sum and count of dated answer
    times, ``rep_sum``/``rep_n`` the sum and count of non-NULL reputations.
    """
    answers = (posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull()
                           & F.col("owner_user_id").isNotNull())
               .select(F.col("parent_id").alias("question_id"), "owner_user_id",
                       F.col("creation_date").alias("a_date")))
    # Keep only answers of the selected questions before touching users.
    answers = answers.join(questions.select("question_id"), "question_id", "left_semi")
    authors = users.select(F.col("id").alias("owner_user_id"), "reputation")
    answers = answers.join(authors, "owner_user_id", "inner")
    return (answers.groupBy("question_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(_epoch_micros(F.col("a_date")).cast(M.BIG)).alias("a_micros"),
                 F.count("a_date").alias("a_n"),
                 F.sum(F.col("reputation").cast("long")).alias("rep_sum"),
                 F.count("reputation").alias("rep_n")))


def _question_totals(posts: DataFrame, users: DataFrame, questions: DataFrame) -> DataFrame:
    """Per answered question: answer count, exact delay sum and reputation sum."""
    totals = _answer_totals(posts, users, questions)
    q = questions.select("question_id", "q_date", "tags")
    j = totals.join(q, "question_id")
    dated = F.col("q_date").isNotNull()
    delay_n = F.when(dated, F.col("a_n")).otherwise(F.lit(0).cast("long"))
    delay_sum = F.when(dated & (F.col("a_n") > 0),
                       F.col("a_micros") - F.col("a_n").cast(M.BIG)
                       * _epoch_micros(F.col("q_date")).cast(M.BIG))
    return j.select("question_id", "q_date", "tags", "n",
                    delay_sum.cast(M.BIG).alias("delay_sum"), delay_n.alias("delay_n"),
                    "rep_sum", "rep_n")


def _pair_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.sum("n").alias("pair_count"),
                 F.sum("delay_sum").cast(M.BIG).alias("delay_micros_sum"),
                 F.sum("delay_n").alias("delay_n"),
                 F.sum("rep_sum").alias("reputation_sum"),
                 F.sum("rep_n").alias("reputation_n")))


def _with_means(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys, F.col("pair_count").cast("long").alias("pair_count"),
        M.round_mean_hours(F.col("delay_micros_sum"), F.col("delay_n")).alias("avg_hours_to_answer"),
        M.round_mean_int(F.col("reputation_sum"), F.col("reputation_n")).alias("avg_user_reputation"))


def _topic_pair_sums(posts: DataFrame, users: DataFrame, tag: str, by_year: bool = False) -> DataFrame:
    """Exact per-pair sums for one topic, in a single shuffle.

    Answers of topic questions are joined to their question (bringing its
    time and tag list) and to their author, each answer's pairs are
    generated in the same stage, and partial aggregation collapses them per
    pair before the only exchange.  Hot questions and prolific authors are
    handled by broadcast or, for large inputs, by adaptive skew-join
    splitting; hot pairs are absorbed by the partial aggregate.
    """
    questions = topic_questions(posts, tag).select(
        "question_id", F.col("creation_date").alias("q_date"), "tags")
    if by_year:
        questions = questions.where(F.col("q_date").isNotNull())
    answers = (posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull()
                           & F.col("owner_user_id").isNotNull())
               .select(F.col("parent_id").alias("question_id"), "owner_user_id",
                       F.col("creation_date").alias("a_date")))
    authors = users.select(F.col("id").alias("owner_user_id"), "reputation")
    j = answers.join(questions, "question_id").join(authors, "owner_user_id")
    delay = M.micros_between(F.col("q_date"), F.col("a_date")).cast(M.BIG)
    keys = ["tag1", "tag2"]
    cols = [F.explode(ordered_pairs(tag_list("tags"))).alias("p"), delay.alias("d"), "reputation"]
    if by_year:
        cols.insert(0, F.year("q_date").alias("year"))
        keys = ["year"] + keys
    exploded = j.select(*cols).select(
        *(["year"] if by_year else []), F.col("p.tag1").alias("tag1"), F.col("p.tag2").alias("tag2"),
        F.lit(1).alias("n"), F.col("d").alias("delay_sum"), F.col("d").isNotNull().cast("long").alias("delay_n"),
        F.col("reputation").cast("long").alias("rep_sum"),
        F.col("reputation").isNotNull().cast("long").alias("rep_n"))
    return _pair_sums(exploded, keys)


def tag_pair_groups(posts: DataFrame, users: DataFrame, tag: str = "postgresql") -> DataFrame:
    """Every tag pair of the topic's answered questions with count and rounded means."""
    return _with_means(_topic_pair_sums(posts, users, tag), ["tag1", "tag2"])


def top_pairs(groups: DataFrame, min_count: int = 4, k: int = 20) -> DataFrame:
    """Pairs with at least ``min_count`` rows, top ``k`` by count, ties by tag1, tag2."""
    return (groups.where(F.col("pair_count") >= min_count)
            .orderBy(F.desc("pair_count"), "tag1", "tag2").limit(k))


def tag_pair_stats(posts: DataFrame, users: DataFrame, tag: str = "postgresql",
                   min_count: int = 4, k: int = 20) -> DataFrame:
    """The tag pair report: top ``k`` pairs with at least ``min_count`` answers."""
    return top_pairs(tag_pair_groups(posts, users, tag), min_count, k)


def tag_pair_stats_by_year(posts: DataFrame, users: DataFrame, tag: str = "postgresql",
                           min_count: int = 4) -> DataFrame:
    """The pair report per calendar year of the question, all pairs above the threshold."""
    sums = _topic_pair_sums(posts, users, tag, by_year=True)
    out = _with_means(sums, ["year", "tag1", "tag2"])
    return (out.where(F.col("pair_count") >= min_count)
            .select(F.col("year").cast("int").alias("year"), "tag1", "tag2", "pair_count",
                    "avg_hours_to_answer", "avg_user_reputation"))


def pair_totals(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Pair counts and exact sums for every topic at once.

    Each distinct tag of a question is a topic for it.  Rows hold counts and
    sums, never means, so a topic's report is a filter plus rounding.
    """
    questions = (posts.where(F.col("post_type_id") == QUESTION)
                 .select(F.col("id").alias("question_id"), F.col("creation_date").alias("q_date"),
                         "tags"))
    per_q = _question_totals(posts, users, questions)
    lst = tag_list("tags")
    # A topic must also pass the whole-tag text test, so a topic's rows are
    # exactly those of the single-topic report for that tag.
    topics = F.filter(F.array_distinct(lst),
                      lambda t: F.col("tags").contains(F.concat(F.lit("|"), t, F.lit("|"))))
    exploded = (per_q
                .select(F.explode(topics).alias("topic"), ordered_pairs(lst).alias("pairs"),
                        "n", "delay_sum", "delay_n", "rep_sum", "rep_n")
                .select("topic", F.explode("pairs").alias("p"), "n", "delay_sum", "delay_n",
                        "rep_sum", "rep_n")
                .select("topic", F.col("p.tag1").alias("tag1"), F.col("p.tag2").alias("tag2"),
                        "n", "delay_sum", "delay_n", "rep_sum", "rep_n"))
    sums = _pair_sums(exploded, ["topic", "tag1", "tag2"])
    return sums.select("topic", "tag1", "tag2", F.col("pair_count").cast("long").alias("pair_count"),
                       F.col("delay_micros_sum").cast(M.BIG).alias("delay_micros_sum"),
                       F.col("delay_n").cast("long").alias("delay_n"),
                       F.col("reputation_sum").cast("long").alias("reputation_sum"),
                       F.col("reputation_n").cast("long").alias("reputation_n"))


def refreshed_pair_totals(totals: DataFrame, posts: DataFrame, latest: DataFrame, users: DataFrame) -> DataFrame:
    """``totals`` of ``posts`` brought up to date with ``latest``, posts that are new or replace those of their id.

    Only questions that the delivery touches are looked at: delivered ones, and
    those that a delivered answer belongs to or belonged to before.  Their sums
    from the old posts are taken away and those from the new ones added.  As
    sums are exact, the result equals a table built anew, and a delivery that
    is applied again changes nothing.
    """
    thread = F.when(F.col("post_type_id") == ANSWER, F.col("parent_id")).otherwise(F.col("id")).alias("thread")
    columns = ["id", "post_type_id", "parent_id", "owner_user_id", "creation_date", "tags"]
    old, new = (p.select(*columns, thread) for p in (posts, latest))
    ids = latest.select("id")
    touched = saved(new.select("thread").union(ids).union(old.join(ids, "id", "left_semi").select("thread"))
                    .where(F.col("thread").isNotNull()).distinct(), "touched-questions")
    before = saved(old.join(touched, "thread", "left_semi").select(*columns), "touched-posts")
    after = before.join(ids, "id", "left_anti").unionByName(new.join(touched, "thread", "left_semi").select(*columns))
    sums = ["pair_count", "delay_micros_sum", "delay_n", "reputation_sum", "reputation_n"]
    gone = pair_totals(before, users)
    gone = gone.select("topic", "tag1", "tag2", *[(-F.col(c)).cast(gone.schema[c].dataType).alias(c) for c in sums])
    both = (totals.unionByName(gone).unionByName(pair_totals(after, users)).groupBy("topic", "tag1", "tag2")
            .agg(*[F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in sums]))
    known = {"delay_micros_sum": "delay_n", "reputation_sum": "reputation_n"}  # sums over nothing are NULL
    return (both.where("pair_count > 0")
            .select("topic", "tag1", "tag2", *[F.when(F.col(known[c]) > 0, F.col(c)).alias(c) if c in known else c
                                               for c in sums]))


def write_pair_totals(totals: DataFrame, path: str) -> None:
    """Write the pre-aggregated table range-partitioned and sorted by topic.

    Sorted files keep tight per-row-group min/max statistics on ``topic``, so a
    lookup of one topic reads only the row groups that can hold it.
    """
    (totals.repartitionByRange("topic", "tag1", "tag2").sortWithinPartitions("topic", "tag1", "tag2")
     .write.mode("overwrite").parquet(path))


def topic_pair_report(totals: DataFrame, topic: str, min_count: int = 4, k: int = 20) -> DataFrame:
    """The tag pair report for any topic, read from the pre-aggregated table."""
    rows = totals.where(F.col("topic") == topic)
    return top_pairs(_with_means(rows, ["tag1", "tag2"]), min_count, k)


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# pair reports; tests compare the DataFrame jobs with it.
TOPIC_QUESTIONS_SQL = """
SELECT id AS question_id, creation_date, tags FROM posts
WHERE post_type_id = 1 AND contains(tags, '|postgresql|')
"""

TOPIC_QUESTIONS_SUBSTRING_SQL = """
SELECT id AS question_id, accepted_answer_id, tags FROM posts
WHERE post_type_id = 1 AND contains(tags, 'postgresql')
"""

ANSWERS_WITH_AUTHORS_SQL = """
SELECT p.id AS answer_id, p.parent_id, p.creation_date, p.owner_user_id, u.reputation
FROM posts p JOIN users u ON u.id = p.owner_user_id WHERE p.post_type_id = 2
"""

QUESTION_ANSWER_DELAYS_SQL = """
SELECT q.id AS question_id, a.id AS answer_id,
       (epoch_us(a.creation_date) - epoch_us(q.creation_date)) / 3600000000.0 AS hours_to_answer
FROM posts q JOIN posts a ON a.parent_id = q.id
WHERE q.post_type_id = 1 AND contains(q.tags, '|postgresql|') AND a.post_type_id = 2
"""

_PAIR_ROWS_SQL = """
WITH q AS (
    SELECT id, creation_date, tags,
           CASE WHEN trim(tags, '|') = '' THEN []::VARCHAR[]
                ELSE string_split(trim(tags, '|'), '|') END AS lst
    FROM posts WHERE post_type_id = 1 AND contains(tags, '|postgresql|')
), a AS (
    SELECT p.id AS answer_id, p.parent_id, p.creation_date AS a_date, u.reputation
    FROM posts p JOIN users u ON u.id = p.owner_user_id
    WHERE p.post_type_id = 2
), r AS (
    SELECT a.answer_id, q.id AS question_id, year(q.creation_date) AS year, t1.tag AS tag1, t2.tag AS tag2,
           epoch_us(a.a_date)::HUGEINT - epoch_us(q.creation_date)::HUGEINT AS d,
           a.reputation AS rep
    FROM q JOIN a ON a.parent_id = q.id, unnest(q.lst) AS t1(tag), unnest(q.lst) AS t2(tag)
    WHERE t1.tag < t2.tag
)
"""

_PAIR_MEANS_SQL = """
count(*) AS pair_count,
       CASE WHEN count(d) = 0 THEN NULL ELSE
         sign(sum(d)) * ((2 * abs(sum(d)) * 100 + count(d) * 3600000000::HUGEINT)
                         // (2 * count(d) * 3600000000::HUGEINT)) / 100.0 END AS avg_hours_to_answer,
       CASE WHEN count(rep) = 0 THEN NULL ELSE
         (sign(sum(rep)) * ((2 * abs(sum(rep)::HUGEINT) + count(rep)) // (2 * count(rep))))::BIGINT
       END AS avg_user_reputation
"""

ANSWER_TAG_PAIRS_SQL = _PAIR_ROWS_SQL + """
SELECT answer_id, question_id, tag1, tag2, d / 3600000000.0 AS hours_to_answer, rep AS reputation FROM r
"""

TAG_PAIR_GROUPS_SQL = _PAIR_ROWS_SQL + "SELECT tag1, tag2, " + _PAIR_MEANS_SQL + " FROM r GROUP BY tag1, tag2"

TAG_PAIR_STATS_SQL = TAG_PAIR_GROUPS_SQL + " HAVING count(*) >= 4 ORDER BY pair_count DESC, tag1, tag2 LIMIT 20"

TAG_PAIR_STATS_BY_YEAR_SQL = (_PAIR_ROWS_SQL + "SELECT year::INTEGER AS year, tag1, tag2, " + _PAIR_MEANS_SQL
                              + " FROM r WHERE year IS NOT NULL GROUP BY year, tag1, tag2 HAVING count(*) >= 4")
