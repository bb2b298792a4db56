"""Runnable jobs: each takes a Spark session and a folder of stored tables.

A folder holds one Parquet table per name (``posts.parquet``,
``users.parquet``, ...).  Every job reads only the tables and columns it
needs and returns a DataFrame; jobs that persist tables write below the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import activity, approx, history, links, pairs, people, reports, search, threads
from quarry.operators import integrity
from quarry.schema import TABLE_ORDER
from quarry.session import leaves_result_only, new_dir, read_table, saved


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def all_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in TABLE_ORDER}


# Tag pair reports -----------------------------------------------------------

def tag_pair_stats(spark: SparkSession, folder: str, tag: str = "postgresql",
                   min_count: int = 4, k: int = 20) -> DataFrame:
    posts, users = _t(spark, folder, "posts", "users")
    return pairs.tag_pair_stats(posts, users, tag, min_count, k)


def tag_pair_groups(spark: SparkSession, folder: str, tag: str = "postgresql") -> DataFrame:
    posts, users = _t(spark, folder, "posts", "users")
    return pairs.tag_pair_groups(posts, users, tag)


def tag_pair_stats_by_year(spark: SparkSession, folder: str, tag: str = "postgresql",
                           min_count: int = 4) -> DataFrame:
    posts, users = _t(spark, folder, "posts", "users")
    return pairs.tag_pair_stats_by_year(posts, users, tag, min_count)


def answer_tag_pairs(spark: SparkSession, folder: str, tag: str = "postgresql") -> DataFrame:
    posts, users = _t(spark, folder, "posts", "users")
    return pairs.answer_tag_pairs(posts, users, tag)


def topic_questions(spark: SparkSession, folder: str, tag: str = "postgresql") -> DataFrame:
    return pairs.topic_questions(read_table(spark, folder, "posts"), tag)


def topic_questions_substring(spark: SparkSession, folder: str, tag: str = "postgresql") -> DataFrame:
    return pairs.topic_questions_substring(read_table(spark, folder, "posts"), tag)


def answers_with_authors(spark: SparkSession, folder: str) -> DataFrame:
    posts, users = _t(spark, folder, "posts", "users")
    return pairs.answers_with_authors(posts, users)


def question_answer_delays(spark: SparkSession, folder: str, tag: str = "postgresql") -> DataFrame:
    return pairs.question_answer_delays(read_table(spark, folder, "posts"), tag)


def pair_preaggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Write the all-topics pair table below the work folder and read it back."""
    posts, users = _t(spark, folder, "posts", "users")
    path = new_dir(spark, "pair_totals")
    pairs.write_pair_totals(pairs.pair_totals(posts, users), path)
    return spark.read.parquet(path)


def topic_pair_report(spark: SparkSession, folder: str, topic: str = "postgresql",
                      min_count: int = 4, k: int = 20, pair_table: str | None = None) -> DataFrame:
    """Answer ``topic`` from the pre-aggregated table at ``pair_table`` alone; without a path it is built first."""
    totals = spark.read.parquet(pair_table) if pair_table else pair_preaggregate(spark, folder)
    return pairs.topic_pair_report(totals, topic, min_count, k)


def refresh_pair_table(spark: SparkSession, folder: str, pair_table: str) -> DataFrame:
    """Bring the pair table of the stored posts up to date with the delivered ones; writes a new table."""
    from quarry.plans import load

    posts, users = _t(spark, folder, "posts", "users")
    latest = saved(load.delivered_posts(posts, read_table(spark, folder, "dump_lines")), "delivered-posts")
    path = new_dir(spark, "pair_totals")
    pairs.write_pair_totals(pairs.refreshed_pair_totals(spark.read.parquet(pair_table), posts, latest, users), path)
    return spark.read.parquet(path)


# Accepted-answer reports ----------------------------------------------------

def negative_accepted_answers(spark: SparkSession, folder: str, tag: str = "postgresql",
                              bound: int = 0) -> DataFrame:
    posts, users = _t(spark, folder, "posts", "users")
    return reports.negative_accepted_answers(posts, users, tag, bound)


def negative_accepted_answers_all_tags(spark: SparkSession, folder: str) -> DataFrame:
    posts, users = _t(spark, folder, "posts", "users")
    return reports.negative_accepted_answers_all_tags(posts, users)


def negative_accepted_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    return reports.negative_accepted_by_tag(read_table(spark, folder, "posts"))


def accepted_answer_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.accepted_answer_mismatch(read_table(spark, folder, "posts"))


def user_answer_stats(spark: SparkSession, folder: str) -> DataFrame:
    posts, users = _t(spark, folder, "posts", "users")
    return reports.user_answer_stats(posts, users)


# Threads and tags -----------------------------------------------------------

def unanswered_questions(spark: SparkSession, folder: str) -> DataFrame:
    return threads.unanswered_questions(read_table(spark, folder, "posts"))


def first_answer_delay(spark: SparkSession, folder: str) -> DataFrame:
    return threads.first_answer_delay(read_table(spark, folder, "posts"))


def answer_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    return threads.answer_count_drift(read_table(spark, folder, "posts"))


def comment_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    posts, comments = _t(spark, folder, "posts", "comments")
    return threads.comment_count_drift(posts, comments)


def tag_answer_stats(spark: SparkSession, folder: str) -> DataFrame:
    return threads.tag_answer_stats(read_table(spark, folder, "posts"))


def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return threads.tag_cooccurrence(read_table(spark, folder, "posts"))


def tag_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    tags, posts = _t(spark, folder, "tags", "posts")
    return threads.tag_count_drift(tags, posts)


def post_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Write the post-tag table sorted by tag below the work folder and read it back."""
    path = new_dir(spark, "post_tags")
    threads.write_post_tags(threads.post_tags(read_table(spark, folder, "posts")), path)
    return spark.read.parquet(path)


def questions_with_tags(spark: SparkSession, folder: str,
                        tags: Sequence[str] = ("postgresql", "performance")) -> DataFrame:
    return threads.questions_with_tags(post_tags(spark, folder), read_table(spark, folder, "posts"), tags)


def post_search(spark: SparkSession, folder: str, query: str = "slow index scan", k: int = 20) -> DataFrame:
    """Index the words of all questions and answers, then answer ``query`` from the index alone."""
    index = new_dir(spark, "word-index")
    search.write_word_index(read_table(spark, folder, "posts"), index)
    return search.search(spark, index, query, k)


# Activity -------------------------------------------------------------------

def post_vote_totals(spark: SparkSession, folder: str) -> DataFrame:
    return activity.post_vote_totals(read_table(spark, folder, "votes"))


def top_voted_questions(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    posts, votes = _t(spark, folder, "posts", "votes")
    return activity.top_voted_questions(posts, votes, k)


def badge_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.badge_summary(read_table(spark, folder, "badges"))


def post_revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.post_revision_summary(read_table(spark, folder, "post_history"))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    users, posts, comments, badges = _t(spark, folder, "users", "posts", "comments", "badges")
    return activity.user_activity(users, posts, comments, badges)


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    posts, comments, votes = _t(spark, folder, "posts", "comments", "votes")
    return activity.monthly_activity(posts, comments, votes)


def most_linked_questions(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    post_links, posts = _t(spark, folder, "post_links", "posts")
    return activity.most_linked_questions(post_links, posts, k)


@leaves_result_only
def duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return links.duplicate_clusters(read_table(spark, folder, "post_links"))


# Approximate reports --------------------------------------------------------

def approx_answer_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_answer_delay_quantiles(read_table(spark, folder, "posts"))


def approx_distinct_answerers_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_answerers_by_tag(read_table(spark, folder, "posts"))


def approx_tag_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_tag_pair_counts(read_table(spark, folder, "posts"))


def approx_hot_posts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_hot_posts(read_table(spark, folder, "votes"))


# Integrity ------------------------------------------------------------------

def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.primary_key_check(all_tables(spark, folder))


@leaves_result_only
def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.orphan_references(all_tables(spark, folder))


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.constraint_check(all_tables(spark, folder))


def repaired_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Repair one table against its parents as given, write it, and read it back."""
    from quarry.plans.repair import write_tables

    tables = all_tables(spark, folder)
    out = integrity.repair_table(name, tables)
    paths = write_tables({name: out}, new_dir(spark, f"repaired_{name}"))
    return spark.read.parquet(paths[name])


def repaired_posts(spark: SparkSession, folder: str) -> DataFrame:
    return repaired_table(spark, folder, "posts")


def repaired_tags(spark: SparkSession, folder: str) -> DataFrame:
    return repaired_table(spark, folder, "tags")


def repaired_votes(spark: SparkSession, folder: str) -> DataFrame:
    return repaired_table(spark, folder, "votes")


def repaired_badges(spark: SparkSession, folder: str) -> DataFrame:
    return repaired_table(spark, folder, "badges")


def repaired_post_history(spark: SparkSession, folder: str) -> DataFrame:
    return repaired_table(spark, folder, "post_history")


def repaired_post_links(spark: SparkSession, folder: str) -> DataFrame:
    return repaired_table(spark, folder, "post_links")


def repaired_comments(spark: SparkSession, folder: str) -> DataFrame:
    return repaired_table(spark, folder, "comments")


def repair_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Repair all eight tables into a new folder; returns the hits per rule."""
    from quarry.plans import repair

    hits = repair.repair_dump(all_tables(spark, folder), new_dir(spark, "repaired"))
    return hits


# Archive XML ----------------------------------------------------------------

def _typed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    from quarry.sources.typed_load import typed_load

    return typed_load(read_table(spark, folder, "dump_lines"), table)


@leaves_result_only
def users_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder, "users")


@leaves_result_only
def posts_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder, "posts")


@leaves_result_only
def tags_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder, "tags")


@leaves_result_only
def votes_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder, "votes")


@leaves_result_only
def badges_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder, "badges")


@leaves_result_only
def post_history_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder, "post_history")


@leaves_result_only
def post_links_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder, "post_links")


@leaves_result_only
def comments_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder, "comments")


@leaves_result_only
def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.sources import typed_load

    return typed_load.domain_violations(read_table(spark, folder, "dump_lines"))


@leaves_result_only
def xml_row_scan(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.sources import typed_load

    return typed_load.xml_row_scan(read_table(spark, folder, "dump_lines"))


@leaves_result_only
def attribute_discovery(spark: SparkSession, folder: str, file: str = "Posts.xml") -> DataFrame:
    from quarry.sources import typed_load

    return typed_load.attribute_discovery(read_table(spark, folder, "dump_lines"), file)


def dump_profile(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.sources import typed_load

    return typed_load.dump_profile(read_table(spark, folder, "dump_lines"))


def dump_profile_sampled(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    from quarry.sources import typed_load

    return typed_load.dump_profile(read_table(spark, folder, "dump_lines"), limit)


# Loading pipeline -------------------------------------------------------------

def dump_load(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.plans import load

    return load.dump_load(read_table(spark, folder, "dump_lines"), new_dir(spark, "loaded"))


def dump_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.plans import load

    return load.dump_to_reports(read_table(spark, folder, "dump_lines"), new_dir(spark, "chain"))


def archive_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered dump into the stored tables, below a new folder; returns counts per table."""
    from quarry.plans import refresh

    return refresh.refresh_archive(all_tables(spark, folder), read_table(spark, folder, "dump_lines"),
                                   new_dir(spark, "refreshed"))


@leaves_result_only
def topic_archive(spark: SparkSession, folder: str, tag: str = "postgresql") -> DataFrame:
    """Repair the archive and write the part about ``tag`` below a new folder; returns the ids in it."""
    from quarry.plans import topic

    return topic.topic_archive(integrity.repair(all_tables(spark, folder)), tag, new_dir(spark, "topic-archive"))


def posts_upsert_from_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the archive's Posts.xml rows into the stored posts, write and read back."""
    from quarry.plans import load

    merged = load.upsert_posts(read_table(spark, folder, "posts"), read_table(spark, folder, "dump_lines"))
    path = new_dir(spark, "posts_merged")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tag_experts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return people.tag_experts(*_t(spark, folder, "posts", "users"), k)


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    return people.user_retention(*_t(spark, folder, "users", "posts", "comments"))


def answer_author_skew(spark: SparkSession, folder: str) -> DataFrame:
    return people.answer_skew(*_t(spark, folder, "posts", "users"))


@leaves_result_only
def answerer_rank(spark: SparkSession, folder: str) -> DataFrame:
    return people.answerer_rank(*_t(spark, folder, "posts", "users"))


def posts_as_of(spark: SparkSession, folder: str, as_of: str = "2020-01-01 00:00:00") -> DataFrame:
    return history.posts_as_of(read_table(spark, folder, "post_history"), as_of)


@leaves_result_only
def edit_wars(spark: SparkSession, folder: str, min_rollbacks: int = 3) -> DataFrame:
    return history.edit_wars(read_table(spark, folder, "edit_history"), min_rollbacks)


@leaves_result_only
def repair_dump_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.repair_preview(all_tables(spark, folder))


def query_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write posts and users in the query layout; count posts per type read back."""
    from quarry.plans import layout

    posts, users = _t(spark, folder, "posts", "users")
    paths = layout.write_for_queries(posts, users, new_dir(spark, "layout"))
    back = layout.read_posts(spark, paths["posts"], posts.columns)
    back = back.withColumn("post_type_id", back["post_type_id"].cast(posts.schema["post_type_id"].dataType))
    return layout.rows_per_type(back)
