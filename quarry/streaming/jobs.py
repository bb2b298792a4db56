"""Streaming jobs over votes, comments and posts.

Each ``start_*`` function takes streaming DataFrames and output/checkpoint
locations, runs until the available input is processed, and can be run
again later (or after a crash) with the same locations to continue.  Each
``read_*`` function reads the maintained result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions import measures as M
from quarry.functions.tags import ordered_pairs, tag_list
from quarry.streaming.runner import batch_writer, latest_per_key, run_available

# Votes ----------------------------------------------------------------------


def start_vote_tally(votes: DataFrame, out: str, checkpoint: str) -> None:
    """Running distinct-vote counts per (post, vote type); late rows are never dropped.

    Vote ids are de-duplicated in the query's state, and the counts live in
    the aggregation state, so a restart continues from the checkpoint.
    """
    counts = (votes.where(F.col("post_id").isNotNull()).dropDuplicates(["id"])
              .groupBy("post_id", "vote_type_id").agg(F.count(F.lit(1)).alias("votes")))
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_writer(out)), checkpoint)


def read_vote_tally(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["post_id", "vote_type_id"])


def start_daily_votes(votes: DataFrame, out: str, checkpoint: str) -> None:
    """Running distinct-vote counts per (day, vote type); late rows update past days."""
    counts = (votes.dropDuplicates(["id"])
              .groupBy(F.to_date("creation_date").alias("day"), "vote_type_id")
              .agg(F.count(F.lit(1)).alias("votes")))
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_writer(out)), checkpoint)


def read_daily_votes(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["day", "vote_type_id"])


# Comments -------------------------------------------------------------------


def start_comment_dedup(comments: DataFrame, out: str, checkpoint: str) -> None:
    """Append each comment id once to a Parquet table (exactly-once file sink)."""
    q = comments.dropDuplicates(["id"]).writeStream.outputMode("append").format("parquet").option("path", out)
    run_available(q, checkpoint)


# Archive files ----------------------------------------------------------------


def start_posts_xml_load(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Type the rows of every Posts.xml that lands and append them, each file once.

    ``lines`` is a file stream whose files each hold every line of one
    archive file, so a micro-batch always sees whole files.  A malformed file
    raises before anything of its batch is written; the batch is retried
    after the file is fixed or removed.
    """
    from quarry import schema as S
    from quarry.sources.typed_load import require_well_formed, typed_rows
    from quarry.sources.xml_lines import parse_lines

    spec = S.TABLES["posts"]
    write = batch_writer(out)

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, [spec.file])
        require_well_formed(parsed, [spec.file])
        write(typed_rows(parsed.elements, spec), batch_id)

    run_available(lines.writeStream.foreachBatch(load), checkpoint)


def read_batches(spark: SparkSession, out: str) -> DataFrame:
    df = spark.read.parquet(out)
    return df.drop("batch_id")


# Posts and users: joins that wait for late partners ----------------------------


def _answers_joined(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Stream-stream inner join: an answer waits in state until its question arrives."""
    q = questions.where(F.col("post_type_id") == 1).select(
        F.col("id").alias("question_id"), F.col("creation_date").alias("q_date"), "tags")
    a = answers.where(F.col("post_type_id") == 2).select(
        F.col("parent_id").alias("question_id"), F.col("id").alias("answer_id"),
        F.col("creation_date").alias("a_date"), "owner_user_id")
    return a.join(q, "question_id")


def start_answer_delays(questions: DataFrame, answers: DataFrame, joined_out: str, stats_out: str,
                        checkpoint: str) -> None:
    """Per-tag answer counts and exact delay sums while posts stream in.

    Two chained queries: the join appends matched (question, answer) rows to
    ``joined_out`` exactly once; a second query streams those rows into
    per-tag running sums.
    """
    spark = questions.sparkSession
    j = _answers_joined(questions, answers)
    run_available(j.writeStream.outputMode("append").format("parquet").option("path", joined_out),
                  f"{checkpoint}/join")
    rows = spark.readStream.schema(j.schema).parquet(joined_out)
    delay = M.micros_between(F.col("q_date"), F.col("a_date")).cast(M.BIG)
    per_tag = (rows.select(F.explode(F.array_distinct(tag_list("tags"))).alias("tag"), delay.alias("d"))
               .groupBy("tag").agg(F.count(F.lit(1)).alias("answers"),
                                   F.sum("d").alias("delay_sum"), F.count("d").alias("delay_n")))
    run_available(per_tag.writeStream.outputMode("update").foreachBatch(batch_writer(stats_out)),
                  f"{checkpoint}/tags")


def read_answer_delays(spark: SparkSession, stats_out: str) -> DataFrame:
    s = latest_per_key(spark, stats_out, ["tag"])
    return s.select("tag", F.col("answers").cast("long"),
                    M.round_mean_hours(F.col("delay_sum"), F.col("delay_n")).alias("avg_hours_to_answer"))


def start_pair_stats(questions: DataFrame, answers: DataFrame, users: DataFrame, joined_out: str,
                     sums_out: str, checkpoint: str, tag: str = "postgresql") -> None:
    """Tag pair sums kept current while posts and users stream in.

    Answers wait in join state for their question and for their user, so
    partners that arrive late are never lost.
    """
    from quarry.functions.tags import has_whole_tag

    spark = questions.sparkSession
    q = questions.where(has_whole_tag("tags", tag))
    j = _answers_joined(q, answers).where(F.col("owner_user_id").isNotNull())
    u = users.select(F.col("id").alias("owner_user_id"), "reputation")
    j = j.join(u, "owner_user_id")
    run_available(j.writeStream.outputMode("append").format("parquet").option("path", joined_out),
                  f"{checkpoint}/join")
    rows = spark.readStream.schema(j.schema).parquet(joined_out)
    delay = M.micros_between(F.col("q_date"), F.col("a_date")).cast(M.BIG)
    sums = (rows.select(F.explode(ordered_pairs(tag_list("tags"))).alias("p"), delay.alias("d"),
                        "reputation")
            .groupBy(F.col("p.tag1").alias("tag1"), F.col("p.tag2").alias("tag2"))
            .agg(F.count(F.lit(1)).alias("pair_count"), F.sum("d").alias("delay_micros_sum"),
                 F.count("d").alias("delay_n"), F.sum(F.col("reputation").cast("long")).alias("reputation_sum"),
                 F.count("reputation").alias("reputation_n")))
    run_available(sums.writeStream.outputMode("update").foreachBatch(batch_writer(sums_out)),
                  f"{checkpoint}/pairs")


def read_pair_stats(spark: SparkSession, sums_out: str, min_count: int = 4, k: int = 20) -> DataFrame:
    from quarry.plans.pairs import _with_means, top_pairs

    sums = latest_per_key(spark, sums_out, ["tag1", "tag2"])
    return top_pairs(_with_means(sums, ["tag1", "tag2"]), min_count, k)
