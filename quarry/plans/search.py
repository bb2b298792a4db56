"""Full-text search over questions and answers, from a stored word index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

QUESTION, ANSWER = 1, 2
WORD = r"([\p{L}\p{M}\p{N}]+)"
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(html: Column) -> Column:
    """Lower-case words of an HTML text, without its tags; none for NULL."""
    plain = F.regexp_replace(F.coalesce(html, F.lit("")), "<[^>]*>", " ")
    return F.regexp_extract_all(F.lower(plain), F.lit(WORD), F.lit(1))


def write_word_index(posts: DataFrame, target: str) -> None:
    """Write an index of the words of all questions and answers that serves any search text.

    ``words`` has one row per post and word: ``word, post_id, times, length``
    (the words in the post).  It is sorted by word, with Bloom filters, so a
    search reads few row groups.  ``size`` holds the number of posts and their words.
    """
    texts = posts.where(F.col("post_type_id").isin(QUESTION, ANSWER)).select(
        F.col("id").alias("post_id"), F.concat(words_of(F.col("title")), words_of(F.col("body"))).alias("words"))
    texts = texts.withColumn("length", F.size("words").cast("long"))
    counted = (texts.select("post_id", "length", F.explode("words").alias("word"))
               .groupBy("word", "post_id", "length").agg(F.count(F.lit(1)).alias("times")))
    (counted.repartitionByRange("word", "post_id").sortWithinPartitions("word", "post_id")
     .write.option("parquet.bloom.filter.enabled#word", "true").parquet(f"{target}/words"))
    texts.agg(F.count(F.lit(1)).alias("posts"), F.sum("length").alias("words")).write.parquet(f"{target}/size")


def search(spark: SparkSession, index: str, query: str, k: int = 20) -> DataFrame:
    """``place, post_id, score``: the ``k`` posts of a word index that match ``query`` best.

    Rare words count more, repeated ones less and less, and long posts are
    marked down (BM25).  Case, order and repeats in the query do not matter.
    """
    wanted = spark.range(1).select(F.array_distinct(words_of(F.lit(query))).alias("w")).first()["w"]
    n, total = spark.read.parquet(f"{index}/size").select("posts", F.coalesce("words", F.lit(0))).first()
    hits = spark.read.parquet(f"{index}/words").where(F.col("word").isin(wanted))
    holding = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rare = F.log(1 + (n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    spread = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(total / n if total else 1.0))
    gain = rare * (SATURATION + 1) * F.col("times") / (F.col("times") + spread)
    best = (hits.join(F.broadcast(holding), "word")  # one row per word of the query
            .groupBy("post_id").agg(F.round(F.sum(gain), 6).alias("score")).where("score > 0")
            .orderBy(F.desc("score"), "post_id").limit(k).collect())
    return spark.createDataFrame([(i, r["post_id"], r["score"]) for i, r in enumerate(best, 1)],
                                 "place int, post_id long, score double")
