"""Posts restored from their revision history, and the quarrels in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quarry.operators.dedup import one_per_id
from quarry.operators.scan import prefix_max, row_numbers
from quarry.session import saved

# Revision types that set a field: first version, edit, rollback.
FIELD_EVENTS = {"title": (1, 4, 7), "body": (2, 5, 8), "tags": (3, 6, 9)}


def posts_as_of(post_history: DataFrame, as_of: str = "2020-01-01 00:00:00") -> DataFrame:
    """``post_id, title, body, tags, last_change`` as they stood at ``as_of``.

    Each field is the text of the latest event that sets it: by date, then id,
    then text.  The greatest event is kept in partial aggregates, so a post with
    very many revisions is not gathered in one task.
    """
    kind = F.col("post_history_type_id")
    events = post_history.where(F.col("post_id").isNotNull() & kind.between(1, 9)
                                & (F.col("creation_date") <= F.lit(as_of).cast("timestamp_ntz")))
    event = F.struct("creation_date", "id", "text")
    latest = [F.max(F.when(kind.isin(*types), event)).alias(name) for name, types in FIELD_EVENTS.items()]
    return (events.groupBy("post_id").agg(*latest, F.max("creation_date").alias("last_change"))
            .select("post_id", *[F.col(f"{n}.text").alias(n) for n in FIELD_EVENTS], "last_change"))


FIELDS = tuple(FIELD_EVENTS)
LAST_LEVEL = 40  # blocks of up to 2^40 versions


def _blocks(first: Column, last: Column) -> Column:
    """The range ``first`` to ``last`` as blocks (level, block) of 2^level neighbours each, few for any range."""
    def at(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        low, high = F.ceil(first / size), F.floor((last + 1) / size)
        take = lambda odd, block: F.when((low < high) & (odd % 2 == 1), F.struct(level.alias("level"), block.alias("block")))
        return F.array(take(low, low), take(high, high - 1))

    levels = F.sequence(F.lit(0), F.least(F.floor(F.log2((last - first + 1).cast("double"))).cast("int") + 1,
                                          F.lit(LAST_LEVEL)))
    return F.array_compact(F.flatten(F.transform(levels, at)))


def edit_wars(edit_history: DataFrame, min_rollbacks: int = 3) -> DataFrame:
    """Posts whose title, body or tags were rolled back again and again, with the users on both sides.

    ``post_id, field, rollbacks, user_a, user_b, a_undid_b, b_undid_a``.  A
    rollback undoes the versions since its text last stood there, or just the
    one before it if it never did.  It counts if one of them is by another
    known user.  ``min_rollbacks`` is how many a field must have.

    A post may be fought over all through the archive, so no post's history is
    gathered in one task.  Versions are numbered and looked up in chunks.  The
    users that a rollback undid are read from blocks of versions whose sizes
    are powers of two, each with its users once.  So undoing a million versions
    costs about as much as undoing ten.
    """
    kind = F.col("post_history_type_id")
    versions = one_per_id(edit_history.where(F.col("post_id").isNotNull() & kind.between(1, 9))).select(
        "post_id", ((kind - 1) % 3).cast("int").alias("field"), "creation_date", "id", "user_id", (kind >= 7).alias("back"),
        F.coalesce(F.md5("text"), F.lit("")).alias("text"))
    post = ["post_id", "field"]
    fought = (versions.groupBy(*post).agg(F.count_if("back").alias("n")).where(F.col("n") >= min_rollbacks).select(*post))
    numbered = saved(row_numbers(versions.join(fought, post, "left_semi"), post, ["creation_date", "id"],
                                 F.unix_date(F.to_date("creation_date")), "place"), "versions")
    at = F.col("place")
    backs = (prefix_max(numbered, [*post, "text"], "place", {"same": at})
             .where(F.col("back") & F.col("user_id").isNotNull())
             .withColumn("first", F.coalesce(F.col("same") + 1, at - 1)).where((F.col("first") < at) & (F.col("first") > 0)))
    undone = saved(backs.select(*post, "place", F.col("user_id").alias("by"),
                                F.explode(_blocks(F.col("first"), at - 1)).alias("b"))
                   .select(*post, "place", "by", "b.*"), "undone")
    depth = undone.groupBy(*post).agg(F.max("level").alias("depth"))
    levels = F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("level")
    users = (numbered.where(F.col("user_id").isNotNull()).join(depth, post).select(*post, "place", "user_id", levels)
             .select(*post, "level", F.call_function("shiftright", "place", "level").alias("block"),
                     F.col("user_id").alias("of")).distinct())
    pairs = saved(undone.join(users, [*post, "level", "block"]).where(F.col("by") != F.col("of"))
                  .select(*post, "place", "by", "of").distinct(), "undone-users")
    wars = (pairs.select(*post, "place").distinct().groupBy(*post).agg(F.count(F.lit(1)).alias("rollbacks"))
            .where(F.col("rollbacks") >= min_rollbacks))
    sides = pairs.groupBy(*post, F.least("by", "of").alias("user_a"), F.greatest("by", "of").alias("user_b")).agg(
        F.count_if(F.col("by") < F.col("of")).alias("a_undid_b"), F.count_if(F.col("by") > F.col("of")).alias("b_undid_a"))
    return sides.join(wars, post).select(
        "post_id", F.element_at(F.array(*map(F.lit, FIELDS)), F.col("field") + 1).alias("field"), "rollbacks", "user_a",
        "user_b", "a_undid_b", "b_undid_a")


# Reference SQL (DuckDB dialect); tests compare the job with it.
POSTS_AS_OF_SQL = """
WITH e AS (SELECT *, (post_history_type_id - 1) % 3 AS field,
                  row_number() OVER (PARTITION BY post_id, (post_history_type_id - 1) % 3
                                     ORDER BY creation_date DESC, id DESC, text DESC NULLS LAST) AS nth
           FROM post_history WHERE post_id IS NOT NULL AND post_history_type_id BETWEEN 1 AND 9
             AND creation_date <= TIMESTAMP '2020-01-01')
SELECT post_id, max(text) FILTER (WHERE field = 0 AND nth = 1) AS title, max(text) FILTER (WHERE field = 1 AND nth = 1) AS body,
       max(text) FILTER (WHERE field = 2 AND nth = 1) AS tags, max(creation_date) AS last_change
FROM e GROUP BY post_id
"""
