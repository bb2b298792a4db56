"""Preference data from pairs of conversations with a common beginning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def render(role: Column, text: Column) -> Column:
    """One message in the chat template; markers inside a text are broken up so that they stay text."""
    plain = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit(OPEN), plain(role), F.lit("\n"), plain(text), F.lit(CLOSE + "\n"))


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    """One row per turn with its messages, which are usually one.

    A turn delivered several times counts once; different messages under one
    turn number are kept in the order of role and text.
    """
    return (conversations.groupBy(F.col("conv_id").alias("id"), F.col("turn").cast("long").alias("at"))
            .agg(F.array_sort(F.collect_set(F.struct(F.coalesce("role", F.lit("")).alias("role"),
                                                     F.coalesce("text", F.lit("")).alias("text")))).alias(side)))


def preference_turns(chosen: DataFrame, rejected: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Rendered turns of each pair: its shared prompt once, then both completions side by side.

    ``chosen`` and ``rejected`` hold ``conv_id, turn, role, text``; rows with the
    same ``conv_id`` form a pair.  The prompt is the longest run of turns, from
    the first on, that both have alike.  The result has one row per turn:

    ``conv_id, turn, part`` ("prompt" or "completion"), ``prompt`` (text of a
    prompt turn, else null), ``chosen`` and ``rejected`` (texts of a completion
    turn, null where that side has ended), and ``chosen_mask`` and
    ``rejected_mask``: true where a model learns from the turn, which is where
    all its messages are by ``learn_from``.  Texts joined in the order of
    ``turn`` give the prompt and each completion.

    Conversations found on one side only, and those that are equal on both,
    state no preference and are left out.  A null turn comes last; null roles
    and texts count as empty.  One row per turn keeps conversations of any
    length spread over tasks.
    """
    sides = (_turns(chosen, "chosen").withColumnRenamed("id", "id_c").withColumnRenamed("at", "at_c"),
             _turns(rejected, "rejected").withColumnRenamed("id", "id_r").withColumnRenamed("at", "at_r"))
    last = F.lit((1 << 63) - 1)
    turn = lambda side: F.coalesce(F.col(f"at_{side}"), last)
    both = (sides[0].withColumn("key", turn("c")).join(
        sides[1].withColumn("key_r", turn("r")),
        (F.col("id_c") == F.col("id_r")) & (F.col("key") == F.col("key_r")), "full")
        .select(F.coalesce("id_c", "id_r").alias("id"), F.coalesce("key", "key_r").alias("at"), "chosen", "rejected"))
    forks = (both.groupBy("id").agg(F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("at"))).alias("fork"),
                                    F.count("chosen").alias("c"), F.count("rejected").alias("r"))
             .where(F.col("fork").isNotNull() & (F.col("c") > 0) & (F.col("r") > 0)).select("id", "fork"))
    text = lambda c: F.array_join(F.transform(c, lambda m: render(m["role"], m["text"])), "")
    mask = lambda c: F.forall(c, lambda m: m["role"] == learn_from)
    shared = F.col("at") < F.col("fork")
    return (both.join(forks, "id")
            .select(F.col("id").alias("conv_id"), F.when(F.col("at") < last, F.col("at")).alias("turn"),
                    F.when(shared, "prompt").otherwise("completion").alias("part"),
                    F.when(shared, text(F.col("chosen"))).alias("prompt"),
                    F.when(~shared, text(F.col("chosen"))).alias("chosen"),
                    F.when(~shared, mask(F.col("chosen"))).alias("chosen_mask"),
                    F.when(~shared, text(F.col("rejected"))).alias("rejected"),
                    F.when(~shared, mask(F.col("rejected"))).alias("rejected_mask")))
