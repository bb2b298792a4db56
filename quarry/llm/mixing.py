"""Mixing a corpus to target weights over a tree of groups.

The tree has one level per grouping column, for example domain, language and
source.  A token budget flows from the root to the leaves in proportion to the
weights.  A group that cannot use its share keeps what it can, and the rest
goes to its siblings by their weights; only what a whole branch cannot use
moves up to the branches beside it.  Each leaf then takes documents in a
seeded random order, epoch after epoch, until its budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.llm.blocks import unused_names
from quarry.session import saved

SLICE_BITS = 14  # a leaf's random order is cut into this many slices (as a power of two)


def word_count(text: Column) -> Column:
    """White-space separated words; 0 for null and blank texts."""
    return F.coalesce(F.size(F.filter(F.split(text, r"\s+"), lambda w: w != "")), F.lit(0)).cast("long")


def _weight(path: Sequence[str], weights: Mapping[tuple, float]) -> Column:
    """The weight set for a path of group values, relative to its siblings; 1 where none is set."""
    out = F.lit(1.0)
    for values, weight in weights.items():
        if len(values) == len(path):
            here = [F.col(name).eqNullSafe(F.lit(value)) for name, value in zip(path, values)]
            out = F.when(reduce(and_, here), F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], budget: float,
                 max_epochs: int) -> DataFrame:
    """``leaves`` (columns ``levels`` and ``tokens``) with each leaf's ``budget``.

    Within one parent, children with little room for their weight are filled
    completely and the others get the same amount per weight.  That amount is
    the largest quotient of budget left and weight left when the children are
    taken in order of room per weight.
    """
    tree = leaves.withColumn("budget", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        parent = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
        order = parent.orderBy(F.try_divide("room", "weight").asc_nulls_last(), *path)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        onward = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = (tree.groupBy(*path)
                 .agg((F.sum("tokens") * float(max_epochs)).alias("room"), F.first("budget").alias("given"))
                 .withColumn("weight", _weight(path, weights))
                 .withColumn("level", F.when(F.col("weight") > 0, (F.col("given") - before) / onward))
                 .withColumn("level", F.max("level").over(parent))
                 .select(*[F.col(p).alias(f"_{p}") for p in path],
                         F.least("room", F.col("weight") * F.coalesce("level", F.lit(0.0))).alias("share")))
        same = reduce(and_, [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in path])
        tree = tree.join(nodes, same).select(*levels, "tokens", F.col("share").alias("budget"))
    return tree


def _draw(id_col: str, text_col: str | None) -> Column:
    """What a document's place in the random order hangs on: its id, or its text where it has none."""
    own = F.xxhash64(F.col(id_col).cast("string"))
    return own if text_col is None else F.when(F.col(id_col).isNotNull(), own).otherwise(F.xxhash64(text_col))


def _turn(draw: Column, seed: int, epochs: Column) -> Column:
    return F.xxhash64(draw, F.lit(seed), epochs)


def _times(turn: Column, epochs: Column, last: Column) -> Column:
    """How often a document is used: in each whole epoch, and in the next one up to where that ends."""
    return epochs + F.coalesce((turn <= last).cast("int"), F.lit(0))


def _plan(rows: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], share: float,
          max_epochs: int, seed: int) -> DataFrame:
    """Per leaf: ``epochs`` taken whole, and ``last``, the highest hash taken in the next epoch (or null).

    The token sum in hash order is first taken over slices of the hash range;
    only the one slice in which the budget runs out is summed row by row.
    """
    leaves = saved(rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    whole = F.floor(F.try_divide("budget", "tokens") + 1e-9)
    budgets = saved(leaf_budgets(leaves, levels, weights, share * total, max_epochs)
                    .withColumn("epochs", F.coalesce(whole, F.lit(0)).cast("int"))
                    .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
                    .select(*[F.col(p).alias(f"_{p}") for p in levels], "epochs", "rest"), "budgets")
    leaf = [f"_{p}" for p in levels]
    same = reduce(and_, [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in levels])
    turned = (rows.join(budgets.where("rest >= 0.5"), same).withColumn("turn", _turn(F.col("draw"), seed, F.col("epochs")))
              .select(*leaf, "rest", "tokens", "turn", F.shiftright("turn", 64 - SLICE_BITS).alias("slice")))
    earlier = lambda *by: (Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1))
    slices = (turned.groupBy(*leaf, "rest", "slice").agg(F.sum("tokens").alias("sum"))
              .withColumn("before", F.coalesce(F.sum("sum").over(earlier(*leaf).orderBy("slice")), F.lit(0)))
              .where(F.col("before") < F.col("rest")))
    edge = saved(slices.groupBy(*leaf).agg(F.max_by(F.struct("slice", "before"), "slice").alias("edge"))
                 .select(*[F.col(p).alias(f"_{p}") for p in leaf], "edge.slice", "edge.before"), "edges")
    at_edge = reduce(and_, [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in leaf])
    cut = (turned.join(edge.withColumnRenamed("slice", "at"), at_edge & (F.col("slice") == F.col("at")))
           .withColumn("sum", F.col("before") + F.coalesce(
               F.sum("tokens").over(earlier(*leaf).orderBy("turn")), F.lit(0)))
           .where(F.col("sum") < F.col("rest"))
           .groupBy(*leaf).agg(F.max("turn").alias("last"))
           .select(*[F.col(p).alias(f"_{p}") for p in leaf], "last"))
    return budgets.join(cut, at_edge, "left").select(*leaf, "epochs", "last")


def _counted(docs: DataFrame, levels: Mapping[str, Column], id_col: str, tokens: Column | None) -> DataFrame:
    text_col = "text" if "text" in docs.columns else None
    return saved(docs.select(F.col(id_col).alias("id"), *[c.alias(n) for n, c in levels.items()],
                             (word_count(F.col("text")) if tokens is None else tokens).alias("tokens"),
                             _draw(id_col, text_col).alias("draw")), "token-counts")


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], share: float = 1.0,
        max_epochs: int = 1, seed: int = 0, id_col: str = "doc_id", tokens: Column | None = None) -> DataFrame:
    """``id_col, <levels>, tokens, epoch``: one row for each time a document is used.

    ``levels`` names the grouping columns from the root down; ``weights`` maps
    a path of their values, such as ``("web", "en")``, to its weight among its
    siblings.  The budget is ``share`` of all tokens (by default the words of
    ``text``), and a document is used at most ``max_epochs`` times.  A leaf
    takes whole documents until its budget is met, so it may exceed it by less
    than one document.  Nulls form a group of their own.  Rows with equal ids
    are taken together, and so are rows without an id that have equal texts.
    Documents without tokens cost nothing and are used in the whole epochs of
    their leaf, and in the last one up to where it ends.
    """
    names = list(levels)
    rows = _counted(docs, levels, id_col, tokens)
    plan = saved(_plan(rows, names, weights, share, max_epochs, seed), "plan")
    same = reduce(and_, [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in names])
    times = _times(_turn(F.col("draw"), seed, F.col("epochs")), F.col("epochs"), F.col("last"))
    return (rows.join(plan, same).where(times > 0)
            .select(F.col("id").alias(id_col), *names, "tokens",
                    F.explode(F.sequence(F.lit(1), times)).alias("epoch")))


def keep_mixed(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], share: float = 1.0,
               seed: int = 0, id_col: str = "doc_id", tokens: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that :func:`mix` uses in a single epoch, with all their columns.

    Each row is judged where it stands, by the plan of its leaf, so texts are
    not moved unless there are too many leaves for every task to hold.
    """
    plan = saved(_plan(_counted(docs, levels, id_col, tokens), list(levels), weights, share, 1, seed), "plan")
    names = unused_names(docs, *levels, "epochs", "last")
    *leaf, epochs, last = map(F.col, names)
    same = reduce(and_, [c.eqNullSafe(p) for c, p in zip(levels.values(), leaf)])
    turn = _turn(_draw(id_col, "text" if "text" in docs.columns else None), seed, epochs)
    return docs.join(plan.toDF(*names), same).where(_times(turn, epochs, last) > 0).select(*docs.columns)
