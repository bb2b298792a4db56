"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round is a
grouped ``min`` (partially aggregated, so a hub node is cheap) and a join;
the number of rounds grows with the logarithm of the component size, not
with the length of its chains.  The edge set is checkpointed to the shared
checkpoint folder after every round, which cuts the lineage and lets a job
that loses an executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.session import saved


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    e = _both_ways(edges)
    m = e.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (e.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    e = edges.select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo"))
    m = e.groupBy("hi").agg(F.least(F.col("hi"), F.min("lo")).alias("m"))
    j = e.join(m, "hi")
    out = (j.select(F.col("lo").alias("u"), F.col("m").alias("v"))
           .unionByName(j.select(F.col("hi").alias("u"), F.col("m").alias("v"))))
    return out.where(F.col("u") != F.col("v")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Row count and two order-free checksums: equal for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
                           F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every endpoint of ``edges`` (columns ``u``, ``v``).

    ``component`` is the smallest node id of the component.  Repeated and
    reversed edges add nothing; a self-loop gives a component of one node.
    """
    edges = saved(edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
                  .distinct(), "edges")
    cur = edges.where(F.col("u") != F.col("v"))
    before = _digest(cur)
    while before[0]:
        cur = saved(_small_star(_large_star(cur)).select(
            F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")), "edges")
        after = _digest(cur)
        if after == before:
            break
        before = after
    nodes = _both_ways(edges).select(F.col("u").alias("node")).distinct()
    labels = (_both_ways(cur).groupBy(F.col("u").alias("node"))
              .agg(F.least(F.col("node"), F.min("v")).alias("component")))
    return (nodes.join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
