"""Reports over links between posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.operators.components import connected_components

DUPLICATE_LINK = 3


def duplicate_clusters(post_links: DataFrame) -> DataFrame:
    """Clusters of posts joined by duplicate links, followed transitively.

    ``post_id, cluster_id`` (smallest id in the cluster) and ``cluster_size``.
    Links count whether or not the posts exist.
    """
    edges = (post_links.where((F.col("link_type_id") == DUPLICATE_LINK) & F.col("post_id").isNotNull()
                              & F.col("related_post_id").isNotNull())
             .select(F.col("post_id").alias("u"), F.col("related_post_id").alias("v")))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("post_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))

