"""Storage layouts that let the reports skip data.

Posts are written partitioned by post type, so a report that wants
questions or answers lists only that directory, and sorted by ``parent_id``
inside each partition, so row-group statistics prune lookups by parent.
Users are range-partitioned and sorted by reputation.  Both are split on their
full sort key, which is unique, so no common value lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def write_for_queries(posts: DataFrame, users: DataFrame, target: str) -> dict[str, str]:
    base = target.rstrip("/")
    paths = {"posts": f"{base}/posts", "users": f"{base}/users"}
    (posts.repartitionByRange("post_type_id", "parent_id", "id")
     .sortWithinPartitions("post_type_id", "parent_id", "id")
     .write.mode("overwrite").partitionBy("post_type_id").parquet(paths["posts"]))
    (users.repartitionByRange("reputation", "id").sortWithinPartitions("reputation", "id")
     .write.mode("overwrite").parquet(paths["users"]))
    return paths


def read_posts(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read laid-out posts back with the stored column order and types."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(*columns)


def rows_per_type(posts_layout: DataFrame) -> DataFrame:
    return posts_layout.groupBy("post_type_id").agg(F.count(F.lit(1)).alias("rows"))
