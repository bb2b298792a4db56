"""Appending a typed table to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
               properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows.

    Each executor task opens its own connection and commits every batch, so
    committed batches stay committed if a later one fails.  Timestamps
    without zone map to the database's timestamp type.
    """
    (df.write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .options(**(properties or {})).save())


def read_jdbc(spark: SparkSession, url: str, table: str, key: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table back; with ``key`` and bounds, in ``partitions`` parallel range queries."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if key is not None and lower is not None and upper is not None:
        r = (r.option("partitionColumn", key).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", partitions))
    return r.load()
