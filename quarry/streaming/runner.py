"""Running a streaming query to completion and reading its batch outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

BATCH = "batch_id"


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``.

    A replayed batch overwrites its own folder, so the output is exactly
    once even when the query stops between writing and committing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")
    return write


def run_available(writer, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The row from the newest batch for each key of an update-mode output.

    Keys may be NULL (a NULL group is a group of its own).
    """
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != BATCH]
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).select(*cols)
