"""Redelivered rows.

Votes, comments and badges may be delivered twice; rows that share an id are
identical copies, so keeping one row per id is exact.  The shuffle is keyed
by id, which is never hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    return df.dropDuplicates([key])
