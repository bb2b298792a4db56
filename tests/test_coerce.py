"""Typing rules for raw archive values."""

from datetime import datetime

from pyspark.sql import functions as F

from quarry import schema as S
from quarry.functions import coerce as C


def typed(spark, values, kind):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(C.coerce(F.col("v"), kind).alias("t")).collect()]


def test_integers(spark):
    assert typed(spark, ["12", " 12 ", "+5", "-1", "007", "1.5", "1e3", "", None, "2147483648"], S.INT) == \
        [12, 12, 5, -1, 7, None, None, None, None, None]
    assert typed(spark, ["32767", "32768"], S.SMALLINT) == [32767, None]


def test_booleans(spark):
    assert typed(spark, ["True", "1", "False", "yes", "t", " true", "", None], S.BOOL) == \
        [True, True, False, False, False, False, False, None]


def test_timestamps(spark):
    assert typed(spark, ["2020-01-02T03:04:05.678", "2020-01-02T03:04:05Z", "2020-01-02", "2020", "2020-1-2",
                         "2020-02-30", ""], S.TIMESTAMP) == [
        datetime(2020, 1, 2, 3, 4, 5, 678000), datetime(2020, 1, 2, 3, 4, 5), datetime(2020, 1, 2),
        None, None, None, None]


def test_text_kept_exactly(spark):
    assert typed(spark, ["", " pad ", "007", "null"], S.TEXT) == ["", " pad ", "007", "null"]
