"""Streaming tallies survive restarts and redelivered rows."""

from datetime import datetime

from quarry.session import new_dir
from quarry.streaming import jobs as S

SCHEMA = "id long, post_id long, vote_type_id short, creation_date timestamp_ntz"


def test_vote_tally_across_restarts(spark):
    work = new_dir(spark, "test-stream")
    landing = f"{work}/landing"
    first = [(1, 10, 2, datetime(2020, 1, 5)), (2, 10, 2, datetime(2020, 1, 6)), (2, 10, 2, datetime(2020, 1, 6))]
    late = [(3, 10, 3, datetime(2019, 1, 1)), (1, 10, 2, datetime(2020, 1, 5)), (4, None, 2, datetime(2020, 1, 1)),
            (5, 11, None, datetime(2020, 1, 1))]
    for batch in (first, late):
        spark.createDataFrame(batch, SCHEMA).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).parquet(landing)
        S.start_vote_tally(stream, f"{work}/out", f"{work}/ck")
    # A restart with no new input changes nothing.
    S.start_vote_tally(spark.readStream.schema(SCHEMA).parquet(landing), f"{work}/out", f"{work}/ck")
    got = sorted((tuple(r) for r in S.read_vote_tally(spark, f"{work}/out").collect()), key=repr)
    assert got == sorted([(10, 2, 2), (10, 3, 1), (11, None, 1)], key=repr)
