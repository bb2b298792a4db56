"""The work folder and the tables that jobs leave in it."""

import pytest
from pyspark.sql import functions as F

from quarry import session


def test_local_folders_are_for_one_machine():
    assert session.on_one_machine("file", "spark://host:7077") and session.on_one_machine("file", "local-cluster[2,1,1024]")
    assert not session.on_one_machine("file", "local[8]") and not session.on_one_machine("hdfs", "yarn")


def test_a_job_leaves_only_its_result(spark):
    made = []

    @session.leaves_result_only
    def job(spark, n):
        step = session.saved(spark.range(n), "step")
        made.extend(step.inputFiles())
        return session.saved(step.where("id > 2"), "other").withColumn("twice", F.col("id") * 2)

    result = job(spark, 6)
    assert sorted(map(tuple, result.collect())) == [(3, 6), (4, 8), (5, 10)]
    assert made and not any(session.path_exists(spark, f) for f in made)


def test_other_folders_are_never_removed(spark, tmp_path):
    with pytest.raises(ValueError):
        session.remove(spark, str(tmp_path))
    assert tmp_path.exists()
