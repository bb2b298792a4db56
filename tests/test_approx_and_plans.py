"""Approximate reports within their bounds, and the shape of the report plans."""

import math

import pytest

from quarry import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.tag_pair_stats, jobs.negative_accepted_answers, jobs.tag_answer_stats,
                                 jobs.post_vote_totals, jobs.user_activity])
def test_report_plans_stay_in_the_jvm(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_report_scans_prune_and_push_down(spark, sf01):
    df = jobs.tag_pair_stats(spark, sf01)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "body" not in text.lower().replace("nobody", "")
    assert "PushedFilters" in text and "EqualTo(post_type_id,1)" in text
    assert "StringContains(tags," in text
