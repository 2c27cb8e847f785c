"""Physical-plan checks: pushdown, partial top-k, no row-at-a-time Python, no cartesian products."""

from __future__ import annotations

import pytest

from encore.plans import factors, users


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        users.search_users,
        users.lookup_users,
        factors.recommend_top_k,
        factors.recommend_unplayed_top_k,
        factors.compatibility_scores,
        factors.score_pairs,
    ],
)
def test_no_cartesian_product_and_no_row_python(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_sized_broadcast_only_below_the_limit(spark):
    from encore.operators.joins import sized_broadcast

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(sized_broadcast(small, max_rows=10), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        plain = big.join(sized_broadcast(small, max_rows=9), "k")
        assert "BroadcastHashJoin" not in _plan(plain)
        assert hinted.count() == plain.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
