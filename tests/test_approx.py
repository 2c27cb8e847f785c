"""Approximate jobs checked against exact counts within their stated error."""

from __future__ import annotations

import pandas as pd
import pytest

from encore.operators import approx as A
from encore.plans import approx as J
from tests.conftest import duck_for

KEPT = """
SELECT traid, CAST(substr(userid, 6) AS INTEGER) AS user_id FROM play_log
WHERE traid IS NOT NULL AND traid <> '' AND regexp_full_match(substr(userid, 6), '[+-]?[0-9]+')
  AND TRY_CAST(substr(userid, 6) AS INTEGER) IS NOT NULL
"""


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_track_listeners_within_error(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = J.approx_track_listeners(spark, tables_dir).toPandas().set_index("traid")
    exact = duck_for(tables_dir).execute(
        f"SELECT traid, count(*) AS plays, count(DISTINCT user_id) AS n FROM ({KEPT}) GROUP BY traid"
    ).df().set_index("traid")
    assert set(got.index) == set(exact.index)
    both = got.join(exact)
    assert (both.n_plays == both.plays).all()
    small = both[both.n <= 100]
    assert ((small.approx_listeners - small.n).abs() <= 1).all()
    large = both[both.n > 100]
    if len(large):
        rel = (large.approx_listeners - large.n).abs() / large.n
        assert (rel <= 0.05).mean() >= 0.95


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_top_tracks_within_error(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = J.approx_top_tracks(spark, tables_dir).toPandas().set_index("traid")
    exact = duck_for(tables_dir).execute(f"SELECT traid, count(*) AS n FROM ({KEPT}) GROUP BY traid").df()
    total = exact.n.sum()
    margin = 0.001 * total
    exact = exact.set_index("traid").n
    assert len(got) <= 100
    assert ((got.approx_plays - exact[got.index]).abs() <= margin).all()
    kth = exact.nlargest(100).iloc[-1]
    assert set(exact[exact > kth + margin].index) <= set(got.index)


def test_top_items_with_tiny_capacity_and_many_partitions(spark):
    rows = [("hot",)] * 400 + [(f"k{i % 50}",) for i in range(600)]
    df = spark.createDataFrame(rows, "traid string").repartition(7)
    got = A.top_items(df, "traid", k=5, capacity=20).toPandas().set_index("traid")
    exact = pd.Series([r[0] for r in rows]).value_counts()
    assert got.index[0] == "hot"
    assert ((exact[got.index] - got.approx_count) >= 0).all()
    assert ((exact[got.index] - got.approx_count) <= len(rows) / 21).all()


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_quantile_ranks_within_error(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = J.approx_pair_count_quantiles(spark, tables_dir).collect()
    counts = duck_for(tables_dir).execute(f"SELECT count(*) AS c FROM ({KEPT}) GROUP BY user_id, traid").df().c
    n = len(counts)
    assert sorted(r.q for r in got) == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        lo, hi = (counts < r.value).sum(), (counts <= r.value).sum()
        target = r.q * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
