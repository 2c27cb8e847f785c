"""Stored-factor scoring, compatibility and the user page against their expected-result SQL."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.operators import factors as X
from encore.plans import factors as J
from encore.plans import factors_sql as JS
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for

CASES = [
    (J.score_pairs, JS.SCORE_PAIRS),
    (J.join_predictions, JS.JOIN_PREDICTIONS),
    (J.rmse_from_factors, JS.RMSE_FROM_FACTORS),
    (J.factor_stats, JS.FACTOR_STATS),
    (J.recommend_top_k, JS.RECOMMEND_TOP_K),
    (J.compatibility_scores, JS.COMPATIBILITY_SCORES),
    (J.compatibility_centered, JS.COMPATIBILITY_CENTERED),
    (J.round_compatibility, JS.ROUND_COMPATIBILITY),
    (J.recommendation_list, JS.RECOMMENDATION_LIST),
    (J.recommend_unplayed_top_k, JS.RECOMMEND_UNPLAYED_TOP_K),
    (J.recommend_for_looked_up_users, JS.RECOMMEND_FOR_LOOKED_UP_USERS),
    (J.recommendations_already_played, JS.RECOMMENDATIONS_ALREADY_PLAYED),
    (J.user_page_favorites, JS.USER_PAGE_FAVORITES),
    (J.user_page_recommendations, JS.USER_PAGE_RECOMMENDATIONS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    got = job(spark, tables_dir)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck_for(tables_dir), sql), places=4, columns=got.columns)


def test_top_k_blocks_agree_with_brute_force(spark):
    rng = np.random.default_rng(7)
    users = [(i, rng.normal(size=4).astype(np.float32).tolist()) for i in range(37)]
    items = [(f"t{j:03d}", rng.normal(size=4).astype(np.float32).tolist()) for j in range(53)]
    items.append(("t999", items[0][1]))  # an exact tie with t000
    uf = spark.createDataFrame(users, "user_id long, features array<float>")
    tf = spark.createDataFrame(items, "traid string, features array<float>")
    exclude = spark.createDataFrame([(0, "t000"), (1, "t001"), (5, "nope")], "user_id long, traid string")
    for ex in (None, exclude):
        got = X.top_k_by_dot(uf, tf, 5, exclude=ex, block_users=8, block_items=16)
        got = sorted((r.user_id, r.position, r.traid) for r in got.collect())
        banned = {(0, "t000"), (1, "t001")} if ex is not None else set()
        want = []
        for u, uv in users:
            cand = [
                (-sum(float(a) * float(b) for a, b in zip(uv, iv)), t)
                for t, iv in items
                if (u, t) not in banned
            ]
            for pos, (_, t) in enumerate(sorted(cand)[:5], start=1):
                want.append((u, pos, t))
        assert got == sorted(want)


def _clustered(rng, n, groups=12, rank=6):
    """Vectors in narrow groups, some of them zero, some repeated."""
    v = rng.normal(size=(groups, rank)).repeat(-(-n // groups), 0)[:n] + rng.normal(size=(n, rank)) * 0.05
    v = v * rng.uniform(0.2, 3, (n, 1))
    v[::40], v[1::50] = 0, v[3]
    return v.astype(np.float32)


def test_bounds_rule_out_cells_but_no_item(spark):
    rng = np.random.default_rng(9)
    users, items = _clustered(rng, 90), _clustered(rng, 3_000)
    uf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(users)], "user_id long, features array<float>")
    tf = spark.createDataFrame([(f"t{i:04d}", v.tolist()) for i, v in enumerate(items)], "traid string, features array<float>")
    exclude = spark.createDataFrame([(i, f"t{j:04d}") for i in range(9) for j in range(i, 3_000, 7)], "user_id long, traid string")
    for ex in (None, exclude):
        got = X.bounded_top_k(uf, tf, 5, exclude=ex, block_users=16, cell_items=100)
        want = X.top_k_by_dot(uf, tf, 5, exclude=ex)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

    cells, directions = X.direction_cells(tf, "traid", 30)
    stats = cells.groupBy("_cell").agg(F.count("*").alias("n"), F.min("_cos").alias("cos"), F.max("_norm").alias("longest"), F.min("_norm").alias("shortest"))
    bounds = X.CellBounds(stats.toPandas(), directions)
    upper, scores = bounds.of(users.astype(float)), users.astype(float) @ items.T.astype(float)
    of_item = {r["traid"]: r["_cell"] for r in cells.collect()}
    column = np.searchsorted(bounds.cells, [of_item[f"t{i:04d}"] for i in range(3_000)])
    assert (scores <= upper[:, column]).all()
    some = users.any(axis=1)
    searched = (upper >= np.sort(scores, axis=1)[:, -5][:, None])[some] @ bounds.sizes
    assert searched.mean() < 0.3 * 3_000


def test_pairs_are_compared_in_half_the_memory_and_ranked_exactly():
    rng = np.random.default_rng(5)
    # many items differ by less than single precision can tell, and lengths would overflow it
    users, items = rng.normal(size=(512, 6)) * 1e25, rng.normal(size=(64, 6)).repeat(64, 0) * (1 + rng.normal(size=(4_096, 1)) * 1e-9) * 1e25
    stats = pd.DataFrame({"_cell": [0], "n": [4_096], "cos": [-1.0], "longest": [np.linalg.norm(items, axis=1).max()], "shortest": [0.0]})
    known = SimpleNamespace(value=X.CellBounds(stats, np.eye(6)[:1]))
    left = pa.table({"user": np.arange(512), "features": users.tolist(), "item": pa.nulls(512, pa.int64())})
    right = pa.table({"item": np.arange(4_096), "features": items.tolist(), "_cell": np.zeros(4_096, np.int64)})
    tracemalloc.start()
    got = X._search_block(known, 5, "user", "item")(left, right).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    scores = sum(np.multiply.outer(users[:, j], items[:, j]) for j in range(6))
    want = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert (got.sort_values(["user", "score", "item"], ascending=[True, False, True])["item"].to_numpy().reshape(-1, 5) == want).all()
    assert peak < 28e6


def test_a_vector_travels_once_per_block_not_once_per_cell(spark, monkeypatch):
    def count_rows(known, k, user_col, item_col):
        def run(left, right):
            return pa.table({user_col: left[user_col], item_col: right[item_col].take(pa.array([0] * len(left))), "score": [1.0] * len(left)})

        return run

    monkeypatch.setattr(X, "_search_block", count_rows)
    rng = np.random.default_rng(4)
    uf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 6)))], "user_id long, features array<float>")
    tf = spark.createDataFrame([(f"t{i}", v.tolist()) for i, v in enumerate(rng.normal(size=(2_000, 6)))], "traid string, features array<float>")
    # all vectors are about equally near, so bounds rule out little; the 2,000 tracks lie in 40 directions but in one block
    assert X.bounded_top_k(uf, tf, 50, cell_items=50).count() == 300


def test_pairs_scored_in_blocks_equal_those_joined(spark):
    rng = np.random.default_rng(2)
    uf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(_clustered(rng, 60))], "user_id long, features array<float>")
    tf = spark.createDataFrame([(f"t{i}", v.tolist()) for i, v in enumerate(_clustered(rng, 80))], "traid string, features array<float>")
    pairs = spark.createDataFrame([(i % 70, f"t{i % 90}", float(i)) for i in range(900)] + [(None, "t1", 0.0), (1, None, 0.0)], "user_id long, traid string, rating double")
    joined = X.score_pairs(pairs, uf, tf)
    blocks = X.score_pairs_in_blocks(pairs, uf, tf, block_users=16, block_items=16)
    assert blocks.columns == joined.columns
    assert sorted(map(tuple, blocks.collect())) == sorted(map(tuple, joined.collect()))


def test_a_table_is_small_by_rows_and_bytes(spark):
    from encore.operators.joins import is_small

    vectors = spark.range(100).selectExpr("id", "array_repeat(0.5f, 50) features")
    assert is_small(vectors)
    assert not is_small(vectors, max_rows=99)
    assert not is_small(vectors, max_bytes=40_000)


def test_top_k_with_one_sided_blocks(spark):
    # three users over many user blocks: most blocks have tracks but no users
    uf = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "user_id long, features array<float>")
    tf = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 2.0])], "traid string, features array<float>")
    got = sorted((r.user_id, r.position, r.traid) for r in X.top_k_by_dot(uf, tf, 1, block_users=1, block_items=1).collect())
    assert got == [(1, 1, "a"), (2, 1, "b"), (3, 1, "b")]


def test_compatibility_literal_values(spark):
    stats = spark.createDataFrame(
        [(1.8915400505065918, 0.04677919744523831)], "max_value double, avg_value double"
    ).select(
        "max_value", "avg_value",
        ((F.col("max_value") - F.col("avg_value")) / 50).alias("upper"),
        (F.col("avg_value") / 50).alias("lower"),
    )
    scores = spark.createDataFrame(
        [(1.8915400505065918,), (1.0,), (0.04677919744523831,), (0.04,), (0.0,), (-0.1,)], "score double"
    )
    got = [round(r.comp, 3) for r in X.with_compatibility(scores, stats).collect()]
    assert got == pytest.approx([101.268, 77.104, 51.268, 7.246, 50.0, 156.885], abs=1e-3)


def test_shown_compatibility_rounds_decimal_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (None,)], "comp float")
    got = [r[0] for r in df.select(X.shown_compatibility("comp")).collect()]
    assert [None if v is None else float(v) for v in got] == [1.01, 2.68, None]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_top_k_recall_and_exact_scores(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    approx = J.approx_recommend_top_k(spark, tables_dir).toPandas()
    exact = J.recommend_top_k(spark, tables_dir).toPandas()
    assert (approx.groupby("user_id").traid.nunique() == 10).all()
    assert set(approx.user_id) == set(exact.user_id)
    hits = approx.merge(exact[["user_id", "traid"]], on=["user_id", "traid"])
    assert len(hits) / len(approx) >= 0.9
    con = duck_for(tables_dir)
    true = con.execute(
        "SELECT u.user_id, t.traid, list_dot_product(u.features::DOUBLE[], t.features::DOUBLE[]) AS s "
        "FROM user_factors u, track_factors t"
    ).df()
    both = approx.merge(true, on=["user_id", "traid"])
    assert len(both) == len(approx)
    assert np.allclose(both.score, both.s, rtol=1e-6, atol=1e-9)


def test_block_selection_matches_a_stable_sort():
    from encore.operators.factors import _top_k_cells

    rng = np.random.default_rng(1)
    for _ in range(300):
        b, t, k = rng.integers(1, 6), rng.integers(1, 30), rng.integers(1, 12)
        s = rng.integers(-3, 4, size=(b, t)).astype(float)  # few distinct values: many ties
        s[rng.random((b, t)) < 0.2] = -np.inf
        rows, cols = _top_k_cells(s, k)
        got = sorted(zip(rows.tolist(), cols.tolist()))
        want = sorted(
            (i, j) for i in range(b) for j in np.argsort(-s[i], kind="stable")[: min(k, t)].tolist()
        )
        assert got == want


def test_centered_compatibility_is_monotone_and_clamped(spark):
    stats = spark.createDataFrame([(1.9, 0.05)], "max_value double, avg_value double").select(
        "max_value", "avg_value",
        ((F.col("max_value") - F.col("avg_value")) / 50).alias("upper"),
        (F.col("avg_value") / 50).alias("lower"),
    )
    grid = [(-3.0 + i * 0.01,) for i in range(600)]
    scores = spark.createDataFrame(grid, "score double")
    comp = [r.comp for r in X.with_compatibility(scores, stats, "centered").orderBy("score").collect()]
    assert all(0.0 <= c <= 100.0 for c in comp)
    assert all(b >= a for a, b in zip(comp, comp[1:]))


def test_zero_divisor_gives_null_compatibility(spark):
    stats = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0)], "max_value double, avg_value double, upper double, lower double")
    scores = spark.createDataFrame([(0.5,), (-0.5,)], "score double")
    assert [r.comp for r in X.with_compatibility(scores, stats).collect()] == [None, None]


def test_approx_top_k_on_a_tiny_catalogue(spark):
    uf = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "user_id long, features array<float>")
    tf = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 2.0])], "traid string, features array<float>")
    got = sorted((r.user_id, r.position, r.traid) for r in X.approx_top_k_by_dot(uf, tf, 10).collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (2, 1, "b"), (2, 2, "a")]


def test_centred_compatibility_is_missing_where_nothing_can_be_divided(spark):
    recs = spark.createDataFrame([(1, 3.0), (2, 1.0), (3, 500.0)], "user_id int, score double")
    stats = "avg_value double, upper double, lower double"

    def comp(upper, lower):
        row = spark.createDataFrame([(2.0, upper, lower)], stats)
        return [r["comp"] for r in X.with_compatibility(recs, row, "centered").orderBy("user_id").collect()]

    assert comp(0.0, 0.5) == [None, 48.0, None]
    assert comp(0.5, 0.0) == [52.0, None, 100.0]


def test_scoring_width_follows_the_cluster(spark):
    most = X.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    assert [X._width(spark, n) for n in (1, most, 974_000)] == [1, most, most]


def test_vectors_go_only_to_blocks_with_pairs_for_them(spark):
    # every block has a pair, but each user and each track is in one pair only
    pairs = spark.range(64).selectExpr("id % 4 as _ub", "id div 4 % 4 as _ib", "id as user_id", "concat('t', id) as traid")
    users = spark.range(80).selectExpr("id as user_id", "array(1.0F) as features")
    tracks = spark.range(80).selectExpr("concat('t', id) as traid", "array(1.0F) as features")
    for factors, key in ((users, "user_id"), (tracks, "traid")):
        sent = X.vectors_for_blocks(pairs, factors, key)
        assert sorted(sent.select("_ub", "_ib", key).collect()) == sorted(pairs.select("_ub", "_ib", key).collect())
