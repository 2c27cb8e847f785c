"""The backoff model's probabilities sum to one, whatever part of it the workers hold."""

import itertools

import numpy as np
import pytest

from encore.llm import katz

ROWS = [(1, "a b c a b"), (2, "a b d"), (3, "a a a c"), (4, None), (5, ""), (6, "B a Z"), (6, "B a Z"), (None, "x y")]
WORDS = ["a", "b", "c", "d", "x", "y", "z", "never-seen"]


def scores(spark, texts, model):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return np.array([10**r["score"] for r in sorted(katz.score(df, model).collect(), key=lambda r: r["doc_id"])])


@pytest.mark.parametrize("sizes", [{}, {"held_words": 3, "held_pairs": 2}, {"held_words": 2, "held_pairs": 1}])
def test_probabilities_sum_to_one(spark, sizes):
    model = katz.fit(spark.createDataFrame(ROWS, "doc_id long, text string"), **sizes)
    none = scores(spark, [""], model)[0]
    one = scores(spark, WORDS, model)
    two = scores(spark, [" ".join(p) for p in itertools.product(WORDS, WORDS)], model).reshape(8, 8)
    # two[w, x] / one[w] is P(x after w) P(end after x) / P(end after w); that each word's successors sum to one
    # gives the reciprocals of P(end after w), and with them the sum over what may start a text
    reciprocal = np.linalg.solve(np.eye(8) - two / one[:, None], np.ones(8))
    assert none + one @ reciprocal == pytest.approx(1)
    assert ((reciprocal > 1) & np.isfinite(reciprocal)).all()


def test_rows_keep_their_number(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string")
    found = katz.score(df, katz.fit(df)).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in found) == [(0, 3), (1, 6), (2, 4), (3, 5), (4, 1), (5, 1), (6, 4), (6, 4)]
    assert all(r["n_known"] == r["n_tokens"] for r in found)


def test_empty_table_teaches_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = katz.fit(empty)
    assert katz.score(empty, model).count() == 0
    assert np.isfinite(scores(spark, ["a b"], model)).all()


def test_pairs_of_rare_words_are_counted(spark):
    """More words than any fixed vocabulary has, each seen twice, always before the same one."""
    rows = [(i, f"left{i} right{i} " * 2) for i in range(60_000)]
    model = katz.fit(spark.createDataFrame(rows, "doc_id long, text string"), held_words=100, held_pairs=100)
    some = range(0, 60_000, 6_000)
    seen = scores(spark, [f"left{i} right{i}" for i in some], model)
    other = scores(spark, [f"left{i} right{i + 1}" for i in some], model)
    assert (seen > 1000 * other).all()
