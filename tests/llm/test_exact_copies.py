"""Exact copies against a dictionary of normalised texts."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np

from encore.llm import exact_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted((d, min(ids), len(ids), d == min(ids), sha256(t.encode()).hexdigest()) for t, ids in groups.items() for d in ids)


def test_groups_equal_a_plain_version(spark):
    texts = ["", None, " ", "\t\n", "a b", "a  b", "a\r\nb", "a b", " a b", "A b", "x" * 300_000, "x" * 299_999 + "y"]
    rows = [(1_000 - i, texts[i % len(texts)]) for i in range(200)] + [(2_000 + i, f"hot\n{i % 3}") for i in range(600)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int").repartition(9)
    assert sorted(tuple(r) for r in exact_copies.find(docs).collect()) == expected(rows)


def test_texts_with_one_key_are_told_apart(spark):
    import pyarrow as pa

    rows = {"key": [5, 5, 5, 6], "text": ["a", "b", "a", "a"], "ids": [[1], [2], [3], [4]], "least": [1, 2, 3, 4], "entry": [0, 1, 2, 3]}
    out = next(exact_copies._chain(iter([pa.RecordBatch.from_pydict(rows)])))
    assert out.column(1).to_pylist() == [0, 1, 0, 0]


def test_repeated_and_missing_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string").repartition(5)
    rows = exact_copies.find(docs).collect()
    assert sorted((r["keep_id"] or 0, r["group_size"]) for r in rows if r["kept"]) == [(0, 2), (1, 3)]
    assert exact_copies.find(docs.where("false")).count() == 0


def test_the_directory_doubles_until_no_bucket_is_overfull():
    sizes = np.array([1, 1, 1, 1, 9, 0, 3, 3])
    assert exact_copies.directory(sizes, 20).tolist() == [0] * 8
    # the upper half is too large, and so is its lower half, of which one slot holds nearly all
    assert exact_copies.directory(sizes, 6).tolist() == [0, 0, 0, 0, 1, 2, 3, 3]
