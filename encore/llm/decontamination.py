"""Finding and removing benchmark passages in training documents.

Windows of ``size`` consecutive words (ASCII letters in lower case, punctuation ignored) of every benchmark item
go to the workers as a sorted array of hashes. Each document's windows are looked up there, every hit is verified
against the item's actual words, and all words of verified windows are marked. An item of fewer words counts as
one window of its whole length.

The array's size is checked: a benchmark with more than ``block_windows`` windows is matched block by block,
each pass adding to the marks of the one before, so nothing unbounded is ever broadcast and nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.words import LETTERS_DIGITS, cutter, slices, window_hashes
from encore.session import fresh_dir

#: Windows that are broadcast at once: about 100 MB with their words.
BLOCK_WINDOWS = 500_000


def _item_windows(size: int):
    """Per item and window: its words, their number and hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            out: list[tuple] = []
            for lo, hi, words in slices(batch.column(1), fold_case=True, word_bytes=LETTERS_DIGITS):
                hashes = words.hashes()
                for i in range(hi - lo):
                    a, b = int(words.first[i]), int(words.first[i + 1])
                    n = min(size, b - a)
                    if n:
                        start = np.arange(a, b - n + 1)
                        keep = np.zeros(len(words.start), bool)
                        for s, h in zip(start.tolist(), window_hashes(hashes, start, n).view(np.int64).tolist()):
                            keep[s : s + n] = True
                            out.append((ids[lo + i], n, h, words.kept_text(i, keep)))
                            keep[s : s + n] = False
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in out], t) for k, t in enumerate((pa.string(), pa.int32(), pa.int64(), pa.binary()))],
                ["item_id", "n", "hash", "words"],
            )

    return run


def mark(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``docs`` with ``hit_spans`` (array of [from, to) word numbers, ascending and disjoint), ``hit_items`` and ``n_words``.

    ``benchmark`` needs ``item_id`` and ``text``; items with equal ids count once, an item without id marks words
    but is not listed. Null or wordless texts, in either table, hit nothing. All columns of ``docs`` and repeated
    rows stay; an earlier column named like one of the three is replaced. An empty benchmark marks nothing.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "benchmark")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    items.mapInArrow(_item_windows(size), "item_id string, n int, hash long, words binary").distinct().write.parquet(path)
    windows = spark.read.parquet(path)
    n_blocks = max(1, -(-windows.count() // block_windows))
    block = F.pmod(F.xxhash64("hash"), F.lit(n_blocks))
    spans = T.ArrayType(T.ArrayType(T.IntegerType()))
    out = docs.drop("hit_spans", "hit_items", "n_words").withColumns(
        {"hit_spans": F.array().cast(spans), "hit_items": F.array().cast("array<string>"), "n_words": F.lit(0).cast("long")}
    )
    for k in range(n_blocks):
        known = spark.sparkContext.broadcast(_table(windows.where(block == k).collect()))
        out = out.mapInArrow(_marker(known, out.columns.index("text")), out.schema)
        if n_blocks > 1:
            out.write.parquet(step := fresh_dir(spark, "marked"))
            out = spark.read.parquet(step)
    return out


def _table(rows: list) -> dict[int, tuple[np.ndarray, dict[bytes, list[str]]]]:
    """By window length: the sorted hashes, and the item ids by the window's words."""
    hashes: dict = defaultdict(set)
    items: dict = defaultdict(lambda: defaultdict(list))
    for r in rows:
        hashes[r["n"]].add(r["hash"])
        found = items[r["n"]][bytes(r["words"])]
        if r["item_id"] is not None:
            found.append(r["item_id"])
    return {n: (np.sort(np.fromiter(h, np.int64, len(h)).view(np.uint64)), dict(items[n])) for n, h in hashes.items()}


def _marker(known, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            spans, items = batch.column(names.index("hit_spans")).to_pylist(), batch.column(names.index("hit_items")).to_pylist()
            counts = np.zeros(batch.num_rows, np.int64)
            for lo, hi, words in slices(batch.column(text_at), fold_case=True, word_bytes=LETTERS_DIGITS):
                counts[lo:hi] = words.counts
                hashes, text_of = words.hashes(), words.text_of()
                found: dict[int, np.ndarray] = {}
                for n, (sought, by_words) in known.value.items():
                    start = words.windows(n)
                    h = window_hashes(hashes, start, n)
                    at = np.searchsorted(sought, h)
                    at[at == len(sought)] = 0
                    for s in start[sought[at] == h].tolist():
                        i = int(text_of[s])
                        a, b = words.start[s : s + n].tolist(), words.end[s : s + n].tolist()
                        key = b" ".join(words.data[x:y].tobytes() for x, y in zip(a, b))
                        if key in by_words:
                            if i not in found:
                                found[i] = np.zeros(int(words.counts[i]), bool)
                                for x, y in spans[lo + i]:
                                    found[i][x:y] = True
                            found[i][s - words.first[i] : s - words.first[i] + n] = True
                            items[lo + i] = items[lo + i] + by_words[key]
                for i, hit in found.items():
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8)))
                    spans[lo + i] = edges.reshape(-1, 2).tolist()
                    items[lo + i] = sorted(set(items[lo + i]))
            new = {"hit_spans": spans, "hit_items": items, "n_words": counts}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(k) for k, f in enumerate(batch.schema)], schema=batch.schema
            )

    return run


def remove(docs: DataFrame, benchmark: DataFrame, size: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages: marked words go with the punctuation between them.

    A document of which more than ``max_share`` is benchmark text is dropped whole; untouched documents keep their
    exact text, and all columns stay.
    """
    marked = mark(docs, benchmark, size)
    share = F.coalesce(F.try_divide(F.aggregate("hit_spans", F.lit(0), lambda s, x: s + x[1] - x[0]), F.col("n_words")), F.lit(0.0))
    kept = marked.where(share <= max_share)
    return kept.mapInArrow(cutter(kept.columns, "hit_spans", LETTERS_DIGITS), kept.schema).select(*docs.columns)
