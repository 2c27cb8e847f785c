"""Passages that repeat across documents, found on a de Bruijn graph of words.

Every window of ``size`` words is an edge of the graph. An edge repeats when documents with different ids hold
it; the first of them keeps the passage. Following repeated edges along a document, neighbours merge into one
path, and each path is a span of words to remove.

A copy of a whole earlier text needs no edges: all of its windows repeat, and the first holder stands for it.

Few other edges repeat, so most are ruled out before any is shuffled: of the short word groups in a window the one with
the smallest hash is its anchor. Equal windows have equal anchors and neighbouring windows mostly share theirs, so
a fifth as many anchors as words go through the first aggregation. Only windows whose anchor occurs in several
documents become edges. Edges are matched by two independent 64-bit hashes: even among 10**15 windows, two different
ones are taken for the same with a probability below one in a hundred million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import Words, cutter, mix, slices, window_hashes
from encore.session import fresh_dir

#: Words in an anchor.
ANCHOR = 5
_LAST = 2**63 - 1
#: In place of a text's repeated edges: all of them.
_ALL = -1
#: Makes the second hash of an edge differ from the first.
_OTHER = np.uint64(0xA0761D6478BD642F)


def _anchors(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first window, number of windows, anchor."""
    starts = words.windows(size)
    if not len(starts):
        return starts, starts, np.empty(0, np.uint64)
    short = min(ANCHOR, size)
    groups = window_hashes(hashes, np.arange(len(hashes) - short + 1), short)
    least = groups[starts]
    for k in range(1, size - short + 1):
        np.minimum(least, groups[starts + k], out=least)
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)
    # a document's last window and the next one's first are never neighbours, whatever their numbers
    text_of = words.text_of()[starts]
    new[1:] |= text_of[1:] != text_of[:-1]
    at = np.flatnonzero(new)
    return starts[at], np.diff(np.append(at, len(starts))), least[at]


def _emit_anchors(size: int, with_runs: bool):
    """Each document's anchors; with runs, each run's number in its document as well."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for lo, hi, words in slices(batch.column(2)):
                start, _, anchor = _anchors(words, words.hashes(), size)
                text = words.text_of()[start] if len(start) else start
                columns = {"anchor": anchor.view(np.int64), "id": ids[lo + text]}
                if with_runs:
                    number = np.arange(len(text)) - np.searchsorted(text, np.arange(hi - lo))[text]
                    columns |= {"key": keys[lo + text], "run": number.astype(np.int32)}
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _emit_edges(size: int):
    """The windows of a document's listed runs; ``later`` where an earlier document has the anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, runs = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for lo, hi, words in slices(batch.column(2)):
                hashes = words.hashes()
                start, n, _ = _anchors(words, hashes, size)
                first = np.searchsorted(words.text_of()[start] if len(start) else start, np.arange(hi - lo))
                listed = runs.slice(lo, hi - lo)
                text, listed = np.repeat(np.arange(hi - lo), listed.value_lengths().to_numpy()), listed.flatten().to_numpy()
                # equal rows list their runs twice
                chosen = np.unique((first[text] + (listed >> 1)) * 2 + (listed & 1))
                chosen, later = chosen >> 1, (chosen & 1).astype(bool)
                step = np.arange(n[chosen].sum()) - np.repeat(np.cumsum(n[chosen]) - n[chosen], n[chosen])
                start, later = np.repeat(start[chosen], n[chosen]) + step, np.repeat(later, n[chosen])
                text = words.text_of()[start] if len(start) else start
                yield pa.RecordBatch.from_pydict({
                    "hash": window_hashes(hashes, start, size).view(np.int64),
                    "hash2": window_hashes(mix(hashes ^ _OTHER), start, size).view(np.int64),
                    "id": ids[lo + text],
                    "key": keys[lo + text],
                    "word": (start - words.first[text]).astype(np.int32),
                    "later": later,
                })

    return run


def _compact(size: int, columns: list[str]):
    """Merge a document's repeated edges into paths: spans of words. A copy is one span, unless it is too short for a window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_at = columns.index("text")
        for batch in batches:
            spans, row = [], batch.column(0).flatten()
            for edges in batch.column(1):
                edges = np.unique(edges.values.to_numpy()) if edges.is_valid else np.empty(0, np.int32)
                breaks = np.flatnonzero(np.diff(edges) > size) + 1
                first, last = np.append(0, breaks), np.append(breaks, len(edges)) - 1
                spans.append(np.column_stack([edges[first], edges[last] + size]).tolist() if len(edges) else [])
            copies = [i for i, s in enumerate(spans) if s and s[0][0] == _ALL]
            for lo, _, words in slices(row[text_at].take(pa.array(copies, pa.int64()))):
                for i, n in zip(copies[lo:], words.counts.tolist()):
                    spans[i] = [[0, n]] if n >= size else []
            new = pa.array(spans, pa.list_(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([*row, new], [*columns, "repeated_spans"])

    return run


def find(docs: DataFrame, size: int = 13) -> DataFrame:
    """``docs`` with ``repeated_spans``: [from, to) word numbers covered by windows that a smaller ``doc_id`` also has.

    Windows are judged on the texts as given. Null ids count as larger than all others, so their repeats yield to
    documents with an id, but not to each other; so do rows with equal ids. Null texts and texts of fewer than
    ``size`` words have no windows. All rows and other columns stay; an earlier column of that name is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("repeated_spans")
    own = {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)), "_key": F.xxhash64("text")}
    texts = docs.select(*[c.alias(name) for name, c in own.items()], "text")

    named = texts.where("text is not null").select("_id", "_key", F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"))
    copied = named.groupBy("digest").agg(F.min("_id").alias("first"), F.max("_id").alias("last")).where("first < last").drop("last")
    copies = named.join(copied, "digest").where("_id > first").select(F.col("_id").alias("id"), F.col("_key").alias("key")).distinct()
    copies.write.parquet(path := fresh_dir(spark, "copies"))
    copies = spark.read.parquet(path)

    anchors = texts.mapInArrow(_emit_anchors(size, False), "anchor long, id long")
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    shared.write.parquet(path := fresh_dir(spark, "anchors"))
    runs = texts.mapInArrow(_emit_anchors(size, True), "anchor long, id long, key long, run int").join(spark.read.parquet(path), "anchor")
    listed = F.collect_list(F.col("run") * 2 + (F.col("id") > F.col("first")).cast("int"))
    runs.groupBy("id", "key").agg(listed.alias("runs")).join(copies, ["id", "key"], "left_anti").write.parquet(path := fresh_dir(spark, "runs"))
    runs = spark.read.parquet(path)

    listed = texts.join(runs, (F.col("_id") == F.col("id")) & (F.col("_key") == F.col("key"))).select("_id", "_key", "text", "runs")
    edges = listed.mapInArrow(_emit_edges(size), "hash long, hash2 long, id long, key long, word int, later boolean")
    holders = edges.groupBy("hash", "hash2").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # joined by another key than they were counted by, both sides are dealt anew, and Spark can split a very frequent edge
    edge = [F.col("hash").bitwiseXOR(F.col("hash2")).alias("edge"), "hash2"]
    later = edges.where("later").select(*edge, "id", "key", "word").join(holders.select(*edge, "first"), ["edge", "hash2"]).where("id > first")
    later = later.groupBy("id", "key").agg(F.collect_list("word").alias("edges"))
    later.union(copies.select("id", "key", F.array(F.lit(_ALL)))).write.parquet(path := fresh_dir(spark, "edges"))
    later = spark.read.parquet(path)

    rows = docs.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in own.items()])
    rows = rows.join(later, (F.col("_id") == F.col("id")) & (F.col("_key") == F.col("key")), "left").select("row", "edges")
    return rows.mapInArrow(_compact(size, docs.columns), docs.withColumn("repeated_spans", F.lit(None).cast("array<array<int>>")).schema)


def remove(docs: DataFrame, size: int = 13) -> DataFrame:
    """``docs`` without repeated spans: their first holder keeps them. Rows and columns stay, other text is untouched."""
    found = find(docs, size)
    return found.mapInArrow(cutter(found.columns, "repeated_spans"), found.schema).select(*docs.columns)
