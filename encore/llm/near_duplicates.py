"""Near duplicates: an n-gram Jaccard join with Bayesian pruning.

Exact copies of a text become one node first. Every text gets MinHash values of its word n-grams; texts that agree
on a band of them are candidates. Candidates are compared a few values at a time, and a pair is dropped as soon as
the posterior probability that its similarity reaches the threshold, given the agreements so far, falls below a
tolerance. The texts that remain connected are then compared exactly, every pair of them.

For the exact comparison a text is not its words but the set of n-grams in which it differs from one text of its group.
Near duplicates differ in few, and the similarity of two texts follows from their differences alone.

A large group is split into blocks, and each pair of blocks is one row with a bounded number of members: pairs are
worked out inside it as arrays and leave it only as counts and as links to a representative. A member is sent once for
every block of its group, so only groups of many thousand different texts send anything more than once; no pair within a
group is left out, and no group lands in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected
from encore.llm.words import mix, slices, window_hashes
from encore.session import fresh_dir

#: Bands and MinHash values in each: a pair at similarity 0.8 is missed with probability 2e-6.
BANDS, ROWS = 25, 4
#: Values compared before each look at the posterior, and the probability below which a pair is dropped.
STEP, TOLERANCE = 10, 1e-6
#: MinHash signatures in one block of a large band.
SIGNED = 8192
#: Texts in one block of a large group, and bytes of their differences.
BLOCK, BLOCK_BYTES = 1024, 1 << 24
#: Texts that meet one copy of the text they are told apart from.
SPREAD = 256

_HASHES = BANDS * ROWS
_FACTORS = np.random.default_rng(11).integers(0, 2**63, _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fewest_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """Agreements among the first 10, 20, ... values with which a pair may still reach the threshold.

    With a uniform prior the similarity after m agreements in n values follows Beta(m + 1, n - m + 1), which
    exceeds t as probably as n + 1 draws at t succeed at most m times.
    """
    out = []
    for n in range(STEP, _HASHES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts: number of the first, hashes of all n-grams, and where each text's begin (one more at the end).

    A text with fewer than ``size`` words is one n-gram; one without words has none.
    """
    for lo, hi, words in slices(column):
        hashes, counts = words.hashes(), words.counts
        start = words.windows(size)
        grams = window_hashes(hashes, start, size)
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            whole = np.concatenate([window_hashes(hashes, words.first[i : i + 1], int(counts[i])) for i in short])
            start = np.concatenate([start, words.first[short]])
            order = np.argsort(start, kind="stable")
            start, grams = start[order], np.concatenate([grams, whole])[order]
        yield lo, grams, np.searchsorted(start, words.first)


def _signer(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, _HASHES), np.uint16)
            some = np.zeros(batch.num_rows, bool)
            for lo, grams, first in shingle_sets(batch.column(2), size):
                full = np.flatnonzero(np.diff(first))
                some[lo + full] = True
                if len(full):
                    for k, factor in enumerate(_FACTORS):
                        least = np.minimum.reduceat((grams * factor) >> np.uint64(24), first[full])
                        out[lo + full, k] = mix(least) & np.uint64(0xFFFF)
            signs = pa.array([out[i].tobytes() if some[i] else None for i in range(batch.num_rows)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), signs], ["doc_id", "node", "signs"])

    return run


def _labels(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Smallest member number of each member's component; ``near(i, others)`` marks the others that i is linked to.

    A member that was reached is not looked for again: a group of near copies takes one look at each of them.
    """
    label, left = np.arange(n), np.arange(n)
    while len(left):
        first, left = int(left[0]), left[1:]
        reached = [first]
        while reached and len(left):
            hit = near(reached.pop(), left)
            label[left[hit]] = first
            reached += left[hit].tolist()
            left = left[~hit]
    return label


def _prune(threshold: float):
    fewest = fewest_matches(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column(0):
                nodes, signs = (members.values.field(c).to_pylist() for c in ("node", "signs"))
                # in this order all groups with the same texts name the same representative
                order = sorted(range(len(nodes)), key=nodes.__getitem__)
                signs = np.frombuffer(b"".join([signs[i] for i in order]), np.uint16).reshape(len(nodes), _HASHES)

                def near(i: int, others: np.ndarray) -> np.ndarray:
                    stay, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
                    for k, least in enumerate(fewest):
                        part = slice(k * STEP, (k + 1) * STEP)
                        matches = matches + (signs[others[stay], part] == signs[i, part]).sum(1)
                        stay, matches = stay[matches >= least], matches[matches >= least]
                        if not len(stay):
                            break
                    hit = np.zeros(len(others), bool)
                    hit[stay] = True
                    return hit

                for i, k in enumerate(_labels(len(nodes), near).tolist()):
                    if i != k:
                        a.append(nodes[order[i]])
                        b.append(nodes[order[k]])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])

    return run


def _gram_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, grams, first in shingle_sets(column, size):
        for a, b in zip(first, first[1:]):
            yield np.unique(grams[a:b])


def _differences(size: int):
    """How many n-grams a text has, and those that only it or only the leading text before it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leading = np.empty(0, np.uint64)
        for batch in batches:
            grams, unlike, leads = [], [], batch.column("leads").to_pylist()
            for leads_next, own in zip(leads, _gram_sets(batch.column("text"), size)):
                if leads_next:
                    leading = own
                else:
                    grams.append(len(own))
                    unlike.append(np.setxor1d(leading, own, assume_unique=True).tobytes())
            others = batch.select(["component", "part", "node", "copies"]).filter(pa.array([not x for x in leads], pa.bool_()))
            columns = [*others.columns, pa.array(grams, pa.int64()), pa.array(unlike, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*others.schema.names, "grams", "unlike"])

    return run


def similar_pairs(grams: np.ndarray, unlike: list[np.ndarray], threshold: float) -> np.ndarray:
    """Symmetric matrix of the texts whose n-gram sets reach the threshold.

    ``grams`` are the sizes of the sets, ``unlike`` their differences from one set R. Two sets share the differences
    that both have, and what both have of R; counted together this is |A & B| = |dA & dB| + (|A| - |dA| + |B| - |dB|) / 2.
    """
    n, lengths = len(grams), np.array([len(d) for d in unlike])
    _, number, times = np.unique(np.concatenate(unlike), return_inverse=True, return_counts=True)
    # what one text alone has is common to no pair
    several = times[number] > 1
    number, owner = number[several], np.repeat(np.arange(n), lengths)[several]
    first = np.searchsorted(owner, np.arange(n + 1))
    half = (grams - lengths) / 2
    similar, held = np.zeros((n, n), bool), np.zeros(len(times), bool)
    for i in range(n - 1):
        own, later = number[first[i] : first[i + 1]], slice(first[i + 1], None)
        held[own] = True
        both = np.bincount(owner[later][held[number[later]]] - i - 1, minlength=n - i - 1)
        held[own] = False
        common = both + half[i] + half[i + 1 :]
        similar[i, i + 1 :] = common >= threshold * (grams[i] + grams[i + 1 :] - common) - 1e-9
    return similar | similar.T


def _verify(threshold: float):
    """Exact similarity of every pair in a group of one block, and of every pair across two blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, list, list] = ([], [], [])
            for group in batch.column(0):
                members = sorted(group.as_py(), key=lambda m: m["node"])
                grams, blocks, copies = (np.array([m[c] for m in members]) for c in ("grams", "block", "copies"))
                linked = similar_pairs(grams, [np.frombuffer(m["unlike"], np.uint64) for m in members], threshold)
                if (blocks != blocks[0]).any():
                    linked &= blocks[:, None] != blocks
                links, label = linked @ copies, _labels(len(members), lambda i, others: linked[i, others])
                for i in np.flatnonzero(links).tolist():
                    out[0].append(members[i]["node"])
                    out[1].append(members[int(label[i])]["node"])
                    out[2].append(int(links[i]))
            types = (pa.binary(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(out, types)], ["a", "b", "links"])

    return run


def _part(count: Column) -> Column:
    """One of ``count`` parts of a group for each node."""
    return F.when(count > 1, F.pmod(F.xxhash64("node"), count)).otherwise(0).cast("int")


def _blocks(members: DataFrame, key: str) -> DataFrame:
    """Each member once for every pair of blocks that its own block is in; ``blocks`` is their number in its group."""
    count = F.col("blocks").cast("int")
    members = members.withColumn("block", _part(count)).withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
    # with several blocks, a pair of equal blocks compares a block with itself
    members = members.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return members.drop("other", "blocks").withColumnRenamed(key, "key")


def classes(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """``doc_id, class_id, n_links, node, component`` of every row of ``docs`` (``doc_id, text``).

    ``n_links`` counts the other documents whose word n-grams have a Jaccard similarity of at least ``threshold``,
    exact copies included. Documents connected by links form a class, named by its smallest ``doc_id``. A null
    text or one without words is linked to nothing but its exact copies. Null ids never name a class that has
    another id. Repeated rows are copies of each other; other columns are ignored. ``node`` stands for the text and
    ``component`` for the class, also where classes share an id because ids repeat.
    """
    spark = docs.sparkSession
    node = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    texts = docs.select("doc_id", node.alias("node"), "text")

    texts.mapInArrow(_signer(size), texts.select("doc_id", "node", F.lit(None).cast("binary").alias("signs")).schema).write.parquet(path := fresh_dir(spark, "signs"))
    signed = spark.read.parquet(path)
    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.max("signs").alias("signs"))
    nodes.write.parquet(path := fresh_dir(spark, "nodes"))
    nodes = spark.read.parquet(path)

    band = F.explode(F.array(*[F.xxhash64(F.lit(i), F.substring("signs", 8 * i + 1, 8)) for i in range(BANDS)]))
    bands = nodes.where("signs is not null").select("node", band.alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band", F.ceil(F.col("n") / SIGNED).alias("blocks"))
    shared.write.parquet(path := fresh_dir(spark, "bands"))
    members = _blocks(bands.join(spark.read.parquet(path), "band"), "band").join(nodes.select("node", "signs"), "node")
    groups = members.groupBy("key", "low", "high").agg(F.collect_list(F.struct("node", "signs")).alias("members"))
    close = connected(groups.select("members").mapInArrow(_prune(threshold), "a binary, b binary"))
    close.write.parquet(path := fresh_dir(spark, "close"))
    close = spark.read.parquet(path)

    sizes = close.groupBy("component").agg(F.count("*").alias("n"))
    close = close.join(sizes, "component").join(nodes.select("node", "first_id", "copies"), "node")
    # one document of each copied text brings the text along
    picked = texts.join(close, (texts["node"] == close["node"]) & texts["doc_id"].eqNullSafe(close["first_id"])).drop(texts["node"])
    parts = F.ceil(F.col("n") / SPREAD).cast("int")
    picked.select("component", "node", "copies", "text", "n", _part(parts).alias("part")).write.parquet(path := fresh_dir(spark, "picked"))
    picked = spark.read.parquet(path)
    leading = picked.where("node = component").dropDuplicates(["component"])
    leading = leading.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn("leads", F.lit(True))
    # each part of a group follows its copy of the leading text
    rows = picked.withColumn("leads", F.lit(False)).unionByName(leading).drop("n")
    rows = rows.repartition("component", "part").sortWithinPartitions("component", "part", F.desc("leads"))
    unlike = rows.mapInArrow(_differences(size), "component binary, part int, node binary, copies long, grams long, unlike binary")
    # rows that repeat with their id bring a text along more than once
    unlike.dropDuplicates(["node"]).write.parquet(path := fresh_dir(spark, "differences"))
    unlike = spark.read.parquet(path)
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.length("unlike")) / BLOCK_BYTES, F.lit(1)))
    sized = unlike.groupBy("component").agg(blocks.alias("blocks"), F.max("part").alias("parts"))
    # by part as well, so that a large group's members do not meet in one task
    sized = sized.select("component", "blocks", F.explode(F.sequence(F.lit(0), "parts")).alias("part"))
    members = _blocks(unlike.join(sized, ["component", "part"]).drop("part"), "component")
    groups = members.groupBy("key", "low", "high").agg(F.collect_list(F.struct("node", "block", "copies", "grams", "unlike")).alias("members"))
    groups.select("members").mapInArrow(_verify(threshold), "a binary, b binary, links long").write.parquet(path := fresh_dir(spark, "links"))
    found = spark.read.parquet(path)

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = connected(found).join(links, "node", "left").join(nodes.select("node", "first_id"), "node")
    names = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    named = named.join(names, "component").select("node", "component", "class_id", "links")
    known = nodes.select("node", "first_id", "copies").join(named, "node", "left")
    known = known.select(
        "node",
        F.coalesce("component", "node").alias("component"),
        F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("class_id")).alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    known.write.parquet(path := fresh_dir(spark, "classes"))
    return signed.select("doc_id", "node").join(spark.read.parquet(path), "node").select("doc_id", "class_id", "n_links", "node", "component")


def keep_one(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """``docs`` with one row of every class: that with the smallest ``doc_id``, and one of its repeats.

    All columns stay. Texts without words are near duplicates of their exact copies only.
    """
    last = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    found = classes(docs, threshold, size)
    kept = found.groupBy("component").agg(F.min(F.struct(last.alias("id"), "node")).alias("first")).select("first.*")
    node = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    rows = docs.select(F.struct("*").alias("row"), last.alias("id"), node.alias("node")).join(kept, ["id", "node"])
    return rows.dropDuplicates(["id", "node"]).select("row.*")
