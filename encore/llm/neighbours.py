"""Approximate nearest neighbours by inner product, over several shifted Hilbert curves.

Vectors are projected to a few dimensions in a different direction for every curve, and each curve puts them in
one order that keeps near ones near. The order is cut into blocks. A query is compared with its own block and the
neighbouring ones on every curve, and the best of all curves are ranked by their exact inner product.

How many curves and neighbouring blocks are needed depends on the data, so it is measured: some sample queries are
answered by brute force, and the cheapest choice that finds their neighbours is taken. Clustered vectors need little
more than their own block; vectors without any structure need wide windows.

A task holds some queries that lie together on a curve. The vectors of all blocks in their windows stream past, and
each query keeps only its best so far: what leaves the task is one short list per query and curve.

For vectors of different length, one more coordinate makes all of them equally long, so that the largest inner
product is also the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.hilbert import hilbert_keys
from encore.session import fresh_dir

CURVES, DIMENSIONS, BITS = 16, 8, 4
#: Vectors in one block, most blocks on a curve (larger ones are split), and vectors they are laid out from.
BLOCK, MOST_BLOCKS, LAYOUT_SAMPLE = 1_000, 1_000, 10_000
#: Queries answered by brute force to measure the windows, and the recall they must reach on them.
TRIAL_QUERIES, TRIAL_RECALL = 200, 0.95
#: Queries that a task holds at once, and vectors that it compares them with at once.
HELD_QUERIES, TILE = 4_096, 1_024


class Curves:
    """Directions, scales and block borders of all curves, laid out from a sample of vectors."""

    def __init__(self, sample: np.ndarray, longest: float, blocks: int, seed: int = 5):
        r = np.random.default_rng(seed)
        self.longest = longest
        n = sample.shape[1] + 1
        self.directions = [np.linalg.qr(r.normal(size=(n, n)))[0][:, : min(DIMENSIONS, n)] for _ in range(CURVES)]
        self.shifts = r.random((CURVES, self.directions[0].shape[1]))
        rows = self.equal_length(sample)
        self.scales = [((rows @ d).mean(0), (rows @ d).std(0) + 1e-12) for d in self.directions]
        at = (np.arange(1, blocks) * len(sample)) // blocks
        self.borders = [np.sort(self._key(rows, c))[at] for c in range(CURVES)]

    def equal_length(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest])

    def _key(self, rows: np.ndarray, curve: int) -> np.ndarray:
        mean, spread = self.scales[curve]
        cells = ((rows @ self.directions[curve] - mean) / spread + 3) / 6 * ((1 << BITS) - 1) + self.shifts[curve]
        return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS)

    def blocks(self, vectors: np.ndarray, as_queries: bool) -> np.ndarray:
        """Block of each vector on each curve; a query's length does not matter, so it is brought to full length."""
        if as_queries:
            vectors = vectors / np.sqrt((vectors**2).sum(1))[:, None] * self.longest
        rows = self.equal_length(vectors)
        return np.column_stack([np.searchsorted(b, self._key(rows, c), side="right") for c, b in enumerate(self.borders)])


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Numbers and exact scores of each query's k best vectors, ties to the smaller id."""
    products, out = queries @ vectors.T, []
    for q, row in zip(queries, products):
        # the product of the matrices may round alike vectors apart, so near ties are scored again, one by one
        near = np.flatnonzero(row >= np.partition(row, -k)[-k] - 1e-9) if len(row) > k else np.arange(len(row))
        score = (vectors[near] * q).sum(1)
        order = np.lexsort((ids[near], -score))[:k]
        out.append((near[order], score[order]))
    return out


def _place(curves, as_queries: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                blocks = curves.value.blocks(_matrix(batch.column(1)), as_queries).tolist()
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.list_(pa.int32()))], [*batch.schema.names, "blocks"])

    return run


def _trial(trial, k: int):
    """Brute force over one batch: the best vectors for each sample query, with their blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, blocks = batch.column(0).to_numpy(), batch.column(batch.schema.names.index("blocks"))
                for i, (found, scores) in enumerate(_best(trial.value, _matrix(batch.column(1)), ids, k)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([i] * len(found), pa.int32()), pa.array(ids[found]), pa.array(scores), blocks.take(pa.array(found))],
                        ["trial", "vec_id", "score", "blocks"],
                    )

    return run


class _Best:
    """The k best vectors for each of some queries, while vectors stream past."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.rows, self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.least = np.full(len(queries), -np.inf)

    def see(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        products = self.queries @ vectors.T
        least = self.least
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(products, -self.k, axis=1)[:, -self.k])
        # the product of the matrices may round alike vectors apart, so all that come near are scored one by one
        row, at = np.nonzero(products >= least[:, None] - 1e-9)
        rows, ids = np.concatenate([self.rows, row]), np.concatenate([self.ids, ids[at]])
        scores = np.concatenate([self.scores, (vectors[at] * self.queries[row]).sum(1)])
        order = np.lexsort((ids, -scores, rows))
        rows = rows[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = order[rank < self.k]
        self.rows, self.ids, self.scores = rows[rank < self.k], ids[best], scores[best]
        self.least[rows[rank == self.k - 1]] = scores[order[rank == self.k - 1]]


_STREAM = ["curve", "home", "part", "query", "id", "vector"]


def _stream(k: int):
    """Per curve, home and part: its queries come first, then the vectors of their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, numbers, held, best = None, [], [], None

        def done() -> Iterator[pa.RecordBatch]:
            if best is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(numbers)[best.rows]), pa.array(best.ids), pa.array(best.scores)], ["query", "vec_id", "score"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
            starts = np.append(0, np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1)
            for a, b in zip(starts.tolist(), np.append(starts[1:], len(keys)).tolist()):
                if tuple(keys[a, :3]) != key:
                    yield from done()
                    key, numbers, held, best = tuple(keys[a, :3]), [], [], None
                ids, vectors = batch.column(4).slice(a, b - a).to_numpy(), _matrix(batch.column(5).slice(a, b - a))
                if keys[a, 3]:
                    numbers.append(ids)
                    held.append(vectors)
                elif held:
                    best = best or _Best(np.concatenate(held), k)
                    for at in range(0, len(ids), TILE):
                        best.see(vectors[at : at + TILE], ids[at : at + TILE])
        yield from done()

    return run


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest found of every query, best first, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; a vector is never its own neighbour. Vectors that are null, zero
    or hold a null or non-finite component take no part, nor do those without id; all others need the same number
    of components. Of equal vectors only the k + 1 smallest ids can be among the nearest, so a vector that fills
    half the table costs no more than others. Rows with equal ids count once each. Other columns are ignored. An
    empty table gives no rows.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    # a null component makes the length null; a component that is not finite makes it infinite or not a number
    usable = F.col("vec_id").isNotNull() & (length > 0) & (length < float("inf"))
    same = [F.xxhash64("embedding").alias("same"), F.hash("embedding").alias("same2")]

    def used(rows: DataFrame) -> DataFrame:
        return rows.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), *same)

    copies = Window.partitionBy("same", "same2").orderBy("vec_id")
    few = used(vectors).withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).drop("n")
    few.write.parquet(path := fresh_dir(spark, "vectors"))
    few = spark.read.parquet(path)
    asked = used(queries)
    n, longest = few.agg(F.count("*"), F.max(F.sqrt(F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x)))).first()
    if not n:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).where("false")

    blocks = max(1, min(MOST_BLOCKS, n // BLOCK))
    sample = few.orderBy(F.xxhash64("vec_id"), "vec_id").limit(LAYOUT_SAMPLE).select("vector").toArrow()
    curves = spark.sparkContext.broadcast(Curves(_matrix(sample["vector"]), longest, blocks))
    few.mapInArrow(_place(curves, False), few.withColumn("blocks", F.lit(None).cast("array<int>")).schema).write.parquet(path := fresh_dir(spark, "curves"))
    few = spark.read.parquet(path)
    first = asked.withColumn("n", F.row_number().over(copies)).where("n = 1").select(F.col("vec_id").alias("query"), "vector", *[F.col(c) for c in ("same", "same2")])
    first.mapInArrow(_place(curves, True), first.withColumn("blocks", F.lit(None).cast("array<int>")).schema).write.parquet(path := fresh_dir(spark, "queries"))
    first = spark.read.parquet(path)

    curves_used, reach = _window(few, first, k, blocks)
    # queries of neighbouring blocks have one home; a vector goes to every home whose queries' windows reach it
    size = max(1, reach)
    homes, held = -(-blocks // size), max(1, -(-first.count() // HELD_QUERIES))
    on_curve = F.posexplode(F.slice("blocks", 1, curves_used)).alias("curve", "block")
    sent = first.select(F.col("query").alias("id"), "vector", on_curve).select(
        "curve", F.floor(F.col("block") / size).cast("int").alias("home"), F.pmod(F.xxhash64("id"), F.lit(held)).cast("int").alias("part"), F.lit(True).alias("query"), "id", "vector"
    )
    lowest, highest = (F.floor((F.col("block") + r) / size).cast("int") for r in (-reach, reach))
    windows = F.sequence(F.greatest(lowest, F.lit(0)), F.least(highest, F.lit(homes - 1)))
    stored = few.select(F.col("vec_id").alias("id"), "vector", on_curve).select("curve", F.explode(windows).alias("home"), "id", "vector")
    stored = stored.select("curve", "home", F.explode(F.sequence(F.lit(0), F.lit(held - 1))).alias("part"), F.lit(False).alias("query"), "id", "vector")
    together = ["curve", "home", "part"]
    rows = sent.unionByName(stored).repartition(*together).sortWithinPartitions(*together, F.desc("query"))
    found = rows.select(*_STREAM).mapInArrow(_stream(k + 1), "query long, vec_id long, score double")
    # a vector found on several curves counts once
    found = found.groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    order = [F.desc("score"), F.asc("vec_id")]
    best = found.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("n") <= k + 1)
    best = best.join(first.select("query", "same", "same2"), "query").select("same", "same2", "vec_id", "score")
    answers = asked.select(F.col("vec_id").alias("query_id"), "same", "same2").join(best, ["same", "same2"]).where("query_id != vec_id")
    ranked = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _window(stored: DataFrame, queries: DataFrame, k: int, blocks: int) -> tuple[int, int]:
    """Curves, and neighbouring blocks on either side, with which the sample queries reach the recall at least cost."""
    spark = stored.sparkSession
    trial = queries.orderBy(F.xxhash64("query"), "query").limit(TRIAL_QUERIES).select("vector", "blocks").toArrow()
    if blocks == 1 or not trial.num_rows:
        return 1, 0
    known = spark.sparkContext.broadcast(_matrix(trial["vector"]))
    found = stored.mapInArrow(_trial(known, k + 1), "trial int, vec_id long, score double, blocks array<int>")
    best = Window.partitionBy("trial").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).select("trial", "blocks").toArrow()
    own = _matrix(trial["blocks"])[found["trial"].to_numpy()]
    away = np.abs(_matrix(found["blocks"]) - own)
    choices = []
    for n in (CURVES // 4, CURVES // 2, CURVES):
        reach = int(np.quantile(away[:, :n].min(1), TRIAL_RECALL, method="higher"))
        choices.append((n * min(blocks, 3 * reach + 1), n, reach))
    return min(choices)[1:]
