"""Text quality by a byte-level convolutional network, written and trained in NumPy.

A text's bytes are cut into overlapping chunks that cover the whole document. In each chunk learned filters of a
few bytes slide over every position and the strongest response of each is kept; a small layer turns these into
chunk features. The document's features are their mean and maximum over its chunks, and a logistic unit makes one
probability of them.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import stored

#: Labelled documents that the network is trained on, half of them of each class if there are as many.
SAMPLE_DOCS = 1_600
#: Bytes of a chunk and from one chunk to the next; filter width, filters, chunk features.
CHUNK, STEP, WIDTH, FILTERS, FEATURES = 256, 192, 5, 24, 12
#: Chunks of one labelled text that the network is trained on.
MOST_CHUNKS = 32


def chunk_starts(n: int) -> np.ndarray:
    """Starts of the chunks of a text of n bytes; the last chunk ends with the text."""
    return np.append(np.arange(0, max(1, n - CHUNK), STEP), max(0, n - CHUNK)) if n > CHUNK else np.zeros(1, np.int64)


class Network:
    """Weights and both passes; the same seed and rows give the same network."""

    def __init__(self, seed: int = 3):
        self.trained = True
        r = np.random.default_rng(seed)
        self.p = {
            "filters": r.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            "hidden": r.normal(0, FILTERS**-0.5, (FILTERS, FEATURES)).astype(np.float32),
            "hidden_bias": np.zeros(FEATURES, np.float32),
            "out": r.normal(0, 0.2, 2 * FEATURES).astype(np.float32),
            "out_bias": np.zeros(1, np.float32),
        }

    def pooled(self, data: np.ndarray, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter in every chunk of one text, and where it is; by default chunks cover it."""
        data = np.concatenate([data, np.zeros(max(0, WIDTH - len(data)) + WIDTH - 1, np.uint8)]) if len(data) < CHUNK else data
        n = len(data) - WIDTH + 1
        responses = self.p["filters"][0][data[:n]]
        for k in range(1, WIDTH):
            responses += self.p["filters"][k][data[k : k + n]]
        starts = chunk_starts(len(data)) if starts is None else starts
        ends = np.minimum(starts + CHUNK - WIDTH + 1, n)
        where = np.empty((len(starts), FILTERS), np.int64)
        for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist())):
            where[i] = responses[a:b].argmax(0) + a
        return np.take_along_axis(responses, where, 0), where

    def strongest(self, data: np.ndarray) -> np.ndarray:
        """As `pooled`, without the places; long texts go in parts, so memory stays bounded."""
        if len(data) < CHUNK:
            return self.pooled(data)[0]
        starts, out = chunk_starts(len(data)), []
        for i in range(0, len(starts), 64):
            part = starts[i : i + 64]
            block = data[part[0] : part[-1] + CHUNK]
            n = len(block) - WIDTH + 1
            responses = self.p["filters"][0][block[:n]]
            for k in range(1, WIDTH):
                responses += self.p["filters"][k][block[k : k + n]]
            edges = np.column_stack([part - part[0], np.minimum(part - part[0] + CHUNK - WIDTH + 1, n)]).ravel()
            edges = edges[:-1] if edges[-1] == n else edges
            out.append(np.maximum.reduceat(responses, edges, 0)[::2])
        return np.concatenate(out)

    def document(self, strongest: np.ndarray) -> tuple[float, tuple]:
        h = np.tanh(np.maximum(strongest, 0) @ self.p["hidden"] + self.p["hidden_bias"])
        top = h.argmax(0)
        features = np.concatenate([h.mean(0), h[top, np.arange(FEATURES)]])
        return float(1 / (1 + np.exp(-np.clip(features @ self.p["out"] + self.p["out_bias"][0], -30, 30)))), (h, top, features)

    def score(self, text: str | None) -> float:
        """Probability that a text is good; an empty text is scored like any other."""
        if not self.trained:
            return 1.0
        return self.document(self.strongest(np.frombuffer((text or "").encode(), np.uint8)))[0]

    def gradient(self, data: np.ndarray, starts: np.ndarray | None, label: int, weight: float, into: dict[str, np.ndarray]) -> None:
        strongest, where = self.pooled(data, starts)
        score, (h, top, features) = self.document(strongest)
        d = np.float32((score - label) * weight)
        into["out"] += d * features
        into["out_bias"] += d
        dh = np.repeat(d * self.p["out"][None, :FEATURES] / len(h), len(h), 0)
        dh[top, np.arange(FEATURES)] += d * self.p["out"][FEATURES:]
        dz = dh * (1 - h * h)
        into["hidden"] += np.maximum(strongest, 0).T @ dz
        into["hidden_bias"] += dz.sum(0)
        dr = (dz @ self.p["hidden"].T) * (strongest > 0)
        padded = np.concatenate([data, np.zeros(2 * WIDTH, np.uint8)])
        columns = np.broadcast_to(np.arange(FILTERS), where.shape)
        for k in range(WIDTH):
            np.add.at(into["filters"][k], (padded[where + k], columns), dr)


def drawn_chunks(text: str, most: int = MOST_CHUNKS) -> list[bytes]:
    """A text's chunks, or ``most`` of them at even distances, the first and the last among them."""
    data = text.encode()
    starts = chunk_starts(len(data))
    if len(starts) > most:
        starts = starts[np.linspace(0, len(starts) - 1, most).astype(int)]
    return [data[a : a + CHUNK] for a in starts.tolist()]


def train(texts: list[list[bytes]], labels: list[int], steps: int = 800, batch: int = 16, rate: float = 0.004, seed: int = 3) -> Network:
    """Fit by Adam in about ``steps`` updates, however few texts there are; both classes weigh the same.

    Every text is given as its `drawn_chunks`. Without texts of both classes nothing tells them apart: a warning is
    given, and every text scores 1, so that a filter by quality keeps all.
    """
    net, order = Network(seed), np.random.default_rng(seed)
    data = [np.frombuffer(b"".join(t), np.uint8) for t in texts]
    starts = [np.arange(len(t)) * CHUNK for t in texts]
    good = sum(labels)
    if not 0 < good < len(labels):
        warnings.warn(f"quality can't be learned from {good} good and {len(labels) - good} bad texts: every text will score 1", stacklevel=2)
        net.trained = False
        return net
    weights = {1: len(labels) / 2 / good, 0: len(labels) / 2 / (len(labels) - good)}
    first, second = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    in_epoch = -(-len(data) // batch)
    epochs = -(-steps // in_epoch)
    step, steps = 0, epochs * in_epoch
    for _ in range(epochs):
        shuffled = order.permutation(len(data))
        for i in range(0, len(data), batch):
            g = {k: np.zeros_like(v) for k, v in net.p.items()}
            for j in shuffled[i : i + batch]:
                net.gradient(data[j], starts[j], labels[j], weights[labels[j]] / batch, g)
            step += 1
            now = rate * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for k, v in net.p.items():
                first[k] += 0.1 * (g[k] - first[k])
                second[k] += 0.001 * (g[k] ** 2 - second[k])
                v -= now * first[k] / (np.sqrt(second[k]) + 1e-8)
    return net


def learn(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Network:
    """Train on a sample of labelled documents (``doc_id, text``; ``doc_id, quality``), the same for the same rows.

    At most ``sample_docs`` different texts of any length are used, the classes in equal parts, and of each text at most
    `MOST_CHUNKS` chunks. Null and empty texts, null ids and null labels teach nothing. The sample is drawn from hashes;
    only its own texts leave the workers.
    """
    spark = docs.sparkSession
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    texts = docs.where("length(text) > 0").select("doc_id", F.xxhash64("text").alias("mark"), "text")
    distinct = texts.drop("text").join(known, "doc_id").groupBy("quality", "mark").agg(F.min("doc_id").alias("doc_id"))
    distinct = stored(distinct, "labelled")
    counts, most = {r["quality"]: r["n"] for r in distinct.groupBy("quality").agg(F.count("*").alias("n")).collect()}, sample_docs // 2
    chosen = []
    for quality in (0, 1):
        # marks are evenly spread, so those below a limit are about as many as wanted, however many texts there are
        share = min(1.0, (most + 8 * most**0.5 + 8) / max(1, counts.get(quality, 0)))
        few = distinct.where((F.col("quality") == quality) & (F.col("mark") <= int(-(2**63) + share * (2**64 - 1025))))
        chosen += few.orderBy("mark").limit(most).collect()
    if not chosen:
        return train([], [])
    chosen = F.broadcast(spark.createDataFrame(chosen, distinct.schema))
    rows = texts.join(chosen, ["doc_id", "mark"]).select("quality", "mark", "text").mapInArrow(_drawn, "quality long, mark long, chunks array<binary>")
    # rows may be repeated
    found = sorted({(r["quality"], r["mark"]): r["chunks"] for r in rows.collect()}.items())
    return train([[bytes(c) for c in chunks] for _, chunks in found], [quality for (quality, _), _ in found])


def _drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = pa.array([drawn_chunks(t.as_py()) for t in batch.column(2)], pa.list_(pa.binary()))
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), batch.column(1), chunks], ["quality", "mark", "chunks"])


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) of every whole text; null counts as empty.

    Rows, repeated ones too, and other columns stay; an earlier column of that name is replaced.
    """
    docs = docs.drop("quality_score")
    at = docs.columns.index("text")
    known = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([known.value.score(t.as_py()) for t in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(run, docs.withColumn("quality_score", F.lit(0.0)).schema)
