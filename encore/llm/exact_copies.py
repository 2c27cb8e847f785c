"""Exact copies of texts, found with an extendible-hash index on shared files.

Texts are equal when they are identical after every run of white space became one blank. The first bits of a text's
64-bit key name a slot of the directory, and each slot points to a bucket. The directory starts with one slot; while a
bucket holds more bytes than it should, the directory doubles and the overfull buckets split, each by one more bit.

A bucket is a range of keys. Its owner task reads the bucket's texts in key order and chains those with the same key:
a text joins a link of the chain only if all bytes agree, so a collision of keys never merges two texts. The index
keeps, for every link, where its rows came from.

A text that fills a third of a table can't be split by any bit. So every reading task first puts its equal texts
together, comparing bytes, and sends each text once, with the ids of its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import fresh_dir, shuffle_partitions

#: Text bytes that a bucket should hold at most, and the number of bits after which the directory stops doubling.
BUCKET_BYTES, MOST_BITS = 2 << 20, 20
#: Text bytes and row ids that a reading task holds before it sends them on.
HELD_BYTES, HELD_ROWS = 32 << 20, 500_000

_ENTRY = "bucket int, key long, text string, ids array<long>, least long"
_LINK = "key long, link int, entry long, least long, n long, digest string, ids array<long>"


def directory(sizes: np.ndarray, most_bytes: int = BUCKET_BYTES) -> np.ndarray:
    """Bucket of every slot, given the bytes of all keys by their first bits (a power of two of them).

    Each bucket covers neighbouring slots that share their first bits; only one with a single slot may hold more than
    ``most_bytes``.
    """
    slots = np.zeros(1, np.int64)
    while True:
        held = np.bincount(slots, sizes.reshape(len(slots), -1).sum(1))
        full = (held > most_bytes)[slots]
        if not full.any() or len(slots) == len(sizes):
            return np.repeat(slots, len(sizes) // len(slots))
        # the directory doubles; of an overfull bucket's slots, every other one now leads to a bucket of its own
        new = np.repeat(slots, 2) * 2 + np.where(np.repeat(full, 2), np.arange(2 * len(slots)) % 2, 0)
        slots = np.unique(new, return_inverse=True)[1]


def normalised(text: str = "text"):
    """The text with one blank for every run of white space; null is empty."""
    # single blanks, which most runs are, stay as they are and need no replacing
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _entries(buckets):
    """Equal texts of a task put together: bucket, key, text and the ids of its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, str], list] = {}
        size = rows = 0
        for batch in batches:
            for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = held.get((key, text))
                if ids is None:
                    ids = held[key, text] = []
                    size += len(text)
                ids.append(doc_id)
            rows += batch.num_rows
            if size > HELD_BYTES or rows > HELD_ROWS:
                yield from _sent(held, buckets.value)
                held, size, rows = {}, 0, 0
        yield from _sent(held, buckets.value)

    return run


def _sent(held: dict[tuple[int, str], list], buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
    found = list(held.items())
    bits = len(buckets).bit_length() - 1
    for at in range(0, len(found), 2_000):
        part = found[at : at + 2_000]
        keys = np.array([k for (k, _), _ in part], np.int64)
        slot = (keys.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
        ids = [sorted(v, key=lambda x: (x is None, x)) for _, v in part]
        yield pa.RecordBatch.from_arrays(
            [pa.array(buckets[slot].astype(np.int32)), pa.array(keys), pa.array([t for (_, t), _ in part]), pa.array(ids, pa.list_(pa.int64())), pa.array([v[0] for v in ids], pa.int64())],
            ["bucket", "key", "text", "ids", "least"],
        )


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The owner's work: entries in key order become links of their key's chain, one for every different text."""
    key, chain = None, []
    for batch in batches:
        links, digests = [], []
        for k, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if k != key:
                key, chain = k, []
            data = text.encode()
            link = next((i for i, (other, _) in enumerate(chain) if other == data), len(chain))
            if link == len(chain):
                chain.append((data, hashlib.sha256(data).hexdigest()))
            links.append(link)
            digests.append(chain[link][1])
        ids = batch.column(2)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(links, pa.int32()), batch.column(4), batch.column(3), ids.value_lengths().cast(pa.int64()), pa.array(digests, pa.string()), ids],
            [x.split()[0] for x in _LINK.split(", ")],
        )


def build_index(docs: DataFrame, path: str) -> None:
    """Index the texts of ``docs`` (``doc_id, text``) in the new folder ``path``: every link of every chain, with its rows' ids."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised().alias("text")).select("doc_id", F.xxhash64("text").alias("key"), "text")
    sizes = np.zeros(1 << MOST_BITS)
    known = texts.groupBy(F.shiftrightunsigned("key", 64 - MOST_BITS).alias("slot")).agg(F.sum(F.octet_length("text")).alias("n")).toArrow()
    sizes[known["slot"].to_numpy()] = known["n"].to_numpy()
    buckets = spark.sparkContext.broadcast(directory(sizes))
    parts = max(shuffle_partitions(spark), int(sizes.sum() // (16 * BUCKET_BYTES)))
    owned = texts.mapInArrow(_entries(buckets), _ENTRY).repartition(parts, "bucket").sortWithinPartitions("bucket", "key")
    owned.select("key", "text", "ids", "least", F.monotonically_increasing_id().alias("entry")).mapInArrow(_chain, _LINK).write.parquet(path)


def find(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest ``doc_id`` stays, null last; if that id is repeated, one of its rows.
    A null text is empty, and all empty texts are equal. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    build_index(docs, path := fresh_dir(spark, "text-index"))
    links = spark.read.parquet(path)
    order = F.struct(F.col("least").isNull().alias("last"), "least", "entry")
    groups = links.groupBy(F.col("key").alias("k"), F.col("link").alias("l")).agg(F.min(order).alias("first"), F.sum("n").alias("group_size"), F.count("*").alias("entries"))
    # most texts have one entry, which knows its whole group; only the others need their group's
    groups = groups.where("entries > 1")
    rows = links.join(groups, (F.col("key") == F.col("k")) & (F.col("link") == F.col("l")), "left")
    rows = rows.select(F.posexplode("ids").alias("at", "doc_id"), "least", "entry", "first", "n", "group_size", "digest")
    alone = F.col("first").isNull()
    kept = (F.col("at") == 0) & (alone | (F.col("first.entry") == F.col("entry")))
    return rows.select(
        "doc_id", F.when(alone, F.col("least")).otherwise(F.col("first.least")).alias("keep_id"), F.coalesce("group_size", "n").alias("group_size"),
        kept.alias("kept"), F.col("digest").alias("text_sha256"),
    )

