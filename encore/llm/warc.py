"""Web archives with a two-level capture index.

Records are WARC/1.1 in plain text parts, written by Spark under a shared folder: the payload follows the headers,
and every record ends with two line breaks. A payload of at least ``min_bytes`` that occurs more than once is
stored with one record; the others are ``revisit`` records that refer to it.

Reading goes over whole archives (`read_records`) or through the index: one line per capture, sorted by the URL
with its host reversed, packed into compressed blocks, with a directory that keeps each block's first and last
key. `lookup` finds the blocks for some URLs by binary search in the directory and unpacks only those; `fetch`
then reads each record's bytes at its offset. Both work in tasks, for any number of URLs.

Workers open archive parts themselves, through Arrow's file systems (local and shared folders, HDFS, S3, GCS), and
never hold more than one record of a part.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from io import BufferedReader
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import fresh_dir, stored

MIN_REVISIT_BYTES = 1_000
#: Captures in one compressed index block.
BLOCK_LINES = 3_000
#: Records in one archive part.
PART_RECORDS = 20_000
#: Directory rows that go to the workers at once: about 100 MB.
DIRECTORY_ROWS = 500_000

#: Says that a revisit had the same payload as the record that it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_FIELDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
    "file string, offset long, length long"
)


def write(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to archive parts in the new folder ``path``.

    A null ``html`` is an empty payload; null ids and URLs are written as empty fields and read back as null. Of
    equal payloads the row with the largest ``page_id`` keeps the content (all such rows, if it is repeated).
    An empty table writes an archive without records. Other columns are ignored.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"))
    digests = pages.select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"), F.octet_length("html").alias("bytes"))
    copies = digests.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    # written first: its size is then known, and the pages themselves are shuffled only if it is large
    copies.where("n > 1 and kept is not null").select("digest", "kept").write.parquet(known := fresh_dir(spark, "payloads"))
    rows = pages.withColumn("own", F.sha1(F.col("html").cast("binary")))
    rows = rows.join(spark.read.parquet(known), F.col("own") == F.col("digest"), "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("kept")) & F.col("kept").isNotNull(), F.lit(False))
    rows.select(_record(revisit).alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", PART_RECORDS).text(path)


def _record(revisit: Column) -> Column:
    """The record's headers and payload; the writer adds the line breaks that end it."""
    size = F.octet_length("html").cast("string")
    # a line break or blank in a URL would end its header
    url = F.replace(F.replace(F.replace(F.replace("url", F.lit("%"), F.lit("%25")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")), F.lit(" "), F.lit("%20"))
    id_of = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    headers = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), id_of("page_id"), F.lit(">"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.coalesce(url, F.lit(""))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("own"))),
        ("WARC-Payload-Length", size),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), id_of("kept"), F.lit(">")))),
        ("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.when(revisit, "0").otherwise(size)),
    ]
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in headers]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("html")))


def _open(file: str):
    """An archive part, to be read from any place."""
    uri = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", file))
    system, path = FileSystem.from_uri(uri)
    return system.open_input_file(path)


def _next_record(part: BufferedReader) -> tuple[int, dict[str, str], bytes] | None:
    """Length, headers and payload of the record that begins here; none at the end."""
    head = b""
    while not head.endswith(b"\r\n\r\n"):
        if not (line := part.readline()):
            return None
        head += line
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:-2])
    size = int(fields["Content-Length"])
    payload = part.read(size + 4)[:size]
    return len(head) + size + 4, fields, payload


def _id(field: str) -> int | None:
    number = field[len("<urn:page:") : -1]
    return int(number) if number else None


def _row(file: str, at: int, length: int, head: dict[str, str], payload: bytes) -> tuple:
    kind, digest, size = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:"), int(head["WARC-Payload-Length"])
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{file} is damaged at byte {at}: the payload does not match its digest")
    url = unquote(head["WARC-Target-URI"]) or None
    return _id(head["WARC-Record-ID"]), url, kind, _id(head.get("WARC-Refers-To", "")), digest, size, file, at, length, payload


_NAMES = [f.split()[0] for f in RECORD_FIELDS.split(", ")]
_KINDS = [pa.int64() if f.endswith(" long") else pa.string() for f in RECORD_FIELDS.split(", ")]


def _batches(rows: Iterator[tuple], with_payload: bool) -> Iterator[pa.RecordBatch]:
    """Records as batches of a few megabytes."""
    names, kinds = _NAMES + ["payload"] * with_payload, [*_KINDS, pa.binary()]
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in held], kinds[k]) for k in range(len(names))], names)

    for row in rows:
        held.append(row if with_payload else row[:-1])
        size += 200 + len(row[-1]) * with_payload
        if size > 1 << 22:
            yield batch()
            held, size = [], 0
    yield batch()


def _reader(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple]:
            for batch in batches:
                for file in batch.column(0).to_pylist():
                    with _open(file) as raw, BufferedReader(raw, 1 << 20) as part:
                        at = 0
                        while found := _next_record(part):
                            yield _row(file, at, *found)
                            at += found[0]

        return _batches(records(), with_payload)

    return run


def read_records(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Every record of the archive parts in ``path``, payload digests verified; revisits have no payload of their own."""
    # only names and sizes are read here; Spark deals the parts to tasks by their size
    parts = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path")
    return parts.mapInArrow(_reader(with_payload), RECORD_FIELDS + ", payload binary" * with_payload)


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from last to first, then the path, all captures of a site side by side."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), F.substring(rest, F.length(host) + 1, F.length(rest)))


def build_index(spark: SparkSession, path: str, index: str, block_lines: int = BLOCK_LINES) -> None:
    """Index the archives in ``path``: compressed blocks in ``index/blocks``, their key ranges in ``index/directory``."""
    lines = read_records(spark, path).withColumn("key", url_key(F.col("url")))
    order = ["key", "page_id", "file", "offset"]
    ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(_pack(block_lines), "first string, last string, lines int, block binary").write.parquet(f"{index}/blocks")
    spark.read.parquet(f"{index}/blocks").select("first", "last", "lines").write.parquet(f"{index}/directory")


def _pack(block_lines: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_lines):
                rows = batch.slice(at, block_lines).to_pylist()
                block = zlib.compress("\n".join(json.dumps(r) for r in rows).encode())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows[0]["key"]]), pa.array([rows[-1]["key"]]), pa.array([len(rows)], pa.int32()), pa.array([block], pa.binary())],
                    ["first", "last", "lines", "block"],
                )

    return run


def captures(spark: SparkSession, index: str) -> DataFrame:
    """All captures of an index, unpacked from its blocks."""
    return spark.read.parquet(f"{index}/blocks").mapInArrow(_unpack, "key string, " + RECORD_FIELDS)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "offset": pa.int64(), "length": pa.int64()}
    names = ["key"] + [f.split()[0] for f in RECORD_FIELDS.split(", ")]
    schema = pa.schema([(n, types.get(n, pa.string())) for n in names])
    for batch in batches:
        for block in batch.column(batch.schema.names.index("block")).to_pylist():
            yield pa.RecordBatch.from_pylist([json.loads(x) for x in zlib.decompress(block).split(b"\n")], schema=schema)


def lookup(spark: SparkSession, index: str, urls: DataFrame, directory_rows: int = DIRECTORY_ROWS) -> DataFrame:
    """Captures of the URLs in ``urls`` (``url``), each capture once; a null URL finds captures without URL.

    A binary search in the directory shows which blocks can hold a URL, and only those are unpacked. A directory of more
    than ``directory_rows`` blocks is searched part by part.
    """
    keys = stored(urls.select(url_key(F.col("url")).alias("key")).distinct(), "keys")
    directory = spark.read.parquet(f"{index}/directory").select("first", "last")
    n = directory.count()
    parts = max(1, -(-n // directory_rows))
    needed = None
    for part in range(parts):
        own = directory.where(F.pmod(F.xxhash64("first", "last"), F.lit(parts)) == part).orderBy("last", "first").toArrow()
        found = keys.mapInArrow(_search(spark.sparkContext.broadcast(own)), "first string, last string")
        needed = found if needed is None else needed.union(found)
    blocks = spark.read.parquet(f"{index}/blocks").join(needed.distinct(), ["first", "last"], "left_semi")
    return blocks.mapInArrow(_unpack, "key string, " + RECORD_FIELDS).join(keys, "key", "left_semi")


def _search(directory):
    """The key ranges of all blocks that can hold a key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark sorts strings by their UTF-8 bytes, and so do these
        first, last = (np.array([k.encode() for k in directory.value[c].to_pylist()], object) for c in ("first", "last"))
        needed = np.zeros(len(last), bool)
        for batch in batches:
            keys = np.array([k.encode() for k in batch.column(0).to_pylist()], object)
            for key, at in zip(keys, np.searchsorted(last, keys)):
                while at < len(last) and first[at] <= key:
                    needed[at] = True
                    at += 1
        yield pa.RecordBatch.from_arrays([directory.value[c].combine_chunks().filter(pa.array(needed)) for c in ("first", "last")], ["first", "last"])

    return run


def fetch(captures: DataFrame) -> DataFrame:
    """The records of some captures with their ``payload``, each read from its archive part by offset and length.

    The payload of a revisit is empty: ``refers_to`` names the page that has it.
    """
    places = captures.select("file", "offset", "length").repartition("file").sortWithinPartitions("file", "offset")
    return places.mapInArrow(_fetch, RECORD_FIELDS + ", payload binary")


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[tuple]:
        name, part = None, None
        for batch in batches:
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    name, part = file, _open(file)
                head, _, rest = part.read_at(length, offset).partition(b"\r\n\r\n")
                yield _row(file, offset, length, dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest[:-4])

    return _batches(records(), True)
