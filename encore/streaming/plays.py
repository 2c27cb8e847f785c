"""Structured Streaming over the arriving play log.

The play log arrives as files in a folder. Four continuous jobs run on it:

* ``validate`` splits unusable rows into a quarantine sink (invalid tag first,
  else no track key) and passes kept plays on to a clean-plays sink;
* ``count_and_rank`` keeps play counts per (listener, track key) in the state
  store and, for every micro-batch, publishes the changed counts and a new
  version of each listener's top ten;
* ``catalogue`` keeps, per track key, the details of the play with the
  smallest (userid, timestamp, traname, artid, artname), so the result does
  not depend on arrival order.

Counts are keyed on the track key, not on dense track ids, because dense ids
shift as new keys arrive. Late plays are counted whatever their timestamp:
the counts are over all time, so no watermark drops anything.

Exactly once: file sinks commit through their metadata log. foreachBatch
sinks write each attempt of a micro-batch into its own
``batch=<id>/attempt=<id>`` folder and never overwrite; a batch replayed
after a restart writes the same rows again, and readers take, per key, the
largest count, the newest committed favourites version, or the newest
catalogue version, for which a repeated batch changes nothing. Now and then the
changes so far are merged into one snapshot, so readers open that and the few
batches after it, however old the stream is. All progress and state live under
the checkpoint folder, which must be on shared storage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.tags import has_text, is_valid_tag, tag_number, text_filter, valid_tag_filter
from encore.operators.plays import CATALOGUE_ORDER
from encore.schemas import RAW_LOG, RAW_LOG_FIELDS
from encore.sources import storage

#: Batches after which a stream's changes are merged into a snapshot.
COMPACT_EVERY = 50
COUNTS = "user_id int, traid string, counter long"
CATALOGUE = "traid string, traname string, artid string, artname string, version int"


def play_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """The play log as a stream of Parquet files arriving in the folder ``source_dir``."""
    reader = spark.readStream.schema(RAW_LOG).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def table_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored play log as a stream: ``path`` is a folder of part files, or one file."""
    if storage.is_folder(spark, path):
        return play_stream(spark, path, files_per_batch=files_per_batch)
    folder, _, name = path.rpartition("/")
    return play_stream(spark, folder, name, files_per_batch)


def validated_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None) -> DataFrame:
    """The plays that `validate` let through, as a stream of their own."""
    storage.make_folder(spark, paths.sink("kept_plays"))
    return play_stream(spark, paths.sink("kept_plays"), files_per_batch=files_per_batch)


def _read_sink(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A sink's rows; none before the first batch was written."""
    reader = spark.read.schema(schema)
    return reader.parquet(folder) if storage.exists(spark, folder) else spark.createDataFrame([], schema)


def _kept(stream: DataFrame) -> DataFrame:
    kept = stream.where(text_filter("traid") & valid_tag_filter("userid")).fillna(
        "", subset=[c for c in RAW_LOG_FIELDS if c != "traid"]
    )
    return kept.withColumn("user_id", tag_number("userid"))


def _run(writer, available_now: bool):
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoints and writes its sinks."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def sink(self, name: str) -> str:
        return f"{self.root}/{name}"


def validate(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Quarantine sink for bad rows and clean-plays sink for kept rows (file sinks, append)."""
    reason = F.when(~is_valid_tag("userid"), F.lit("invalid_tag")).when(~has_text("traid"), F.lit("no_track_key"))
    marked = stream.select(*RAW_LOG_FIELDS, reason.alias("reason"))
    bad = (
        marked.where(F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint("quarantine"))
        .option("path", paths.sink("quarantine"))
        .outputMode("append")
    )
    good = (
        marked.where(F.col("reason").isNull())
        .drop("reason")
        .writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint("kept_plays"))
        .option("path", paths.sink("kept_plays"))
        .outputMode("append")
    )
    return _run(bad, available_now), _run(good, available_now)


def _latest_version(spark: SparkSession, folder: str, before: int) -> tuple[int, str] | None:
    """Id and committed attempt of the newest ``batch=<id>`` with id < ``before``."""
    batches = sorted(
        (int(name.split("=", 1)[1]), name) for name in storage.list_names(spark, folder) if name.startswith("batch=")
    )
    for bid, name in reversed(batches):
        if bid < before:
            attempt = storage.committed_attempt(spark, f"{folder}/{name}")
            if attempt:
                return bid, attempt
    return None


def _changes(spark: SparkSession, sink: str, schema: str, before: int = 2**62) -> DataFrame:
    """The newest snapshot's rows and those of the batches after it, up to batch ``before``."""
    since, snapshot = _latest_version(spark, f"{sink}_snapshots", before) or (-1, None)
    names = [name for name in storage.list_names(spark, sink) if name.startswith("batch=")]
    folders = [f"{sink}/{name}" for name in names if since < int(name.split("=", 1)[1]) < before]
    folders += [snapshot] if snapshot else []
    # the folder names hold no columns, and those of different batches would contradict each other
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*folders) if folders else spark.createDataFrame([], schema)


def _compact(spark: SparkSession, sink: str, schema: str, merge: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
    """After every `COMPACT_EVERY` batches, write what ``merge`` makes of all changes as a snapshot."""
    if (batch_id + 1) % COMPACT_EVERY == 0:
        merged = merge(_changes(spark, sink, schema, batch_id + 1))
        merged.write.mode("errorifexists").parquet(storage.new_attempt(f"{sink}_snapshots/batch={batch_id}"))


def _largest_counts(updates: DataFrame) -> DataFrame:
    return updates.groupBy("user_id", "traid").agg(F.max("counter").alias("counter"))


def _newest_details(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("traid").orderBy(F.desc("version"))
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def _manifest(spark: SparkSession, folder: str, before: int) -> dict[int, str]:
    """bucket -> folder of its current favourites, from the newest committed manifest before ``before``."""
    latest = _latest_version(spark, folder, before)
    if latest is None:
        return {}
    return {int(r.bucket): r.path for r in spark.read.parquet(latest[1]).collect()}


def count_and_rank(
    stream: DataFrame,
    paths: StreamPaths,
    n: int = 10,
    buckets: int = 64,
    available_now: bool = True,
    favourites: bool = True,
):
    """Running play counts per (user_id, traid) and each listener's top-n tracks.

    The count state lives in the state store. Each micro-batch receives only
    the pairs whose count changed (update mode). The new top-n of a listener
    is the top-n of its previous list and its changed pairs: counts only grow,
    so an unchanged pair outside the old list cannot enter the new one.

    Favourites are kept in ``buckets`` hash buckets of listeners. A batch
    rebuilds only the buckets its changed pairs touch, from their previous
    versions and the changes, and writes a manifest (one row per bucket, so
    bounded) that points every bucket at its current version. Work per batch
    therefore follows the listeners it touches, not all listeners. With
    ``favourites=False`` only the counts are kept.
    """
    counts = _kept(stream).groupBy("user_id", "traid").agg(F.count(F.lit(1)).alias("counter"))
    counts_sink, favs_sink, manifest_sink = paths.sink("counts"), paths.sink("favorites"), paths.sink("favorites_manifest")
    bucket_of = F.pmod(F.xxhash64(F.col("user_id")), F.lit(buckets)).cast("int")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        written = storage.new_attempt(f"{counts_sink}/batch={batch_id}")
        batch.write.mode("errorifexists").parquet(written)
        _compact(spark, counts_sink, COUNTS, _largest_counts, batch_id)
        if not favourites:
            return
        updates = spark.read.parquet(written).select("user_id", "traid", "counter")
        touched = sorted(r[0] for r in updates.select(bucket_of.alias("b")).distinct().collect())
        if not touched:
            return
        manifest = _manifest(spark, manifest_sink, batch_id)
        previous = [manifest[b] for b in touched if b in manifest]
        pool = updates
        if previous:
            pool = spark.read.parquet(*previous).select("user_id", "traid", "counter").unionByName(updates)
        best = pool.groupBy("user_id", "traid").agg(F.max("counter").alias("counter"))
        w = Window.partitionBy("user_id").orderBy(F.desc("counter"), F.asc("traid"))
        top = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        out = storage.new_attempt(f"{favs_sink}/batch={batch_id}")
        # one writer task per touched bucket (an explicit count, so the small output is not merged into one task)
        top.select("user_id", F.col("rank").cast("int"), "traid", "counter", bucket_of.alias("bucket")).repartition(
            len(touched), "bucket"
        ).write.mode("errorifexists").partitionBy("bucket").parquet(out)
        manifest.update({b: f"{out}/bucket={b}" for b in touched})
        rows = sorted(manifest.items())
        spark.createDataFrame(rows, "bucket int, path string").coalesce(1).write.mode("errorifexists").parquet(
            storage.new_attempt(f"{manifest_sink}/batch={batch_id}")
        )

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint("counts"))
        .foreachBatch(publish)
    )
    return _run(writer, available_now)


def catalogue(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Per track key, the details of its smallest play so far; changed keys appended per batch."""
    first = F.min(F.struct(*[F.col(c) for c in CATALOGUE_ORDER])).alias("_first")
    state = _kept(stream).groupBy("traid").agg(first)
    sink = paths.sink("catalogue")

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "traid", "_first.traname", "_first.artid", "_first.artname", F.lit(batch_id).alias("version")
        )
        rows.write.mode("errorifexists").parquet(storage.new_attempt(f"{sink}/batch={batch_id}"))
        _compact(batch.sparkSession, sink, CATALOGUE, _newest_details, batch_id)

    writer = state.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint("catalogue")).foreachBatch(append)
    return _run(writer, available_now)


def current_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """(user_id, traid, counter): the latest count of every pair (counts only grow)."""
    return _largest_counts(_changes(spark, paths.sink("counts"), COUNTS))


def current_favorites(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every listener's current top list, read through the newest committed manifest."""
    manifest = _manifest(spark, paths.sink("favorites_manifest"), 2**62)
    if not manifest:
        return spark.createDataFrame([], "user_id int, rank int, traid string, counter long")
    return spark.read.parquet(*manifest.values()).select("user_id", "rank", "traid", "counter")


def current_catalogue(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per track key: its newest version (the smallest play seen so far)."""
    return _newest_details(_changes(spark, paths.sink("catalogue"), CATALOGUE)).drop("version")


def current_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read_sink(spark, paths.sink("quarantine"), ", ".join(f"{c} string" for c in [*RAW_LOG_FIELDS, "reason"]))


def ledger(spark: SparkSession, paths: StreamPaths, arrived: DataFrame) -> DataFrame:
    """(stage, n_rows): where the rows of ``arrived``, the log as a table, went; stages without rows show 0."""
    reasons = current_quarantine(spark, paths).agg(
        *[F.count_if(F.col("reason") == reason).alias(reason) for reason in ("invalid_tag", "no_track_key")]
    )
    validated = _read_sink(spark, paths.sink("kept_plays"), ", ".join(f"{c} string" for c in RAW_LOG_FIELDS))
    tracks = current_counts(spark, paths).groupBy("traid").agg(F.sum("counter").alias("counted"), F.count("*").alias("pairs"))
    totals = tracks.agg(F.sum("counted").alias("counted"), F.sum("pairs").alias("pairs"), F.count("*").alias("tracks")).fillna(0)
    parts = [arrived.agg(F.count("*").alias("read")), reasons, validated.agg(F.count("*").alias("validated")), totals]
    rows = [part.unpivot([], part.columns, "stage", "n_rows") for part in parts]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])
