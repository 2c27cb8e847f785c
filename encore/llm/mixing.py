"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order that depends only on their content. A document's virtual
finish time is the running number of words of its source, divided by the source's target: all sources then reach
their targets at the same virtual time. Sorting by that time and cutting at the total budget gives the mix. A
source whose target exceeds its size sends its documents again, up to ``max_repeats`` times.

Running sums never gather a source in one task: documents fall into hash buckets of bounded size, bucket totals
are summed up first, and only the order inside a bucket is worked out row by row. The cut works alike: totals of
small ranges of virtual time show in which range the budget ends, and only that range is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import fresh_dir, stored

#: A word is a run of anything but blanks and the control characters from tab to return.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents in one bucket of a source's shuffled order, on average.
BUCKET_ROWS = 2_000
#: Ranges of virtual time whose totals are summed up to find the cut.
TIME_RANGES = 10_000


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], budget_share: float, max_repeats: int) -> DataFrame:
    """One row per source: its size and how many words the mix should take from it.

    ``sizes`` has ``source`` and ``source_size``. Weights go to the sources by code point, null last, and start
    again when they run out. Sources share ``budget_share`` of all words by weight; a target stops at
    ``max_repeats`` times its source's size, and what is over goes to the others by weight. That level is found
    from running sums over the sources ordered by how soon they stop.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = (F.row_number().over(by_name) - 1) % len(weights)
    out = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number + 1).cast("int")))
    out = out.withColumn("most", F.col("source_size") * float(max_repeats)).withColumn("stops", F.col("most") / F.col("weight"))
    soonest = Window.orderBy("stops", F.col("source").asc_nulls_last())
    before, after = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * budget_share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    out = out.withColumn("level", left / F.sum("weight").over(after))
    # the level rises from source to source while they stop below it, and falls after that
    return out.select("source", "source_size", F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target"))


def _place(seed: int) -> Column:
    """A document's place in the shuffled order of its source."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text"))


def _bucket(place: Column) -> Column:
    """The bucket of its source's order that a document falls into."""
    return F.pmod(F.shiftright(place, 20), F.col("buckets"))


def _finish(copy: Column) -> Column:
    """Virtual time at which a copy's middle word is sent: whole documents then miss a target by half their size at most."""
    return (F.col("sent") - F.col("size") / 2 + copy * F.col("source_size")) / F.col("target")


def mix(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken, copies, place``: what the mix takes of every document.

    ``options`` are those of `_queue`. ``taken`` counts words, repeats included. Documents are taken whole or not at
    all, so each source ends within about half a document of its target. Null texts and texts without words have size 0
    and take nothing; a null source is a source of its own, behind all others; a null ``doc_id`` is kept. Equal rows are
    separate documents. An empty table gives an empty mix. Other columns are ignored.
    """
    return _queue(docs, **options).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "place"
    )


def _queue(
    docs: DataFrame,
    weights: list[float] = (3.0, 1.0, 2.0),
    budget_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 17,
) -> DataFrame:
    """Every document in its source's queue, with the number of ``copies`` that the mix takes.

    Sources share ``budget_share`` of all words by ``weights``; none is taken more than ``max_repeats`` times. ``seed``
    shuffles the queues.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "mix")
    docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), _place(seed).alias("place")).write.parquet(f"{path}/sizes")
    rows = spark.read.parquet(f"{path}/sizes")

    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(per_source, list(weights), budget_share, max_repeats)
    buckets = per_source.select(F.col("source").alias("s"), F.ceil(F.col("n") / BUCKET_ROWS).alias("buckets"))
    targets.join(buckets, F.col("source").eqNullSafe(F.col("s"))).drop("s").write.parquet(f"{path}/targets")
    targets = spark.read.parquet(f"{path}/targets").withColumnRenamed("source", "s")

    placed = rows.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    placed = placed.withColumn("bucket", _bucket(F.col("place")))
    totals = placed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(so_far), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.withColumn("inside", F.sum("size").over(inside)).join(
        starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))
    )
    # the finish time of the first copy; each further copy follows one source size later
    running.select(
        "doc_id", "source", "size", "source_size", "target", "place", "buckets", "bucket", (F.col("ahead") + F.col("inside")).alias("sent")
    ).write.parquet(f"{path}/queue")
    queue = spark.read.parquet(f"{path}/queue")

    copies = queue.where("size > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    copies = copies.withColumn("finish", _finish(F.col("copy")))
    budget = F.lit(spark.read.parquet(f"{path}/targets").agg(F.sum("target")).first()[0] or 0.0)
    ranges = copies.groupBy(F.floor(F.col("finish") * TIME_RANGES).alias("range")).agg(F.sum("size").alias("words"))
    upto = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.col("upto") <= budget + 0.5
    last, words, edge_range = (
        ranges.where(F.col("range") < 2 * TIME_RANGES)
        .withColumn("upto", F.sum("words").over(upto))
        .agg(F.max(F.when(fits, F.col("range"))), F.max(F.when(fits, F.col("upto"))), F.min(F.when(~fits, F.col("range"))))
        .first()
    )
    last, words = (-1, 0) if last is None else (last, words)
    edge = copies.where(F.floor(F.col("finish") * TIME_RANGES) == F.lit(-1 if edge_range is None else edge_range))
    in_order = Window.orderBy("finish", F.col("source").asc_nulls_last(), "place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cut = edge.withColumn("upto", F.sum("size").over(in_order) + words).where(fits).agg(F.max("finish")).first()[0]
    end = F.lit(-1.0 if cut is None else float(cut))

    def taken_copy(k: int) -> Column:
        finish = _finish(F.lit(k))
        return F.when((F.floor(finish * TIME_RANGES) <= last) | (finish <= end), 1).otherwise(0)

    n = F.when(F.col("size") > 0, sum((taken_copy(k) for k in range(1, max_repeats)), taken_copy(0))).otherwise(0)
    return queue.withColumn("copies", n.cast("long"))


def mixed_documents(docs: DataFrame, seed: int = 17, max_repeats: int = 2, **options) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often training should see each of them.

    ``options`` are those of `mix`. The mix takes each source's queue up to some place, once for every repeat. So these
    places, one row per source, go to the documents, and no text is shuffled. Documents in equal places, which
    repeated rows are, are taken alike. An earlier column ``copies`` is replaced.
    """
    docs = docs.drop("copies")
    queue = _queue(docs, seed=seed, max_repeats=max_repeats, **options)
    last = [F.max(F.when(F.col("copies") > k, F.struct("bucket", "place"))).alias(f"last{k}") for k in range(max_repeats)]
    ends = stored(queue.groupBy("source").agg(F.first("buckets").alias("buckets"), *last).where("last0 is not null"), "ends")
    rows = docs.select(F.struct("*").alias("row"), _place(seed).alias("place"), F.col("source").alias("from"))
    rows = rows.where(F.col("row.text").rlike(WORD)).join(ends, F.col("from").eqNullSafe(F.col("source")))
    bucket = _bucket(F.col("place"))

    def reached(k: int) -> Column:
        end = F.col(f"last{k}")
        return F.when((bucket < end["bucket"]) | ((bucket == end["bucket"]) & (F.col("place") <= end["place"])), 1).otherwise(0)

    copies = sum((reached(k) for k in range(1, max_repeats)), reached(0)).cast("long")
    return rows.withColumn("copies", copies).where("copies > 0").select("row.*", "copies")
