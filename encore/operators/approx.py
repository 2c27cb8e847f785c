"""Approximate answers for questions whose exact form costs a full shuffle.

* Distinct listeners per track: an HLL sketch per track (DataSketches'
  ``hll_sketch_agg``). Small sets stay in the sketch's exact list mode, so
  tracks with few listeners come out exact; large ones are within about
  3 % (95 %) at ``lg_k = 12``. Sketches merge map-side, so a track played by
  everybody costs one small sketch per map task.
* Most-played tracks: a Misra-Gries summary of fixed capacity per partition,
  merged by summing. Each summary undercounts a key by at most
  ``rows / (capacity + 1)`` and never overcounts, so the merged counts are
  within ``total / (capacity + 1)`` and every track far enough above the
  k-th count is reported. Only ``capacity`` rows per partition are shuffled.
* Quantiles of pair counts: ``percentile_approx`` with rank error 1/accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def track_listeners(kept: DataFrame, lg_k: int = 12) -> DataFrame:
    """(traid, n_plays exact, approx_listeners) per track."""
    per_track = kept.groupBy("traid").agg(
        F.count(F.lit(1)).alias("n_plays"), F.hll_sketch_agg(F.col("user_id"), lg_k).alias("_sketch")
    )
    return per_track.select("traid", "n_plays", F.hll_sketch_estimate("_sketch").alias("approx_listeners"))


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count from all, drop the rest."""
    if len(counts) <= capacity:
        return counts
    delta = counts.nlargest(capacity + 1).iloc[-1]
    counts = counts - delta
    return counts[counts > 0]


def _summaries(key: str, capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            counts = counts.add(pdf[key].value_counts(), fill_value=0).astype("int64")
            if len(counts) > 4 * capacity:
                counts = _prune(counts, capacity)
        counts = _prune(counts, capacity)
        yield pd.DataFrame({key: counts.index.astype(object), "_n": counts.to_numpy(dtype="int64")})

    return summarize


def top_items(rows: DataFrame, key: str, k: int = 100, capacity: int = 2000) -> DataFrame:
    """(key, approx_count): the k items with the largest summed summary counts.

    Counts are underestimates by at most (all rows) / (capacity + 1).
    """
    key_type = rows.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type), T.StructField("_n", T.LongType())])
    partial = rows.select(key).mapInPandas(_summaries(key, capacity), schema)
    merged = partial.groupBy(key).agg(F.sum("_n").alias("approx_count"))
    return merged.orderBy(F.desc("approx_count"), F.asc(key)).limit(k)


QUANTILES = [0.5, 0.9, 0.99, 0.999]


def quantiles(df: DataFrame, col: str, probabilities=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """(q, value) with each value's rank within len(df)/accuracy of q·len(df)."""
    probs = F.array(*[F.lit(p) for p in probabilities])
    values = df.agg(F.percentile_approx(F.col(col), probs, accuracy).alias("_v"))
    return values.select(F.explode(F.arrays_zip(probs.alias("q"), F.col("_v").alias("value"))).alias("_z")).select(
        F.col("_z.q").cast("double").alias("q"), F.col("_z.value").cast("long").alias("value")
    )
