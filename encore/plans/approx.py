"""Approximate jobs over the play log: listeners per track, top tracks, count quantiles.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import approx as A
from encore.operators import plays as P
from encore.sources import tables


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.kept_plays(tables.play_log(spark, tables_dir))


def approx_track_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact plays and sketched distinct listeners per track."""
    return A.track_listeners(_kept(spark, tables_dir))


def approx_top_tracks(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most played tracks from mergeable frequent-item summaries."""
    top = A.top_items(_kept(spark, tables_dir).select("traid"), "traid", k)
    return top.select("traid", F.col("approx_count").alias("approx_plays"))


def approx_pair_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of plays per (listener, track) pair."""
    counts = _kept(spark, tables_dir).groupBy("user_id", "traid").agg(F.count(F.lit(1)).alias("counter"))
    return A.quantiles(counts, "counter")
