"""Charts and activity reports over the play log.

A play's month comes from its own timestamp text, so late rows count where they belong; plays without a real time
of the form ``YYYY-MM-DDTHH:MM:SSZ`` belong to no month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.times import utc_time
from encore.operators import plays as P
from encore.operators import users as U
from encore.session import stored
from encore.sources import tables


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.kept_plays(tables.play_log(spark, tables_dir))


def _month(timestamp: str) -> Column:
    """``YYYY-MM`` of a real time in UTC, else null; the text itself is used, so no time zone plays a part."""
    return F.when(utc_time(timestamp).isNotNull(), F.substring(timestamp, 1, 7))


def artist_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct listeners of every artist key; plays without one are left out."""
    plays = _kept(spark, tables_dir).where("artid != ''")
    # counting listeners by way of (artist, listener) rows combines in every task, also for the most played artist
    pairs = plays.groupBy("artid", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("artid").agg(F.sum("n").alias("n_plays"), F.count(F.lit(1)).alias("n_listeners"))


def listener_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays of every listener in every month with any."""
    plays = _kept(spark, tables_dir).select("user_id", _month("timestamp").alias("month")).where("month is not null")
    return plays.groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("n_plays"))


def monthly_track_chart(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most played tracks of each month, ties by track key, with their place in the month before."""
    kept = _kept(spark, tables_dir)
    counts = kept.select("traid", _month("timestamp").alias("month")).where("month is not null").groupBy("month", "traid").agg(F.count(F.lit(1)).alias("n_plays"))
    best = Window.partitionBy("month").orderBy(F.desc("n_plays"), "traid")
    chart = stored(counts.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n), "chart")
    next_month = F.date_format(F.add_months(F.concat("month", F.lit("-01")).cast("date"), 1), "yyyy-MM")
    before = chart.select(next_month.alias("month"), "traid", F.col("position").alias("previous_position"))
    listed = chart.join(before, ["month", "traid"], "left").join(P.track_details(kept, chart), "traid")
    return listed.select("month", "position", "traid", "traname", "artname", "n_plays", "previous_position")


def country_top_artists(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n artists with most listeners in each country, ties by plays and then by artist key."""
    profiles = U.build_users(tables.listener_profiles(spark, tables_dir))
    homes = profiles.select(F.col("id").alias("user_id"), F.trim("country").alias("country")).where("country != ''").distinct()
    plays = _kept(spark, tables_dir).where("artid != ''").groupBy("user_id", "artid").agg(F.count(F.lit(1)).alias("n"))
    counts = plays.join(homes, "user_id").groupBy("country", "artid").agg(F.count(F.lit(1)).alias("n_listeners"), F.sum("n").alias("n_plays"))
    best = Window.partitionBy("country").orderBy(F.desc("n_listeners"), F.desc("n_plays"), "artid")
    return counts.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n).select(
        "country", "position", "artid", "n_listeners", "n_plays"
    )
