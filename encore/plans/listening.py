"""Jobs that mend and continue the play log's tables: sessions, missing track keys, and new tracks in a published catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.tags import has_text, tag_number, valid_tag_filter
from encore.functions.times import utc_time
from encore.operators import plays as P
from encore.operators.ids import dense_ids
from encore.session import fresh_dir, stored
from encore.sources import tables


def _runs(time: str, end: str, over: Window, gap_minutes: int) -> Column:
    """Start of the run that a row belongs to; a run ends where more than the gap passes before the next ``time``."""
    pause = F.unix_timestamp(time) - F.unix_timestamp(F.lag(end).over(over))
    return F.when(pause.isNull() | (pause > gap_minutes * 60), F.col(time))


def listening_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 20) -> DataFrame:
    """Each listener's plays cut into sessions wherever they pause for longer than the gap.

    Plays are first cut within each day, so that the plays of a very active listener are sorted in many tasks; the
    few pieces of a day are then joined to those of the days around it. Only pieces that begin or end near midnight can be
    parts of a longer session, so only these keep their tracks, to count each once. Plays without a real time are left out.
    """
    plays = P.kept_plays(tables.play_log(spark, tables_dir)).select("user_id", "traid", utc_time("timestamp").alias("time"))
    plays = plays.where("time is not null").withColumn("day", F.floor(F.unix_timestamp("time") / 86400))
    day = Window.partitionBy("user_id", "day").orderBy("time")
    cut = plays.withColumn("start", _runs("time", "time", day, gap_minutes)).withColumn("piece", F.max("start").over(day))
    # grouped by the day as well, pieces are put together where their plays were sorted
    pieces = cut.groupBy("user_id", "day", "piece").agg(F.count("*").alias("n"), F.max("time").alias("end"), F.collect_set("traid").alias("tracks"))
    since, until = F.unix_timestamp("piece") - F.col("day") * 86400, (F.col("day") + 1) * 86400 - F.unix_timestamp("end")
    near = F.least(since, until) <= gap_minutes * 60
    pieces = pieces.select("user_id", "piece", "end", "n", F.size("tracks").alias("n_tracks"), F.when(near, F.col("tracks")).alias("tracks"))
    pieces = stored(pieces, "session-pieces")

    listener = Window.partitionBy("user_id").orderBy("piece")
    placed = pieces.drop("tracks").withColumn("start", _runs("piece", "end", listener, gap_minutes))
    placed = placed.withColumn("session_start", F.max("start").over(listener))
    sessions = placed.groupBy("user_id", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("n").alias("n_plays"), F.sum("n_tracks").alias("_sum")
    )
    tracks = pieces.where("tracks is not null").join(placed.select("user_id", "piece", "session_start"), ["user_id", "piece"])
    tracks = tracks.select("user_id", "session_start", F.explode("tracks").alias("traid")).distinct()
    distinct = tracks.groupBy("user_id", "session_start").agg(F.count("*").alias("_distinct"))
    return sessions.join(distinct, ["user_id", "session_start"], "left").select(
        "user_id", "session_start", "session_end", "n_plays", F.coalesce("_distinct", "_sum").alias("n_tracks")
    )


def recover_track_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays without a track key, with the key that most plays of the same artist and title carry.

    Names agree when they are equal but for case and outer spaces; missing names agree with nothing.
    """
    log = tables.play_log(spark, tables_dir)
    names = [F.lower(F.trim(c)).alias(f"_{c}") for c in ("artname", "traname")]
    keyed = P.kept_plays(log).select("traid", *names).where("_artname != '' and _traname != ''")
    counts = keyed.groupBy("_artname", "_traname", "traid").agg(F.count("*").alias("n"))
    best = F.min(F.struct(-F.col("n"), "traid"))["traid"]
    known = counts.groupBy("_artname", "_traname").agg(best.alias("traid"), F.count("*").alias("n_candidates"))
    lost = log.where(valid_tag_filter("userid") & ~has_text("traid"))
    lost = lost.select(tag_number("userid").alias("user_id"), "timestamp", "artname", "traname", *names)
    return lost.join(known, ["_artname", "_traname"], "left").select(
        "user_id", "timestamp", "artname", "traname", "traid", F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates")
    )


def extend_catalogue(published: DataFrame, plays: DataFrame) -> DataFrame:
    """``id, traid, is_new``: published tracks (``traid, id``) keep their ids, played ones not among them get the next."""
    fresh = dense_ids(plays.select("traid").distinct().join(published, "traid", "left_anti"), "traid")
    following = published.agg(F.coalesce(F.max("id") + 1, F.lit(0)).alias("n")).scalar()
    return published.select("id", "traid", F.lit(False).alias("is_new")).unionByName(
        fresh.select((F.col("id") + following).cast("int").alias("id"), "traid", F.lit(True).alias("is_new"))
    )


def extend_track_catalogue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue of the stored model's tracks, extended by newly played ones, as written to ``out_dir``."""
    out = out_dir or fresh_dir(spark, "extended-catalogue")
    published = dense_ids(tables.track_factors(spark, tables_dir), "traid")
    extend_catalogue(published, P.kept_plays(tables.play_log(spark, tables_dir))).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
