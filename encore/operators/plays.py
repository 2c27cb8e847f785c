"""Play-log preparation: keep usable plays, build the catalogue, re-key and count.

A *kept play* has a valid listener tag and a non-empty track key. Missing text
is treated as the empty string everywhere (the raw files have no nulls, only
empty fields). Exact repeats (double submissions) are separate plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.tags import has_text, tag_number, text_filter, valid_tag_filter
from encore.operators.ids import dense_ids
from encore.operators.joins import sized_broadcast
from encore.schemas import RAW_LOG_FIELDS

CATALOGUE_ORDER = ["userid", "timestamp", "traname", "artid", "artname"]


def drop_header(raw_profiles: DataFrame, marker: str = "#") -> DataFrame:
    """Drop the header line and every other row whose userid starts with ``marker``.

    Rows with a null userid are kept: they do not start with the marker.
    """
    starts = F.coalesce(F.col("userid").startswith(marker), F.lit(False))
    return raw_profiles.where(~starts)


def filter_identified(raw_log: DataFrame) -> DataFrame:
    """Plays whose traid is neither null nor empty; nothing else is looked at."""
    return raw_log.where(has_text("traid"))


def empty_for_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace nulls by the empty string in the given text columns."""
    return df.fillna("", subset=columns)


def kept_plays(raw_log: DataFrame) -> DataFrame:
    """Usable plays with their integer ``user_id``; nulls in text fields become ''.

    Both conditions are plain column predicates, so they are evaluated in the
    scan stage and the non-null part of the track filter reaches Parquet.
    """
    log = raw_log.where(text_filter("traid") & valid_tag_filter("userid"))
    log = empty_for_null(log, [c for c in RAW_LOG_FIELDS if c != "traid"])
    return log.withColumn("user_id", tag_number("userid"))


def unique_tracks(kept: DataFrame) -> DataFrame:
    """One row per traid with all details copied from a single play.

    The play chosen is the one with the smallest (userid, timestamp, traname,
    artid, artname), compared field by field on raw bytes, so the choice is
    repeatable and never mixes fields of different plays. ``min`` over a
    struct aggregates partially on the map side, so a hot track costs one
    partial row per map task.
    """
    first = F.min(F.struct(*[F.col(c) for c in CATALOGUE_ORDER])).alias("_first")
    return kept.groupBy("traid").agg(first).select(
        "traid", "_first.traname", "_first.artid", "_first.artname"
    )


def assign_track_ids(kept: DataFrame) -> DataFrame:
    """(traid, id): the zero-based byte-order rank of each kept traid."""
    return dense_ids(kept.select("traid"), "traid", "id")


def build_catalogue(kept: DataFrame) -> DataFrame:
    """The serving tracks table (id, traid, traname, artid, artname).

    One aggregation over the plays picks each track's details; the ids are
    assigned to those rows directly, and the result is checkpointed, so
    ``catalogue.select("traid", "id")`` serves as the id table of later joins
    without touching the plays again.
    """
    uniq = unique_tracks(kept)
    numbered = dense_ids(uniq, "traid", "id", carry=["traname", "artid", "artname"])
    return numbered.select("id", "traid", "traname", "artid", "artname")


def track_details(kept: DataFrame, traids: DataFrame) -> DataFrame:
    """Catalogue details (traid, traname, artid, artname) of the given tracks only.

    A track's details depend only on its own plays, so the plays are first
    restricted to the wanted keys (a size-checked broadcast semi join); the
    result equals the catalogue's rows for those keys without aggregating
    the whole play log.
    """
    wanted = sized_broadcast(traids.select("traid").distinct())
    return unique_tracks(kept.join(wanted, "traid", "left_semi"))


def track_ids(catalogue: DataFrame) -> DataFrame:
    """(traid, id) from a built catalogue."""
    return catalogue.select("traid", "id")


def index_plays(kept: DataFrame, ids: DataFrame) -> DataFrame:
    """Kept plays re-keyed to (tra_id, user_id, timestamp), repeats kept.

    The id table is broadcast when its size is checked to be small, so the
    play log is not shuffled for this join; otherwise it is a sort-merge join
    whose hot-track partitions AQE splits.
    """
    ids = sized_broadcast(ids.withColumnRenamed("id", "tra_id"))
    return kept.join(ids, "traid").select("tra_id", "user_id", "timestamp")


def with_track_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Replace ``traid`` by the dense ``tra_id``, for rows that were counted by track key before.

    Ids are byte-order ranks of the keys, so an order by key is an order by id.
    """
    ids = sized_broadcast(ids.select("traid", F.col("id").alias("tra_id")))
    return rows.join(ids, "traid").select("user_id", "tra_id", *[c for c in rows.columns if c not in ("user_id", "traid")])


def play_counts(plays: DataFrame, track_col: str = "tra_id") -> DataFrame:
    """(user_id, track, counter): plays per listener and track over all time."""
    return plays.groupBy("user_id", track_col).agg(F.count(F.lit(1)).alias("counter"))


def to_ratings(counts: DataFrame, track_col: str = "tra_id") -> DataFrame:
    """ALS ratings: the raw play count as a double, unscaled."""
    return counts.select("user_id", track_col, F.col("counter").cast("double").alias("rating"))


def active_users(kept: DataFrame) -> DataFrame:
    """Distinct listeners with at least one kept play."""
    return kept.select("user_id").distinct()


def top_favorites(counts: DataFrame, n: int = 10, track_col: str = "tra_id") -> DataFrame:
    """Each listener's n most-played tracks, ties broken by the smaller track key.

    ``row_number() <= n`` is planned as a partial WindowGroupLimit before the
    shuffle, so even the hottest listener ships at most n rows per map task.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("counter"), F.asc(track_col))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
