"""Per-track, per-listener and per-stage summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import stored

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ssX"


def play_time(text: F.Column | str) -> F.Column:
    """A play's 'YYYY-MM-DDTHH:MM:SSZ' text as an instant; null when it does not parse.

    The trailing 'Z' is read as the UTC offset, so the result does not depend
    on the session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(c, F.lit(TIMESTAMP_TEXT))


def pair_counts(kept: DataFrame, track_col: str = "traid") -> DataFrame:
    """(user_id, track, _n, _first, _last) over kept plays: the shared first level.

    Distinct-count questions (tracks per listener, listeners per track) go
    through these pairs, so both levels aggregate partially map-side.
    """
    t = play_time("timestamp")
    return kept.groupBy("user_id", track_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min(t).alias("_first"), F.max(t).alias("_last")
    )


def track_listener_counts(kept: DataFrame, ids: DataFrame) -> DataFrame:
    """(tra_id, traid, n_plays, n_listeners) for every catalogue track."""
    pairs = kept.groupBy("traid", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_track = pairs.groupBy("traid").agg(
        F.sum("_n").alias("n_plays"), F.count(F.lit(1)).alias("n_listeners")
    )
    return per_track.join(ids, "traid").select(
        F.col("id").alias("tra_id"), "traid", "n_plays", "n_listeners"
    )


def user_listening_summary(kept: DataFrame, n_favorites: int = 10) -> DataFrame:
    """Per active listener: plays, distinct tracks, favourites and first/last play time."""
    per_user = pair_counts(kept).groupBy("user_id").agg(
        F.sum("_n").alias("n_plays"),
        F.count(F.lit(1)).alias("n_tracks"),
        F.min("_first").alias("first_play"),
        F.max("_last").alias("last_play"),
    )
    return per_user.select(
        "user_id",
        "n_plays",
        "n_tracks",
        F.least(F.col("n_tracks"), F.lit(n_favorites)).cast("int").alias("n_favorites"),
        "first_play",
        "last_play",
    )


def stage_counts(raw_log: DataFrame, kept: DataFrame, users: DataFrame, n_favorites: int = 10) -> DataFrame:
    """(stage, n_rows) for every stage of the export jobs.

    The play log is aggregated once into stored (listener, track) pairs, and every count
    but the raw row count (which needs no column data) derives from them.
    """
    # the raw log only needs a row count; kept plays are summed from the pair counts
    raw = raw_log.agg(F.count(F.lit(1)).alias("raw_plays"))
    pairs = stored(kept.groupBy("user_id", "traid").agg(F.count(F.lit(1)).alias("_n")), "pairs")
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_pairs"), F.sum("_n").alias("_plays"))
    listeners = per_user.agg(
        F.count(F.lit(1)).alias("active_users"),
        F.coalesce(F.sum(F.least(F.col("_pairs"), F.lit(n_favorites))), F.lit(0)).alias("favourites"),
        F.coalesce(F.sum("_pairs"), F.lit(0)).alias("pairs"),
        F.coalesce(F.sum("_plays"), F.lit(0)).alias("kept_plays"),
    )
    # distinct tracks come from the pairs already aggregated, not from another pass over the plays
    tracks = pairs.select("traid").distinct().agg(F.count(F.lit(1)).alias("tracks"))
    ids = users.select("id").distinct()
    n_users = ids.agg(F.count(F.lit(1)).alias("users"))
    idle = ids.join(per_user.select(F.col("user_id").alias("id")), "id", "left_anti").agg(
        F.count(F.lit(1)).alias("profiles_without_plays")
    )

    def rows(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).cast("long").alias("n_rows")) for n in names])
            ).alias("_s")
        ).select("_s.stage", "_s.n_rows")

    return (
        rows(raw, ["raw_plays"])
        .unionByName(rows(listeners, ["kept_plays", "pairs", "favourites", "active_users"]))
        .unionByName(rows(tracks, ["tracks"]))
        .unionByName(rows(n_users, ["users"]))
        .unionByName(rows(idle, ["profiles_without_plays"]))
    )


def preview(df: DataFrame, n: int, order_by: list) -> DataFrame:
    """The first ``n`` rows of a stage under a fixed order, with ``position`` 1..n.

    ``orderBy().limit()`` plans as a distributed top-n (each task keeps n rows),
    so the window that numbers them sees at most n rows.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias("position"), *df.columns)
