"""Jobs over stored factor tables: scores, errors, recommendations and the user page.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Stored
listener vectors are keyed by the tag's integer (``user_id``), track vectors
by the track key (``traid``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import track_label
from encore.operators import factors as X
from encore.operators import plays as P
from encore.operators import users as U
from encore.operators.joins import sized_broadcast
from encore.session import stored
from encore.sources import tables


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.kept_plays(tables.play_log(spark, tables_dir))


def _pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _kept(spark, tables_dir)
    return kept.groupBy(F.col("user_id").cast("long").alias("user_id"), "traid").agg(
        F.count(F.lit(1)).alias("counter")
    )


def _factors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.user_factors(spark, tables_dir), tables.track_factors(spark, tables_dir)


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-model score of every played (listener, track) pair with both vectors."""
    uf, tf = _factors(spark, tables_dir)
    pairs = _pair_counts(spark, tables_dir).select("user_id", "traid")
    return X.score_pairs(pairs, uf, tf)


def join_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating (play count) with the stored model's prediction."""
    uf, tf = _factors(spark, tables_dir)
    ratings = _pair_counts(spark, tables_dir).select(
        "user_id", "traid", F.col("counter").cast("double").alias("rating")
    )
    return X.score_pairs(ratings, uf, tf).withColumnRenamed("score", "prediction")


def rmse_from_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, mse, rmse) of play counts against stored-model predictions."""
    return X.rmse(join_predictions(spark, tables_dir))


def factor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max and mean over all listener-vector elements and the two scale factors."""
    return X.factor_stats(tables.user_factors(spark, tables_dir))


def recommend_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best tracks for every listener with a vector, played tracks included."""
    uf, tf = _factors(spark, tables_dir)
    return X.top_k_by_dot(uf, tf, k)


def approx_recommend_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-k per listener by an inverted-file search over clustered track vectors."""
    uf, tf = _factors(spark, tables_dir)
    return X.approx_top_k_by_dot(uf, tf, k)


def recommend_every_profile(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """A list for every profile: the model's where it knows the listener, else the tracks with most listeners."""
    uf, tf = _factors(spark, tables_dir)
    ids = U.build_users(tables.listener_profiles(spark, tables_dir)).select(F.col("id").cast("long").alias("user_id")).distinct()
    known = X.top_k_by_dot(uf.join(ids, "user_id", "left_semi"), tf, k)
    pairs = _kept(spark, tables_dir).select("user_id", "traid").distinct()
    popular = pairs.groupBy("traid").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "traid").limit(k)
    # one list of k keys, the same for all who need it
    listed = popular.agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "traid"))).alias("best")).scalar()
    others = ids.join(uf, "user_id", "left_anti").select("user_id", F.posexplode(listed).alias("at", "track"))
    return known.select("user_id", "position", "traid", F.lit("model").alias("source"), "score").unionByName(
        others.select("user_id", (F.col("at") + 1).alias("position"), "track.traid", F.lit("popular").alias("source"), F.lit(None).cast("double").alias("score"))
    )


def similar_tracks(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k tracks whose stored vectors point most nearly the same way, for every track with a vector that is not zero."""
    tracks = X.unit_vectors(tables.track_factors(spark, tables_dir))
    others = tracks.withColumnRenamed("traid", "similar_traid")
    own = tracks.select("traid", F.col("traid").alias("similar_traid"))
    near = X.top_k_by_dot(tracks, others, k, "traid", "similar_traid", exclude=own)
    return near.select("traid", "position", "similar_traid", F.col("score").alias("similarity"))


def compatibility_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 recommendations with the published compatibility formula."""
    recs = recommend_top_k(spark, tables_dir).select("user_id", "traid", "score")
    return X.with_compatibility(recs, factor_stats(spark, tables_dir), "literal")


def compatibility_centered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 recommendations with the corrected, clamped compatibility."""
    recs = recommend_top_k(spark, tables_dir).select("user_id", "traid", "score")
    return X.with_compatibility(recs, factor_stats(spark, tables_dir), "centered")


def round_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compatibility as the page shows it, two decimals rounded half up."""
    comp = compatibility_scores(spark, tables_dir)
    return comp.select("user_id", "traid", "comp", X.shown_compatibility("comp").alias("comp_shown"))


def recommendation_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-model recommendations with track details, by unrounded compatibility."""
    comp = stored(compatibility_scores(spark, tables_dir), "recommendations")
    kept = _kept(spark, tables_dir)
    # ids rank all kept keys; details are needed only for the recommended tracks
    catalogue = P.track_details(kept, comp).join(P.assign_track_ids(kept), "traid")
    joined = comp.join(catalogue, "traid")
    w = Window.partitionBy("user_id").orderBy(F.desc("comp"), F.asc("traid"))
    return joined.select(
        "user_id",
        F.row_number().over(w).cast("int").alias("position"),
        F.col("id").alias("tra_id"),
        "comp",
        X.shown_compatibility("comp").alias("comp_shown"),
        "traid",
        "traname",
        "artid",
        "artname",
    )


def recommend_unplayed_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best tracks each listener has not played yet."""
    uf, tf = _factors(spark, tables_dir)
    played = _pair_counts(spark, tables_dir).select("user_id", "traid")
    return X.top_k_by_dot(uf, tf, k, exclude=played)


def _found_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = tables.user_queries(spark, tables_dir).where(F.col("kind") == "lookup").select("query_id", "text")
    users = U.build_users(tables.listener_profiles(spark, tables_dir))
    found = U.lookup_users(requests, users).where(F.col("status") == "found")
    return found.select("query_id", "user_id")


def recommend_for_looked_up_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-k for the distinct listeners that lookups found; only those are scored."""
    uf, tf = _factors(spark, tables_dir)
    wanted = _found_lookups(spark, tables_dir).select(F.col("user_id").cast("long").alias("user_id")).distinct()
    return X.top_k_by_dot(uf.join(wanted, "user_id", "left_semi"), tf, k)


def recommendations_already_played(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per listener with a vector: how many of its top-k tracks it already played."""
    recs = stored(recommend_top_k(spark, tables_dir, k).select("user_id", "traid"), "recommendations")
    kept = _kept(spark, tables_dir).select(F.col("user_id").cast("long").alias("user_id"), "traid")
    # only plays of recommended pairs are counted, so the plays are filtered by a join first
    plays_of_recs = kept.join(sized_broadcast(recs), ["user_id", "traid"]).groupBy("user_id", "traid").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_user = recs.join(plays_of_recs, ["user_id", "traid"], "left").groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_recommended"),
        F.count("_n").cast("int").alias("n_played"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("plays_of_recommended"),
    )
    return per_user


def user_page_favorites(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each found lookup, the listener's favourites with details and label."""
    found = _found_lookups(spark, tables_dir)
    kept = _kept(spark, tables_dir)
    ids = P.assign_track_ids(kept)
    wanted = found.select("user_id").distinct()
    # only looked-up listeners' plays are counted and ranked, and only their tracks get details
    counts = P.play_counts(kept.join(wanted, "user_id", "left_semi"), "traid")
    favs = P.with_track_ids(P.top_favorites(counts, n, "traid"), ids)
    fav_keys = favs.select("tra_id").distinct().join(ids.withColumnRenamed("id", "tra_id"), "tra_id")
    catalogue = P.track_details(kept, fav_keys).join(fav_keys, "traid").withColumnRenamed("tra_id", "id")
    listed = favs.join(catalogue, favs.tra_id == catalogue.id)
    return found.join(listed, "user_id").select(
        "query_id",
        "user_id",
        F.col("rank").cast("int").alias("position"),
        "tra_id",
        F.col("counter").cast("int").alias("counter"),
        "traid",
        "traname",
        "artid",
        "artname",
        track_label("traname", "artname").alias("label"),
    )


def user_page_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each found lookup, the listener's stored-model top-k with shown compatibility."""
    uf, tf = _factors(spark, tables_dir)
    found = _found_lookups(spark, tables_dir)
    wanted = found.select(F.col("user_id").cast("long").alias("user_id")).distinct()
    recs = X.top_k_by_dot(uf.join(wanted, "user_id", "left_semi"), tf, k)
    recs = stored(X.with_compatibility(recs, X.factor_stats(uf), "literal"), "recommendations")
    catalogue = P.track_details(_kept(spark, tables_dir), recs).select("traid", "traname", "artname")
    detailed = recs.join(catalogue, "traid", "left")
    return found.join(detailed, found.user_id.cast("long") == detailed.user_id).select(
        "query_id",
        found.user_id,
        "position",
        "traid",
        "traname",
        "artname",
        "comp",
        X.shown_compatibility("comp").alias("comp_shown"),
        track_label("traname", "artname").alias("label"),
    )
