"""Quality, conformance and summary jobs.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.functions.text import track_label
from encore.operators import plays as P
from encore.operators import quality as Q
from encore.operators import summary as S
from encore.operators import users as U
from encore.sources import tables


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.kept_plays(tables.play_log(spark, tables_dir))


def play_log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play-log rows counted by what is wrong with them."""
    return Q.play_log_quality_report(tables.play_log(spark, tables_dir))


def quarantine_bad_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable play-log rows with the reason."""
    return Q.quarantine_bad_plays(tables.play_log(spark, tables_dir))


def track_spelling_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track keys with several spellings and the one the catalogue keeps."""
    return Q.track_spelling_conflicts(_kept(spark, tables_dir))


def serving_schema_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken null or length rule in the built users and tracks tables."""
    users = U.export_users(tables.listener_profiles(spark, tables_dir))
    tracks = P.build_catalogue(_kept(spark, tables_dir))
    return Q.schema_violations(users, "users").unionByName(Q.schema_violations(tracks, "tracks"))


def conform_serving_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported users in serving order and types; fails if any row breaks a rule."""
    users = U.export_users(tables.listener_profiles(spark, tables_dir))
    return Q.check_conformance(users, "users")


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every stage."""
    raw = tables.play_log(spark, tables_dir)
    users = U.build_users(tables.listener_profiles(spark, tables_dir))
    return S.stage_counts(raw, P.kept_plays(raw), users)


def track_listener_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct listeners of every catalogue track."""
    kept = _kept(spark, tables_dir)
    return S.track_listener_counts(kept, P.assign_track_ids(kept))


def user_listening_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active listener: plays, tracks, favourites, first and last play."""
    return S.user_listening_summary(_kept(spark, tables_dir))


def track_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'title (artist)' for every catalogue track."""
    catalogue = P.build_catalogue(_kept(spark, tables_dir))
    return catalogue.select("id", track_label("traname", "artname").alias("label"))
