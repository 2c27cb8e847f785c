"""Jobs over the profile file and the user page's requests.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import sanitize_commas as sanitize
from encore.operators import plays as P
from encore.operators import users as U
from encore.schemas import RAW_PROFILE_FIELDS
from encore.session import fresh_dir
from encore.sources import tables


def users_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.build_users(tables.listener_profiles(spark, tables_dir))


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rows without the header line (and any other '#' row)."""
    return P.drop_header(tables.listener_profiles(spark, tables_dir))


def build_users(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Profiles with their integer listener id prepended; rows with invalid tags are reported apart."""
    raw = tables.listener_profiles(spark, tables_dir)
    U.invalid_profile_tags(raw).write.mode("errorifexists").parquet(report_dir or fresh_dir(spark, "invalid-profile-tags"))
    return U.build_users(raw)


def export_users_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users table as exported: commas replaced by dots."""
    return U.export_users(tables.listener_profiles(spark, tables_dir))


def sanitize_commas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile row with commas turned into dots, header included."""
    return sanitize(tables.listener_profiles(spark, tables_dir), RAW_PROFILE_FIELDS)


def list_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All profiles with their position by numeric id."""
    return U.list_users(users_table(spark, tables_dir))


def _requests(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    q = tables.user_queries(spark, tables_dir)
    return q.where(F.col("kind") == kind).select("query_id", "text")


def lookup_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup request resolved to a profile, or why not."""
    return U.lookup_users(_requests(spark, tables_dir, "lookup"), users_table(spark, tables_dir))


def search_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles whose tag contains each search text, case ignored."""
    return U.search_users(_requests(spark, tables_dir, "search"), users_table(spark, tables_dir))


def users_without_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles with no kept play."""
    kept = P.kept_plays(tables.play_log(spark, tables_dir))
    return U.users_without_plays(users_table(spark, tables_dir), kept)


def plays_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners who play without a profile."""
    kept = P.kept_plays(tables.play_log(spark, tables_dir))
    return U.plays_without_profile(kept, users_table(spark, tables_dir))
