"""Streaming jobs run to completion over the play log of a data folder.

Each function streams ``play_log.parquet`` from ``tables_dir`` with an
available-now trigger, keeps its checkpoint and sinks in a fresh folder under
the shared work folder, and returns the sink's current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import fresh_dir
from encore.sources.tables import play_log, table_path
from encore.streaming import plays as S

#: Files in one micro-batch, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1_000


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.table_stream(spark, table_path(tables_dir, "play_log"), FILES_PER_BATCH)


def _paths(spark: SparkSession, label: str) -> S.StreamPaths:
    return S.StreamPaths(fresh_dir(spark, label))


def stream_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play counts per (listener, track key) maintained by a stateful stream over the validated plays."""
    paths = _paths(spark, "stream-counts")
    S.validate(_arrivals(spark, tables_dir), paths)
    S.count_and_rank(S.validated_stream(spark, paths, FILES_PER_BATCH), paths, favourites=False)
    return S.current_counts(spark, paths)


def stream_top_favorites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's top ten tracks maintained from the streaming counts."""
    paths = _paths(spark, "stream-favorites")
    S.count_and_rank(_arrivals(spark, tables_dir), paths)
    return S.current_favorites(spark, paths)


def stream_track_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalogue row per track key, independent of arrival order."""
    paths = _paths(spark, "stream-catalogue")
    S.catalogue(_arrivals(spark, tables_dir), paths)
    return S.current_catalogue(spark, paths)


def stream_quarantine_bad_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable rows diverted by the validating stream, with the reason."""
    paths = _paths(spark, "stream-quarantine")
    S.validate(_arrivals(spark, tables_dir), paths)
    return S.current_quarantine(spark, paths)


def stream_ingest_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole intake: validate, quarantine, count the validated plays, and account for every row."""
    paths = _paths(spark, "stream-ingest")
    S.validate(_arrivals(spark, tables_dir), paths)
    S.count_and_rank(S.validated_stream(spark, paths, FILES_PER_BATCH), paths, favourites=False)
    return S.ledger(spark, paths, play_log(spark, tables_dir))
