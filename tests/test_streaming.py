"""Streaming jobs: play log arriving in several files, with restarts, equals the batch answer."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from encore.plans import streams as J
from encore.plans import streams_sql as JS
from encore.session import fresh_dir
from encore.sources import tables
from encore.streaming import plays as S
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for

CASES = [
    (J.stream_play_counts, JS.STREAM_PLAY_COUNTS),
    (J.stream_top_favorites, JS.STREAM_TOP_FAVORITES),
    (J.stream_track_catalogue, JS.STREAM_TRACK_CATALOGUE),
    (J.stream_quarantine_bad_plays, JS.STREAM_QUARANTINE_BAD_PLAYS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_single_run_matches_sql(spark, sf_small, job, sql):
    got = job(spark, sf_small)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck_for(sf_small), sql), columns=got.columns)


def test_arrivals_in_pieces_with_restarts(spark, odd_dir, monkeypatch):
    """Rows arrive in reverse order over four files; each file is followed by a restart, the third by a snapshot."""
    monkeypatch.setattr(S, "COMPACT_EVERY", 3)
    log = tables.play_log(spark, odd_dir).withColumn("_piece", F.floor(F.rand(11) * 4))
    source = fresh_dir(spark, "arrivals")
    paths = S.StreamPaths(fresh_dir(spark, "sinks"))
    for piece in [3, 2, 1, 0]:
        part = log.where(F.col("_piece") == piece).drop("_piece")
        part.coalesce(1).write.parquet(f"{source}/piece-{piece}-{uuid.uuid4().hex[:6]}")
        stream = S.play_stream(spark, f"{source}/*", files_per_batch=1)
        S.validate(stream, paths)
        S.count_and_rank(S.play_stream(spark, f"{source}/*", files_per_batch=1), paths)
        S.catalogue(S.play_stream(spark, f"{source}/*", files_per_batch=1), paths)
    con = duck_for(odd_dir)
    checks = [
        (S.current_counts(spark, paths), JS.STREAM_PLAY_COUNTS),
        (S.current_favorites(spark, paths), JS.STREAM_TOP_FAVORITES),
        (S.current_catalogue(spark, paths), JS.STREAM_TRACK_CATALOGUE),
        (S.current_quarantine(spark, paths), JS.STREAM_QUARANTINE_BAD_PLAYS),
    ]
    for got, sql in checks:
        assert_same_rows(rows_of_spark(got), rows_of_duck(con, sql), columns=got.columns)
    for sink, current in (("counts", S.current_counts), ("catalogue", S.current_catalogue)):
        batches = {f.split(f"/{sink}", 1)[1].split("/attempt=")[0] for f in current(spark, paths).inputFiles()}
        assert batches == {"_snapshots/batch=2", "/batch=3"}
    # a run with nothing new changes nothing
    before = S.current_counts(spark, paths).count()
    S.count_and_rank(S.play_stream(spark, f"{source}/*", files_per_batch=1), paths)
    assert S.current_counts(spark, paths).count() == before


def test_a_batch_rewrites_only_the_buckets_it_touches(spark):
    from encore.schemas import RAW_LOG

    # made-up plays: five listeners, then a second file with plays of listener 3 only
    first = [(f"user_00000{u}", "2009-01-01T00:00:00Z", "a", "A", f"t{t}", "T") for u in range(1, 6) for t in range(3)]
    second = [("user_000003", "2009-01-02T00:00:00Z", "a", "A", "t9", "T")] * 5
    source = fresh_dir(spark, "arrivals")
    paths = S.StreamPaths(fresh_dir(spark, "sinks"))
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, RAW_LOG).coalesce(1).write.parquet(f"{source}/part-{i}")
        S.count_and_rank(S.play_stream(spark, f"{source}/*", files_per_batch=1), paths, n=2, buckets=4)
    manifests = sorted(
        ((int(m.split("=")[1]), spark.read.parquet(f"{paths.sink('favorites_manifest')}/{m}").collect())
         for m in os.listdir(paths.sink("favorites_manifest").replace("file:", ""))),
        key=lambda x: x[0],
    )
    before = {r.bucket: r.path for r in manifests[0][1]}
    after = {r.bucket: r.path for r in manifests[-1][1]}
    changed = {b for b in after if after[b] != before.get(b)}
    assert len(changed) == 1 and len(after) == len(before)
    favs = {(r.user_id, r.rank): (r.traid, r.counter) for r in S.current_favorites(spark, paths).collect()}
    assert favs[(3, 1)] == ("t9", 5) and favs[(3, 2)] == ("t0", 1)
    assert favs[(1, 1)] == ("t0", 1) and favs[(1, 2)] == ("t1", 1)
    assert len(favs) == 10


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_a_folder_of_part_files_gives_the_same_rows(spark, sf_small, job, sql, monkeypatch):
    folder = fresh_dir(spark, "tables")
    tables.play_log(spark, sf_small).repartition(4).write.parquet(f"{folder}/play_log.parquet")
    monkeypatch.setattr(J, "FILES_PER_BATCH", 1)
    got = job(spark, folder)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck_for(sf_small), sql), columns=got.columns)


@pytest.mark.parametrize("job", [c[0] for c in CASES])
def test_an_empty_log_gives_an_empty_table(spark, sf_small, job):
    folder = fresh_dir(spark, "tables")
    tables.play_log(spark, sf_small).limit(0).write.parquet(f"{folder}/play_log.parquet")
    assert job(spark, folder).count() == 0
