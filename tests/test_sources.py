"""Text round trips, malformed lines, per-listener folders, and the hand-written edge fixture."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import types as T

from encore.operators import plays as P
from encore.operators import users as U
from encore.session import fresh_dir

# A made-up profile file: out of order, empty fields, a second '#' line, a user (3) with no kept play.
PROFILES = [
    "#id\tgender\tage\tcountry\tregistered",
    "user_000010\t\t\t\t",
    "user_000001\tm\t\tJapan\tAug 3, 2006",
    "#note\t\t\t\t",
    "user_000002\tf\t22\tKorea, Republic of\tFeb 24, 2006",
    "user_000003\tf\t\t\tApr 26, 2006",
]

# A made-up play log: a repeat, commas, quotes, non-ASCII text, an empty artist key,
# two spellings of one track and an empty track key.
LOG = [
    "user_000001\t2020-01-01T00:00:01Z\ta1\tAlpha, Beta & Co\tt-a\tOne, Two",
    "user_000001\t2020-01-01T00:00:01Z\ta1\tAlpha, Beta & Co\tt-a\tOne, Two",
    'user_000001\t2020-01-01T00:00:03Z\ta2\t音楽\tt-c\t12" Mix',
    'user_000001\t2020-01-01T00:00:04Z\t\tNobody\tt-b\t"Open',
    "user_000002\t2020-01-01T00:00:05Z\ta1\tAlpha, Beta & Co\tt-a\tOne Two (Live)",
    "user_000003\t2020-01-01T00:00:06Z\ta2\t音楽\t\tUntagged",
    'user_000010\t2020-01-01T00:00:07Z\ta2\t音楽\tt-c\t12" Mix',
]


def _write_lines(spark, lines, label):
    path = fresh_dir(spark, label)
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    return path


TRACK_ROWS = [
    (0, "k0", "  padded  ", "a", "Blood, Sweat & Tears"),
    (1, "k1", 'say "hi"', "", ""),
    (2, "k2", "Boy, Boy, Boy (Switch Remix)", "a'b", "ネロ Ñandú"),
    (3, "k3", "x" * 300, "a", "Üml"),
]


def test_empty_play_log_gives_empty_tables(spark):
    from encore.operators import factors as X
    from encore.operators import summary as S
    from encore.schemas import RAW_LOG

    log = spark.createDataFrame([], RAW_LOG)
    kept = P.kept_plays(log)
    catalogue = P.build_catalogue(kept)
    counts = P.play_counts(P.index_plays(kept, P.track_ids(catalogue)))
    assert catalogue.count() == 0 and counts.count() == 0
    assert P.top_favorites(counts).count() == 0
    no_profiles = spark.createDataFrame([], "userid string, gender string, age string, country string, registered string")
    stages = {r.stage: r.n_rows for r in S.stage_counts(log, kept, U.build_users(no_profiles)).collect()}
    assert stages["raw_plays"] == 0 and stages["kept_plays"] == 0 and stages["users"] == 0
    uf = spark.createDataFrame([], "user_id long, features array<float>")
    tf = spark.createDataFrame([("a", [1.0])], "traid string, features array<float>")
    assert X.top_k_by_dot(uf, tf, 10).count() == 0
