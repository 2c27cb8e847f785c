"""Sessions, recovered keys, extended catalogues and later plays, on small logs that the tests make up."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from encore.plans import factors, listening, streams
from encore.schemas import RAW_LOG
from encore.session import fresh_dir, stored
from encore.sources import tables

COLUMNS = ("userid", "timestamp", "artname", "traname", "traid")


@pytest.fixture
def folder(spark):
    def write(plays, tracks=(), listeners=(), profiles=()):
        out = fresh_dir(spark, "listening")
        log = [dict(zip(COLUMNS, play)) | {"artid": "a"} for play in plays]
        spark.createDataFrame(log, RAW_LOG).write.parquet(f"{out}/play_log.parquet")
        spark.createDataFrame(list(tracks), "traid string, features array<float>").write.parquet(f"{out}/track_factors.parquet")
        spark.createDataFrame(list(listeners), "user_id long, features array<float>").write.parquet(f"{out}/user_factors.parquet")
        people = [(tag, "", "", "", "") for tag in profiles]
        names = "userid string, gender string, age string, country string, registered string"
        spark.createDataFrame(people, names).write.parquet(f"{out}/listener_profiles.parquet")
        return out

    return write


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def play(user, time, track="t1"):
    return (f"user_00000{user}", time, "A", "T", track)


def test_sessions_cross_midnight_and_end_after_the_gap(spark, folder):
    times = ["2006-01-01T23:50:00Z", "2006-01-02T00:10:00Z", "2006-01-02T00:10:00Z", "2006-01-02T00:30:01Z", "2006-02-30T00:00:00Z", "", None]
    out = folder([*[play(1, t) for t in reversed(times)], play(1, times[0], "t2"), play(2, times[0]), play(2, times[1], "")])
    got = listening.listening_sessions(spark, out).withColumns({c: F.date_format(c, "dd HH:mm:ss") for c in ("session_start", "session_end")})
    assert rows(got) == [
        (1, "01 23:50:00", "02 00:10:00", 4, 2),
        (1, "02 00:30:01", "02 00:30:01", 1, 1),
        (2, "01 23:50:00", "01 23:50:00", 1, 1),
    ]


def test_sessions_move_each_play_once(spark, folder, monkeypatch):
    plans = []

    def record(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, label)

    monkeypatch.setattr(listening, "stored", record)
    # t1 is played on three days of one session, t2 only at noon
    times = [f"2006-01-0{d}T{h:02d}:{m}0:00Z" for d in (1, 2, 3) for h in range(24) for m in range(0, 6, 2) if (d, h) >= (1, 23) and (d, h) <= (3, 1)]
    got = listening.listening_sessions(spark, folder([*[play(1, t) for t in times], play(1, "2006-01-02T12:00:00Z", "t2"), play(1, "2006-01-05T12:00:00Z", "t2")]))
    assert sorted((r.n_plays, r.n_tracks) for r in got.collect()) == [(1, 1), (len(times) + 1, 2)]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]


def test_sessions_keep_every_play_with_a_time(spark, odd_dir):
    got = listening.listening_sessions(spark, odd_dir)
    kept = listening.P.kept_plays(tables.play_log(spark, odd_dir)).where(listening.utc_time("timestamp").isNotNull())
    assert got.agg(F.sum("n_plays")).first()[0] == kept.count()
    assert got.count() == got.select("user_id", "session_start").distinct().count()


def test_lost_keys_come_from_the_same_names(spark, folder):
    keyed = [("user_1", "", "Björk", "Army", k) for k in ("k2", "k1", "k3", "k3")] + [("user_1", "", "", "Army", "k9"), ("user_1", "", "X", "Tie", "b"), ("user_1", "", "X", "Tie", "a")]
    lost = [("user_2", "x", " BJÖRK", "army ", None), ("user_2", "x", "x", "tie", ""), ("user_2", None, "", "Army", ""), ("user_2", "x", "Bjork", None, ""), ("bad", "x", "X", "Tie", "")]
    got = listening.recover_track_keys(spark, folder(keyed + lost + lost[1:2]))
    assert got.columns == ["user_id", "timestamp", "artname", "traname", "traid", "n_candidates"]
    assert rows(got.drop("user_id", "timestamp")) == [
        (" BJÖRK", "army ", "k3", 3), ("", "Army", None, 0), ("Bjork", None, None, 0), ("x", "tie", "a", 2), ("x", "tie", "a", 2),
    ]


def test_published_tracks_keep_their_ids(spark, folder):
    out = folder([play(1, "", t) for t in ("a", "c", "B", "a", "d", "")], [("b", [1.0]), ("c", [1.0])])
    got = listening.extend_track_catalogue(spark, out)
    assert rows(got) == [(0, "b", False), (1, "c", False), (2, "B", True), (3, "a", True), (4, "d", True)]
    again = listening.extend_catalogue(got.select("traid", "id"), tables.play_log(spark, out).where("traid != ''"))
    assert again.where("is_new").isEmpty() and again.count() == 5


def test_every_profile_has_a_list(spark, folder):
    plays = [play(1, "", "p"), play(2, "", "p"), play(2, "", "q"), play(2, "", "q"), play(3, "", "o")]
    out = folder(plays, [("x", [1.0]), ("y", [2.0])], [(1, [1.0]), (9, [1.0])], ["user_000001", "user_000001", "user_000004", "#id"])
    assert rows(factors.recommend_every_profile(spark, out, 2)) == [
        (1, 1, "y", "model", 2.0), (1, 2, "x", "model", 1.0), (4, 1, "p", "popular", None), (4, 2, "o", "popular", None),
    ]


def test_similar_tracks_leave_out_themselves_and_zeros(spark, folder):
    out = folder([], [("a", [1.0, 0.0]), ("b", [5.0, 0.0]), ("c", [1.0, 1.0]), ("d", [0.0, 0.0])])
    got = [(*r[:3], round(r[3], 9)) for r in rows(factors.similar_tracks(spark, out))]
    half = round(math.sqrt(0.5), 9)
    assert got == [("a", 1, "b", 1.0), ("a", 2, "c", half), ("b", 1, "a", 1.0), ("b", 2, "c", half), ("c", 1, "a", half), ("c", 2, "b", half)]


def test_intake_accounts_for_every_row(spark, folder):
    plays = [play(1, ""), play(1, ""), play(2, ""), play(2, "", "t2"), play(2, "", ""), ("bad", "", "", "", "")]
    got = dict(rows(streams.stream_ingest_plays(spark, folder(plays))))
    assert got == {"read": 6, "invalid_tag": 1, "no_track_key": 1, "validated": 4, "counted": 4, "pairs": 3, "tracks": 2}
    assert set(dict(rows(streams.stream_ingest_plays(spark, folder([])))).values()) == {0}
