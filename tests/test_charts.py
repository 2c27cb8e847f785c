"""Charts on a small play log that the test makes up."""

from __future__ import annotations

import pytest

from encore.plans import charts
from encore.schemas import RAW_LOG
from encore.session import fresh_dir
from encore.sources import tables


@pytest.fixture(scope="module")
def folder(spark, sf_small):
    rows = [
        # userid, timestamp, artid, traid
        ("user_000001", "2006-01-31T23:59:59Z", "a", "t1"),
        ("user_000001", "2006-01-31T23:59:59Z", "a", "t1"),
        ("user_000002", "2006-01-01T00:00:00Z", "a", "t2"),
        ("user_000002", "2006-02-01T00:00:00Z", "b", "t2"),
        ("user_000002", "2006-02-30T00:00:00Z", "b", "t2"),
        ("user_000003", "", "", "t3"),
        ("user_000003", None, None, ""),
        ("nobody", "2006-02-01T00:00:00Z", "b", "t2"),
    ]
    log = [{"userid": u, "timestamp": t, "artid": a, "artname": "A", "traid": k, "traname": "T"} for u, t, a, k in rows]
    out = fresh_dir(spark, "charts")
    spark.createDataFrame(log, RAW_LOG).write.parquet(f"{out}/play_log.parquet")
    people = [("user_000001", " Peru "), ("user_000001", "Peru"), ("user_000002", "Peru"), ("user_000003", "Fiji"), ("user_000002", "")]
    profiles = tables.listener_profiles(spark, sf_small).schema
    rows = [{"userid": u, "country": c, "gender": "", "age": "", "registered": ""} for u, c in people]
    spark.createDataFrame(rows, profiles).write.parquet(f"{out}/listener_profiles.parquet")
    return out


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_artists(spark, folder):
    assert rows(charts.artist_play_counts(spark, folder)) == [("a", 3, 2), ("b", 2, 1)]


def test_months(spark, folder):
    assert rows(charts.listener_activity_by_month(spark, folder)) == [(1, "2006-01", 2), (2, "2006-01", 1), (2, "2006-02", 1)]


def test_chart(spark, folder):
    assert rows(charts.monthly_track_chart(spark, folder)) == [
        ("2006-01", 1, "t1", "T", "A", 2, None),
        ("2006-01", 2, "t2", "T", "A", 1, None),
        ("2006-02", 1, "t2", "T", "A", 1, 2),
    ]


def test_countries(spark, folder):
    assert rows(charts.country_top_artists(spark, folder)) == [("Peru", 1, "a", 2, 3), ("Peru", 2, "b", 1, 2)]
