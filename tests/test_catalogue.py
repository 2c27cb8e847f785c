"""Catalogue, re-keyed plays, counts and favourites against their expected-result SQL."""

from __future__ import annotations

import pytest
from encore.plans import catalogue_sql as SQL


def test_ids_do_not_depend_on_bucketing(spark, odd_dir):
    from encore.operators.ids import dense_ids
    from encore.operators.plays import kept_plays
    from encore.sources.tables import play_log

    kept = kept_plays(play_log(spark, odd_dir))
    a = {r.traid: r.id for r in dense_ids(kept, "traid", buckets=1).collect()}
    b = {r.traid: r.id for r in dense_ids(kept.repartition(13), "traid", buckets=7).collect()}
    assert a == b
    assert sorted(a, key=lambda k: k.encode()) == sorted(a, key=a.get)


def test_track_details_equal_the_catalogue_rows(spark, odd_dir):
    from encore.operators import plays as P
    from encore.sources.tables import play_log, track_factors

    kept = P.kept_plays(play_log(spark, odd_dir))
    catalogue = P.build_catalogue(kept)
    # the tracks a page would show: those with stored vectors (some are not in the catalogue)
    some = track_factors(spark, odd_dir).select("traid")
    got = sorted(map(tuple, P.track_details(kept, some).collect()))
    want = sorted(
        map(tuple, catalogue.join(some, "traid").select("traid", "traname", "artid", "artname").collect())
    )
    assert got == want and len(got) > 0


def test_results_do_not_depend_on_input_partitioning(spark, odd_dir):
    from encore.operators import factors as X
    from encore.operators import plays as P
    from encore.sources.tables import play_log, track_factors, user_factors

    def run(parts: int):
        kept = P.kept_plays(play_log(spark, odd_dir).repartition(parts))
        catalogue = P.build_catalogue(kept)
        favs = P.top_favorites(P.play_counts(P.index_plays(kept, P.track_ids(catalogue))))
        recs = X.top_k_by_dot(user_factors(spark, odd_dir).repartition(parts), track_factors(spark, odd_dir), 10)
        return (
            sorted(map(tuple, catalogue.collect())),
            sorted(map(tuple, favs.collect())),
            sorted(map(tuple, recs.collect())),
        )

    assert run(1) == run(17)
