"""Users, lookups, searches, quality and summary jobs against their expected-result SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from encore.operators import users as U
from encore.plans import reports as R
from encore.plans import reports_sql as RS
from encore.plans import users as J
from encore.plans import users_sql as JS
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for

CASES = [
    (J.drop_header_rows, JS.DROP_HEADER_ROWS),
    (J.build_users, JS.BUILD_USERS),
    (J.export_users_frame, JS.EXPORT_USERS),
    (J.sanitize_commas, JS.SANITIZE_COMMAS),
    (J.list_users, JS.LIST_USERS),
    (J.lookup_users, JS.LOOKUP_USERS),
    (J.search_users, JS.SEARCH_USERS),
    (J.users_without_plays, JS.USERS_WITHOUT_PLAYS),
    (J.plays_without_profile, JS.PLAYS_WITHOUT_PROFILE),
    (R.play_log_quality_report, RS.PLAY_LOG_QUALITY_REPORT),
    (R.quarantine_bad_plays, RS.QUARANTINE_BAD_PLAYS),
    (R.track_spelling_conflicts, RS.TRACK_SPELLING_CONFLICTS),
    (R.serving_schema_violations, RS.SERVING_SCHEMA_VIOLATIONS),
    (R.conform_serving_schema, RS.CONFORM_SERVING_SCHEMA),
    (R.stage_counts, RS.STAGE_COUNTS),
    (R.track_listener_counts, RS.TRACK_LISTENER_COUNTS),
    (R.user_listening_summary, RS.USER_LISTENING_SUMMARY),
    (R.track_labels, RS.TRACK_LABELS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    got = job(spark, tables_dir)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck_for(tables_dir), sql), columns=got.columns)


def test_lookup_statuses(spark):
    users = spark.createDataFrame(
        [Row(id=123, userid="user_000123", gender="", age="", country="Peru", registered="")]
    )
    # made-up requests covering each status
    texts = [
        (1, "user_000123"),
        (2, "USER_000123"),
        (3, " user_000123 "),
        (4, "   "),
        (5, None),
        (6, "user_abc"),
        (7, "user_999999"),
        (8, "user_"),
        (9, "user_+123"),
        (10, "user_99999999999"),
    ]
    req = spark.createDataFrame(texts, "query_id long, text string")
    got = {r.query_id: r.status for r in U.lookup_users(req, users).collect()}
    assert got == {
        1: "found", 2: "found", 3: "invalid", 4: "blank", 5: "blank",
        6: "invalid", 7: "unknown", 8: "invalid", 9: "found", 10: "invalid",
    }


def test_search_short_long_empty_and_case(spark):
    users = spark.createDataFrame(
        [(1, "user_000001"), (2, "user_000012"), (3, "User_120000"), (4, "x")], "id int, userid string"
    )
    searches = spark.createDataFrame(
        [(1, ""), (2, "12"), (3, "USER_0000"), (4, None), (5, "r_1"), (6, "zzzz")], "query_id long, text string"
    )
    got = sorted((r.query_id, r.id) for r in U.search_users(searches, users).collect())
    assert got == sorted((r.query_id, r.id) for r in U.search_users(searches, users, part_bytes=5).collect())
    want = sorted(
        (q, u)
        for q, t in [(1, ""), (2, "12"), (3, "USER_0000"), (4, None), (5, "r_1"), (6, "zzzz")]
        if t is not None
        for u, tag in [(1, "user_000001"), (2, "user_000012"), (3, "User_120000"), (4, "x")]
        if t.lower() in tag.lower()
    )
    assert got == want


def test_tag_numbers_reject_blanks_and_line_breaks(spark):
    from encore.functions.tags import tag_number

    # made-up tags around the edges of the rule
    tags = ["user_000123", "USER_000123", "user_000123\n", "user_000123 ", " user_000123", "user_+7",
            "user_-7", "user_", "user_2147483648", "user_12a", None]
    df = spark.createDataFrame([(t,) for t in tags], "userid string")
    got = [r[0] for r in df.select(tag_number("userid")).collect()]
    assert got == [123, 123, None, None, None, 7, -7, None, None, None, None]
