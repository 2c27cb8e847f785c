"""DuckDB building blocks for the expected-result SQL of the jobs.

Each job module has a sibling ``*_sql`` module whose constants state, in plain
SQL over the input tables, what the job returns. Tests run them in DuckDB and
compare. These shared common table expressions spell out the rules
once: valid tags, kept plays, byte-order track ids, the catalogue's choice of
spelling, play counts, favourites and the users table.
"""

from __future__ import annotations

# A tag's number: the text after five characters, a plain decimal integer within 32 bits.
TAG_ID = (
    "CASE WHEN regexp_full_match(substr({tag}, 6), '[+-]?[0-9]+') "
    "THEN TRY_CAST(substr({tag}, 6) AS INTEGER) END"
)


def tag_id(col: str) -> str:
    return TAG_ID.format(tag=col)


KEPT = f"""
kept AS (
  SELECT userid,
         coalesce("timestamp", '') AS "timestamp",
         coalesce(artid, '') AS artid,
         coalesce(artname, '') AS artname,
         traid,
         coalesce(traname, '') AS traname,
         {tag_id('userid')} AS user_id
  FROM play_log
  WHERE traid IS NOT NULL AND traid <> '' AND ({tag_id('userid')}) IS NOT NULL
)"""

IDS = """
ids AS (
  SELECT traid, CAST(row_number() OVER (ORDER BY traid) - 1 AS INTEGER) AS id
  FROM (SELECT DISTINCT traid FROM kept)
)"""

UNIQ = """
uniq AS (
  SELECT traid, traname, artid, artname FROM (
    SELECT traid, traname, artid, artname,
           row_number() OVER (PARTITION BY traid
                              ORDER BY userid, "timestamp", traname, artid, artname) AS rn
    FROM kept)
  WHERE rn = 1
)"""

CATALOGUE = """
catalogue AS (
  SELECT i.id, u.traid, u.traname, u.artid, u.artname FROM uniq u JOIN ids i USING (traid)
)"""

PLAYS = """
plays AS (
  SELECT i.id AS tra_id, k.user_id, k."timestamp" FROM kept k JOIN ids i USING (traid)
)"""

COUNTS = """
counts AS (
  SELECT user_id, tra_id, count(*) AS counter FROM plays GROUP BY user_id, tra_id
)"""

FAVS = """
favs AS (
  SELECT user_id, tra_id, counter,
         row_number() OVER (PARTITION BY user_id ORDER BY counter DESC, tra_id) AS rank
  FROM counts
  QUALIFY rank <= 10
)"""

PROFILES = f"""
profiles AS (
  SELECT DISTINCT {tag_id('userid')} AS id,
         userid, coalesce(gender, '') AS gender, coalesce(age, '') AS age,
         coalesce(country, '') AS country, coalesce(registered, '') AS registered
  FROM listener_profiles
  WHERE NOT coalesce(starts_with(userid, '#'), false) AND ({tag_id('userid')}) IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
