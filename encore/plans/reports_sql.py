"""Expected results in DuckDB SQL for the jobs of ``plans.reports``."""

from encore.plans.common_sql import CATALOGUE, IDS, KEPT, PROFILES, UNIQ, tag_id, with_ctes

PLAY_LOG_QUALITY_REPORT = f"""
WITH flagged AS (
  SELECT ({tag_id('userid')}) IS NULL AS invalid_tag,
         coalesce(traid, '') = '' AS empty_traid,
         coalesce(artid, '') = '' AS empty_artid,
         coalesce("timestamp", '') = '' AS empty_timestamp,
         userid IS NULL OR "timestamp" IS NULL OR artid IS NULL OR artname IS NULL
           OR traid IS NULL OR traname IS NULL AS null_field,
         coalesce(length(traname) > 255, false) AS long_title
  FROM play_log
), repeats AS (
  SELECT sum(c - 1) AS n FROM (
    SELECT count(*) AS c FROM play_log
    GROUP BY userid, "timestamp", artid, artname, traid, traname)
)
SELECT 'invalid_tag' AS reason, count(*) FILTER (WHERE invalid_tag) AS n_rows FROM flagged
UNION ALL SELECT 'empty_traid', count(*) FILTER (WHERE empty_traid) FROM flagged
UNION ALL SELECT 'empty_artid', count(*) FILTER (WHERE empty_artid) FROM flagged
UNION ALL SELECT 'empty_timestamp', count(*) FILTER (WHERE empty_timestamp) FROM flagged
UNION ALL SELECT 'null_field', count(*) FILTER (WHERE null_field) FROM flagged
UNION ALL SELECT 'exact_repeat', CAST(coalesce((SELECT n FROM repeats), 0) AS BIGINT)
UNION ALL SELECT 'long_title', count(*) FILTER (WHERE long_title) FROM flagged
UNION ALL SELECT 'total', count(*) FROM flagged
"""

QUARANTINE_BAD_PLAYS = f"""
SELECT * FROM (
  SELECT userid, "timestamp", artid, artname, traid, traname,
         CASE WHEN ({tag_id('userid')}) IS NULL THEN 'invalid_tag'
              WHEN coalesce(traid, '') = '' THEN 'no_track_key' END AS reason
  FROM play_log)
WHERE reason IS NOT NULL
"""

TRACK_SPELLING_CONFLICTS = with_ctes(KEPT, UNIQ) + """
, spellings AS (
  SELECT traid, count(DISTINCT (traname, artid, artname)) AS n_spellings, count(*) AS n_plays
  FROM kept GROUP BY traid
)
SELECT s.traid, s.n_spellings, s.n_plays, u.traname AS kept_traname
FROM spellings s JOIN uniq u USING (traid)
WHERE s.n_spellings > 1
"""

SERVING_SCHEMA_VIOLATIONS = with_ctes(PROFILES, KEPT, IDS, UNIQ, CATALOGUE) + """
, users AS (
  SELECT DISTINCT id, replace(userid, ',', '.') AS userid, replace(gender, ',', '.') AS gender,
         replace(age, ',', '.') AS age, replace(country, ',', '.') AS country,
         replace(registered, ',', '.') AS registered
  FROM profiles
), cells AS (
  SELECT 'users' AS table_name, id, name AS column_name, value, lim, true AS required
  FROM users, LATERAL (VALUES ('userid', userid, 255), ('gender', gender, 10), ('age', age, 10),
                              ('country', country, 255), ('registered', registered, 255)) v(name, value, lim)
  UNION ALL
  SELECT 'tracks', id, name, value, lim, false
  FROM catalogue, LATERAL (VALUES ('traid', traid, 255), ('traname', traname, 255),
                                  ('artid', artid, 255), ('artname', artname, 255)) v(name, value, lim)
)
SELECT table_name, id, column_name,
       CASE WHEN value IS NULL THEN 'null' ELSE 'too_long' END AS rule,
       CAST(length(value) AS INTEGER) AS length
FROM cells
WHERE (value IS NULL AND required) OR length(value) > lim
"""

CONFORM_SERVING_SCHEMA = with_ctes(PROFILES) + """
SELECT DISTINCT id, replace(userid, ',', '.') AS userid, replace(gender, ',', '.') AS gender,
       replace(age, ',', '.') AS age, replace(country, ',', '.') AS country,
       replace(registered, ',', '.') AS registered
FROM profiles
"""

STAGE_COUNTS = with_ctes(KEPT, PROFILES) + """
, pairs AS (SELECT user_id, count(DISTINCT traid) AS n FROM kept GROUP BY user_id)
SELECT 'raw_plays' AS stage, (SELECT count(*) FROM play_log) AS n_rows
UNION ALL SELECT 'kept_plays', (SELECT count(*) FROM kept)
UNION ALL SELECT 'tracks', (SELECT count(DISTINCT traid) FROM kept)
UNION ALL SELECT 'pairs', (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM pairs)
UNION ALL SELECT 'favourites', (SELECT CAST(coalesce(sum(least(n, 10)), 0) AS BIGINT) FROM pairs)
UNION ALL SELECT 'active_users', (SELECT count(*) FROM pairs)
UNION ALL SELECT 'users', (SELECT count(DISTINCT id) FROM profiles)
UNION ALL SELECT 'profiles_without_plays',
  (SELECT count(DISTINCT id) FROM profiles WHERE id NOT IN (SELECT user_id FROM pairs))
"""

TRACK_LISTENER_COUNTS = with_ctes(KEPT, IDS) + """
SELECT i.id AS tra_id, k.traid, count(*) AS n_plays, count(DISTINCT k.user_id) AS n_listeners
FROM kept k JOIN ids i USING (traid)
GROUP BY i.id, k.traid
"""

USER_LISTENING_SUMMARY = with_ctes(KEPT) + """
SELECT user_id, count(*) AS n_plays, count(DISTINCT traid) AS n_tracks,
       CAST(least(count(DISTINCT traid), 10) AS INTEGER) AS n_favorites,
       min(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ')) AS first_play,
       max(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ')) AS last_play
FROM kept GROUP BY user_id
"""

TRACK_LABELS = with_ctes(KEPT, IDS, UNIQ, CATALOGUE) + """
SELECT id, traname || ' (' || artname || ')' AS label FROM catalogue
"""
