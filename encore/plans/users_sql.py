"""Expected results in DuckDB SQL for the jobs of ``plans.users``."""

from encore.plans.common_sql import KEPT, PROFILES, tag_id, with_ctes

DROP_HEADER_ROWS = """
SELECT * FROM listener_profiles WHERE NOT coalesce(starts_with(userid, '#'), false)
"""

BUILD_USERS = with_ctes(PROFILES) + "SELECT id, userid, gender, age, country, registered FROM profiles"

EXPORT_USERS = with_ctes(PROFILES) + """
SELECT DISTINCT id, replace(userid, ',', '.') AS userid, replace(gender, ',', '.') AS gender,
       replace(age, ',', '.') AS age, replace(country, ',', '.') AS country,
       replace(registered, ',', '.') AS registered
FROM profiles
"""

SANITIZE_COMMAS = """
SELECT replace(userid, ',', '.') AS userid, replace(gender, ',', '.') AS gender,
       replace(age, ',', '.') AS age, replace(country, ',', '.') AS country,
       replace(registered, ',', '.') AS registered
FROM listener_profiles
"""

LIST_USERS = with_ctes(PROFILES) + """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position,
       id, userid, gender, age, country, registered
FROM profiles
"""

LOOKUP_USERS = with_ctes(PROFILES) + f"""
, req AS (
  SELECT query_id, text,
         text IS NULL OR regexp_full_match(text, '\\s*') AS blank,
         {tag_id('text')} AS uid
  FROM user_queries WHERE kind = 'lookup'
)
SELECT r.query_id,
       CASE WHEN r.blank THEN 'blank' WHEN r.uid IS NULL THEN 'invalid'
            WHEN p.id IS NOT NULL THEN 'found' ELSE 'unknown' END AS status,
       p.id AS user_id, p.userid, p.country
FROM req r LEFT JOIN profiles p ON NOT r.blank AND p.id = r.uid
"""

SEARCH_USERS = with_ctes(PROFILES) + """
SELECT q.query_id, p.id, p.userid
FROM user_queries q JOIN profiles p ON contains(lower(p.userid), lower(q.text))
WHERE q.kind = 'search' AND q.text IS NOT NULL
"""

USERS_WITHOUT_PLAYS = with_ctes(PROFILES, KEPT) + """
SELECT id, userid FROM profiles WHERE id NOT IN (SELECT user_id FROM kept)
"""

PLAYS_WITHOUT_PROFILE = with_ctes(PROFILES, KEPT) + """
SELECT user_id, count(*) AS n_plays, count(DISTINCT traid) AS n_tracks
FROM kept WHERE user_id NOT IN (SELECT id FROM profiles)
GROUP BY user_id
"""
