"""Expected results in DuckDB SQL for the serving jobs whose answer does not depend on a trained model."""

from encore.plans.common_sql import KEPT, PROFILES, with_ctes

REFRESH_SERVING_TABLES = with_ctes(KEPT, PROFILES) + """
, users AS (
  SELECT DISTINCT id, replace(userid, ',', '.'), replace(gender, ',', '.'), replace(age, ',', '.'),
         replace(country, ',', '.'), replace(registered, ',', '.')
  FROM profiles
), pairs AS (SELECT user_id, count(DISTINCT traid) AS n FROM kept GROUP BY user_id)
SELECT 'users' AS stage, (SELECT count(*) FROM users) AS n_rows
UNION ALL SELECT 'tracks', (SELECT count(DISTINCT traid) FROM kept)
UNION ALL SELECT 'plays', (SELECT count(*) FROM kept)
UNION ALL SELECT 'play_counts', (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM pairs)
UNION ALL SELECT 'fav_tracks', (SELECT CAST(coalesce(sum(least(n, 10)), 0) AS BIGINT) FROM pairs)
UNION ALL SELECT 'rec_tracks',
  (SELECT count(*) * least(10, (SELECT count(DISTINCT traid) FROM kept)) FROM pairs)
"""
