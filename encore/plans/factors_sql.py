"""Expected results in DuckDB SQL for the jobs of ``plans.factors``."""

from encore.plans.common_sql import CATALOGUE, IDS, KEPT, PROFILES, UNIQ, tag_id, with_ctes

PAIRS = """
pairs AS (
  SELECT CAST(user_id AS BIGINT) AS user_id, traid, count(*) AS counter FROM kept GROUP BY ALL
)"""

SCORES = """
scores AS (
  SELECT u.user_id, t.traid, list_dot_product(u.features::DOUBLE[], t.features::DOUBLE[]) AS score
  FROM user_factors u, track_factors t
)"""

TOPK = """
topk AS (
  SELECT user_id, traid, score,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, traid) AS INTEGER) AS position
  FROM scores QUALIFY position <= 10
)"""

STATS = """
stats AS (
  SELECT max(x) AS max_value, avg(x) AS avg_value,
         (max(x) - avg(x)) / 50 AS upper, avg(x) / 50 AS lower
  FROM (SELECT CAST(unnest(features) AS DOUBLE) AS x FROM user_factors)
)"""

COMP = """
comp AS (
  SELECT t.user_id, t.traid, t.score, t.position,
         CAST(CASE WHEN t.score >= s.avg_value
                   THEN 50 + CASE WHEN s.upper = 0 THEN NULL ELSE t.score / s.upper END
                   ELSE 50 - CASE WHEN s.lower = 0 THEN NULL ELSE t.score / s.lower END END AS FLOAT) AS comp
  FROM topk t, stats s
)"""

LOOKUPS = f"""
found AS (
  SELECT q.query_id, p.id AS user_id
  FROM user_queries q JOIN profiles p ON p.id = {tag_id('q.text')}
  WHERE q.kind = 'lookup' AND NOT (q.text IS NULL OR regexp_full_match(q.text, '\\s*'))
)"""

SCORE_PAIRS = with_ctes(KEPT, PAIRS) + """
SELECT p.user_id, p.traid, list_dot_product(u.features::DOUBLE[], t.features::DOUBLE[]) AS score
FROM pairs p JOIN user_factors u USING (user_id) JOIN track_factors t USING (traid)
"""

JOIN_PREDICTIONS = with_ctes(KEPT, PAIRS) + """
SELECT p.user_id, p.traid, CAST(p.counter AS DOUBLE) AS rating,
       list_dot_product(u.features::DOUBLE[], t.features::DOUBLE[]) AS prediction
FROM pairs p JOIN user_factors u USING (user_id) JOIN track_factors t USING (traid)
"""

RMSE_FROM_FACTORS = with_ctes(KEPT, PAIRS) + """
SELECT count(*) AS n, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse FROM (
  SELECT p.counter - list_dot_product(u.features::DOUBLE[], t.features::DOUBLE[]) AS e
  FROM pairs p JOIN user_factors u USING (user_id) JOIN track_factors t USING (traid))
"""

FACTOR_STATS = with_ctes(STATS) + "SELECT max_value, avg_value, upper, lower FROM stats"

RECOMMEND_TOP_K = with_ctes(SCORES, TOPK) + "SELECT user_id, traid, score, position FROM topk"

COMPATIBILITY_SCORES = with_ctes(SCORES, TOPK, STATS, COMP) + "SELECT user_id, traid, score, comp FROM comp"

COMPATIBILITY_CENTERED = with_ctes(SCORES, TOPK, STATS) + """
SELECT t.user_id, t.traid, t.score,
       CAST(CASE WHEN t.score >= s.avg_value AND s.upper <> 0
                 THEN least(greatest(50 + (t.score - s.avg_value) / s.upper, 0.0), 100.0)
                 WHEN t.score < s.avg_value AND s.lower <> 0
                 THEN least(greatest(50 - (s.avg_value - t.score) / abs(s.lower), 0.0), 100.0) END AS FLOAT) AS comp
FROM topk t, stats s
"""

ROUND_COMPATIBILITY = with_ctes(SCORES, TOPK, STATS, COMP) + """
SELECT user_id, traid, comp, CAST(CAST(comp AS VARCHAR) AS DECIMAL(20, 2)) AS comp_shown FROM comp
"""

RECOMMENDATION_LIST = with_ctes(SCORES, TOPK, STATS, COMP, KEPT, IDS, UNIQ, CATALOGUE) + """
SELECT c.user_id,
       CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY c.comp DESC, c.traid) AS INTEGER) AS position,
       k.id AS tra_id, c.comp, CAST(CAST(c.comp AS VARCHAR) AS DECIMAL(20, 2)) AS comp_shown,
       c.traid, k.traname, k.artid, k.artname
FROM comp c JOIN catalogue k USING (traid)
"""

RECOMMEND_UNPLAYED_TOP_K = with_ctes(KEPT, PAIRS, SCORES) + """
SELECT user_id, traid, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, traid) AS INTEGER) AS position
FROM scores s
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = s.user_id AND p.traid = s.traid)
QUALIFY position <= 10
"""

RECOMMEND_FOR_LOOKED_UP_USERS = with_ctes(PROFILES, LOOKUPS, SCORES, TOPK) + """
SELECT user_id, traid, score, position FROM topk
WHERE user_id IN (SELECT user_id FROM found)
"""

RECOMMENDATIONS_ALREADY_PLAYED = with_ctes(KEPT, PAIRS, SCORES, TOPK) + """
SELECT t.user_id, CAST(count(*) AS INTEGER) AS n_recommended,
       CAST(count(p.counter) AS INTEGER) AS n_played,
       CAST(coalesce(sum(p.counter), 0) AS BIGINT) AS plays_of_recommended
FROM topk t LEFT JOIN pairs p USING (user_id, traid)
GROUP BY t.user_id
"""

USER_PAGE_FAVORITES = with_ctes(PROFILES, LOOKUPS, KEPT, IDS, UNIQ, CATALOGUE) + """
, plays AS (SELECT i.id AS tra_id, k.user_id FROM kept k JOIN ids i USING (traid)),
counts AS (SELECT user_id, tra_id, count(*) AS counter FROM plays GROUP BY ALL),
favs AS (
  SELECT user_id, tra_id, counter,
         row_number() OVER (PARTITION BY user_id ORDER BY counter DESC, tra_id) AS rank
  FROM counts QUALIFY rank <= 10
)
SELECT f.query_id, f.user_id, CAST(v.rank AS INTEGER) AS position, v.tra_id,
       CAST(v.counter AS INTEGER) AS counter, c.traid, c.traname, c.artid, c.artname,
       c.traname || ' (' || c.artname || ')' AS label
FROM found f JOIN favs v USING (user_id) JOIN catalogue c ON c.id = v.tra_id
"""

USER_PAGE_RECOMMENDATIONS = with_ctes(PROFILES, LOOKUPS, SCORES, TOPK, STATS, COMP, KEPT, IDS, UNIQ, CATALOGUE) + """
SELECT f.query_id, f.user_id, c.position, c.traid, k.traname, k.artname, c.comp,
       CAST(CAST(c.comp AS VARCHAR) AS DECIMAL(20, 2)) AS comp_shown,
       k.traname || ' (' || k.artname || ')' AS label
FROM found f JOIN comp c ON c.user_id = f.user_id
LEFT JOIN catalogue k USING (traid)
"""
