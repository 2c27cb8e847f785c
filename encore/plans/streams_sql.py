"""Expected results in DuckDB SQL for the streaming jobs: their final state equals the batch answer."""

from encore.plans.catalogue_sql import UNIQUE_TRACKS
from encore.plans.common_sql import KEPT, with_ctes
from encore.plans.reports_sql import QUARANTINE_BAD_PLAYS

STREAM_PLAY_COUNTS = with_ctes(KEPT) + """
SELECT user_id, traid, count(*) AS counter FROM kept GROUP BY user_id, traid
"""

STREAM_TOP_FAVORITES = with_ctes(KEPT) + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, traid, counter FROM (
  SELECT user_id, traid, counter,
         row_number() OVER (PARTITION BY user_id ORDER BY counter DESC, traid) AS rank
  FROM (SELECT user_id, traid, count(*) AS counter FROM kept GROUP BY user_id, traid))
WHERE rank <= 10
"""

STREAM_TRACK_CATALOGUE = UNIQUE_TRACKS

STREAM_QUARANTINE_BAD_PLAYS = QUARANTINE_BAD_PLAYS
