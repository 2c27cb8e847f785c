"""Expected results in DuckDB SQL for the jobs of ``plans.catalogue``."""

from encore.plans.common_sql import CATALOGUE, COUNTS, FAVS, IDS, KEPT, PLAYS, UNIQ, tag_id, with_ctes

FILTER_IDENTIFIED_PLAYS = """
SELECT * FROM play_log WHERE traid IS NOT NULL AND traid <> ''
"""

USER_ID_FROM_TAG = f"""
SELECT userid, {tag_id('userid')} AS user_id, ({tag_id('userid')}) IS NOT NULL AS valid
FROM (SELECT DISTINCT userid FROM play_log)
"""

UNIQUE_TRACKS = with_ctes(KEPT, UNIQ) + "SELECT traid, traname, artid, artname FROM uniq"

ASSIGN_TRACK_IDS = with_ctes(KEPT, IDS) + "SELECT traid, id FROM ids"

BUILD_TRACK_CATALOGUE = with_ctes(KEPT, IDS, UNIQ, CATALOGUE) + "SELECT * FROM catalogue"

INDEX_PLAYS = with_ctes(KEPT, IDS, PLAYS) + "SELECT tra_id, user_id, \"timestamp\" FROM plays"

PLAY_COUNTS = with_ctes(KEPT, IDS, PLAYS, COUNTS) + "SELECT user_id, tra_id, counter FROM counts"

TO_RATINGS = (
    with_ctes(KEPT, IDS, PLAYS, COUNTS)
    + "SELECT user_id, tra_id, CAST(counter AS DOUBLE) AS rating FROM counts"
)

ACTIVE_USERS = with_ctes(KEPT) + "SELECT DISTINCT user_id FROM kept"

TOP_FAVORITES = (
    with_ctes(KEPT, IDS, PLAYS, COUNTS, FAVS)
    + "SELECT user_id, tra_id, counter, CAST(rank AS INTEGER) AS rank FROM favs"
)

EXPORT_FAVORITE_TRACKS = (
    with_ctes(KEPT, IDS, PLAYS, COUNTS, FAVS)
    + "SELECT user_id, tra_id, CAST(counter AS INTEGER) AS counter FROM favs"
)

FAVORITE_LIST = with_ctes(KEPT, IDS, UNIQ, CATALOGUE, PLAYS, COUNTS, FAVS) + """
SELECT f.user_id, CAST(f.rank AS INTEGER) AS position, f.tra_id, CAST(f.counter AS INTEGER) AS counter,
       c.traid, c.traname, c.artid, c.artname
FROM favs f JOIN catalogue c ON f.tra_id = c.id
"""

PREVIEW_STAGE = with_ctes(KEPT, IDS, PLAYS, COUNTS) + """
SELECT CAST(row_number() OVER (ORDER BY counter DESC, user_id, tra_id) AS INTEGER) AS position,
       user_id, tra_id, counter
FROM counts
ORDER BY counter DESC, user_id, tra_id
LIMIT 20
"""
