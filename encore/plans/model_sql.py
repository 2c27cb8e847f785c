"""Expected results in DuckDB SQL for the model jobs that have an exact answer."""

from encore.plans.common_sql import COUNTS, IDS, KEPT, PLAYS, with_ctes

SPLIT_RATINGS = with_ctes(KEPT, IDS, PLAYS, COUNTS) + """
SELECT user_id, tra_id, CAST(counter AS DOUBLE) AS rating,
       CASE WHEN CAST(('0x' || substr(md5('42:' || user_id || ':' || tra_id), 1, 8)) AS UBIGINT)
                 / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS split
FROM counts
"""
