"""Expected results in DuckDB SQL for the file jobs: what survives a write and read-back."""

from encore.plans.catalogue_sql import BUILD_TRACK_CATALOGUE, INDEX_PLAYS
from encore.plans.common_sql import PROFILES, with_ctes
from encore.plans.factors_sql import RECOMMEND_TOP_K, SCORES, TOPK

WRITE_TSV_STAGE = BUILD_TRACK_CATALOGUE

WRITE_CSV_STAGE = BUILD_TRACK_CATALOGUE

READ_STAGE_FILES = f"SELECT user_id, tra_id, \"timestamp\" FROM ({INDEX_PLAYS})"

WRITE_PER_USER_RECOMMENDATIONS = RECOMMEND_TOP_K

MERGE_PER_USER_RECOMMENDATIONS = RECOMMEND_TOP_K

CONCATENATE_REC_TRACK_FILES = with_ctes(PROFILES, SCORES, TOPK) + """
SELECT user_id, traid, score, position FROM topk
WHERE user_id IN (SELECT id FROM profiles)
"""
