"""Fixed schemas of the raw files and the serving tables.

Raw files are positional and never inferred: every field is text, even ages,
dates and timestamps. Serving tables carry the database's column order, types
and NOT NULL / length rules, which ``operators.quality`` checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

RAW_PROFILE_FIELDS = ["userid", "gender", "age", "country", "registered"]
RAW_LOG_FIELDS = ["userid", "timestamp", "artid", "artname", "traid", "traname"]

RAW_PROFILES = T.StructType([T.StructField(c, S) for c in RAW_PROFILE_FIELDS])
RAW_LOG = T.StructType([T.StructField(c, S) for c in RAW_LOG_FIELDS])

USERS = T.StructType(
    [T.StructField("id", T.IntegerType(), False)]
    + [T.StructField(c, S, False) for c in RAW_PROFILE_FIELDS]
)
TRACKS = T.StructType(
    [
        T.StructField("id", T.IntegerType(), False),
        T.StructField("traid", S),
        T.StructField("traname", S),
        T.StructField("artid", S),
        T.StructField("artname", S),
    ]
)
# Plays are stored track first, as the export job writes them.
PLAYS = T.StructType(
    [
        T.StructField("tra_id", T.IntegerType(), False),
        T.StructField("user_id", T.IntegerType(), False),
        T.StructField("timestamp", S),
    ]
)
FAV_TRACKS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType(), False),
        T.StructField("tra_id", T.IntegerType(), False),
        T.StructField("counter", T.IntegerType(), False),
    ]
)
REC_TRACKS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType(), False),
        T.StructField("tra_id", T.IntegerType(), False),
        T.StructField("comp", T.FloatType(), False),
    ]
)
SWEEP_RESULTS = T.StructType(
    [
        T.StructField("error", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("iterations", T.IntegerType()),
        T.StructField("lambda", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
    ]
)

# Serving rules: column -> (nullable, max characters or None).
SERVING_RULES = {
    "users": {
        "id": (False, None),
        "userid": (False, 255),
        "gender": (False, 10),
        "age": (False, 10),
        "country": (False, 255),
        "registered": (False, 255),
    },
    "tracks": {
        "id": (False, None),
        "traid": (True, 255),
        "traname": (True, 255),
        "artid": (True, 255),
        "artname": (True, 255),
    },
    "fav_tracks": {"user_id": (False, None), "tra_id": (False, None), "counter": (False, None)},
    "rec_tracks": {"user_id": (False, None), "tra_id": (False, None), "comp": (False, None)},
}

SERVING_SCHEMAS = {
    "users": USERS,
    "tracks": TRACKS,
    "fav_tracks": FAV_TRACKS,
    "rec_tracks": REC_TRACKS,
}
