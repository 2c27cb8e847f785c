"""Listener profiles: the users table, its listing, lookups and searches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.tags import DECIMAL_INTEGER, is_valid_tag, tag_number, valid_tag_filter
from encore.functions.text import sanitize_commas
from encore.operators.ids import dense_ids
from encore.operators.plays import drop_header, empty_for_null
from encore.schemas import RAW_PROFILE_FIELDS
from encore.session import stored

#: Search text that goes to the workers at once.
SEARCH_BYTES = 16_000_000


def build_users(raw_profiles: DataFrame, marker: str = "#") -> DataFrame:
    """(id, userid, gender, age, country, registered) for valid profile rows.

    Header rows go, rows with invalid tags go (see ``invalid_profile_tags``),
    nulls become '' and exact repeats collapse. Fields pass through unchanged.
    """
    rows = drop_header(raw_profiles, marker).where(valid_tag_filter("userid"))
    rows = empty_for_null(rows, RAW_PROFILE_FIELDS).distinct()
    return rows.select(tag_number("userid").alias("id"), *RAW_PROFILE_FIELDS)


def invalid_profile_tags(raw_profiles: DataFrame, marker: str = "#") -> DataFrame:
    """Profile rows left out of the users table because their tag has no id."""
    return drop_header(raw_profiles, marker).where(~is_valid_tag("userid"))


def export_users(raw_profiles: DataFrame, marker: str = "#") -> DataFrame:
    """The users table ready for comma-separated export: commas become dots.

    The id comes from the raw tag; repeats are collapsed after the rewrite so
    that ids stay unique.
    """
    rows = drop_header(raw_profiles, marker).where(valid_tag_filter("userid"))
    rows = empty_for_null(rows, RAW_PROFILE_FIELDS)
    rows = rows.select(tag_number("userid").alias("id"), *RAW_PROFILE_FIELDS)
    return sanitize_commas(rows, RAW_PROFILE_FIELDS).distinct()


def list_users(users: DataFrame) -> DataFrame:
    """All users with ``position``, their 1-based rank by numeric id.

    The rank is computed with range buckets (``dense_ids``), not with a window
    over the whole table, which would run in a single task.
    """
    ranks = dense_ids(users.select("id"), "id", "_rank")
    return users.join(ranks, "id").select(
        (F.col("_rank") + 1).alias("position"), "id", *RAW_PROFILE_FIELDS
    )


BLANK = r"^\s*$"


def lookup_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve typed lookups: status found / blank / unknown / invalid.

    ``requests`` has (query_id, text). The text after the first five
    characters must be a signed 32-bit decimal integer, untrimmed.
    """
    text = F.col("text")
    rest = F.substr(text, F.lit(6))
    number = F.when(rest.rlike(DECIMAL_INTEGER), rest.try_cast("int"))
    blank = text.isNull() | text.rlike(BLANK)
    req = requests.select(
        "query_id",
        F.when(blank, F.lit("blank")).alias("_blank"),
        F.when(~blank, number).alias("_id"),
    )
    prof = users.select(F.col("id").alias("_pid"), "userid", "country")
    joined = req.join(prof, req._id == prof._pid, "left")
    status = (
        F.when(F.col("_blank").isNotNull(), F.lit("blank"))
        .when(F.col("_id").isNull(), F.lit("invalid"))
        .when(F.col("_pid").isNotNull(), F.lit("found"))
        .otherwise(F.lit("unknown"))
    )
    return joined.select(
        "query_id", status.alias("status"), F.col("_pid").alias("user_id"), "userid", "country"
    )


def search_users(searches: DataFrame, users: DataFrame, part_bytes: int = SEARCH_BYTES) -> DataFrame:
    """(query_id, id, userid) for every profile whose tag contains the search text.

    Case is ignored, blanks are not trimmed, a null text matches nothing and
    an empty text matches everything. All different texts become one automaton
    that finds every one of them in a tag in a single pass, so profiles are
    scanned once and neither they nor their substrings are shuffled. Texts of
    more than ``part_bytes`` are worked off in parts of about that size, each
    with an automaton and a scan of its own.
    """
    spark = searches.sparkSession
    needles = stored(searches.where(F.col("text").isNotNull()).select("query_id", F.lower("text").alias("needle")), "searches")
    texts = needles.select("needle").distinct()
    size = texts.agg(F.sum(F.octet_length("needle") + 1)).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    tags = users.select("id", "userid", F.lower("userid").alias("tag"))
    schema = T.StructType([*tags.schema.fields[:2], T.StructField("needle", T.StringType())])
    found = []
    for part in range(parts):
        own = texts.where(F.pmod(F.xxhash64("needle"), F.lit(parts)) == part).toArrow()["needle"].to_pylist()
        found.append(tags.mapInArrow(_finder(spark.sparkContext.broadcast(own)), schema))
    return reduce(DataFrame.unionByName, found).join(needles, "needle").select("query_id", "id", "userid")


def _finder(needles):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for text in needles.value:
            if text:
                automaton.add_word(text, text)
        automaton.make_automaton()
        everywhere = {""} & set(needles.value)
        for batch in batches:
            at, texts = [], []
            for i, tag in enumerate(batch.column(2).to_pylist()):
                if tag is not None:
                    hits = everywhere | ({text for _, text in automaton.iter(tag)} if len(automaton) else set())
                    at += [i] * len(hits)
                    texts += hits
            rows = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(texts, pa.string())], ["id", "userid", "needle"])

    return run


def users_without_plays(users: DataFrame, kept: DataFrame) -> DataFrame:
    """Profiles whose id has no kept play."""
    # distinct first: an anti join cannot split a listener who makes a large part of the plays
    active = kept.select(F.col("user_id").alias("id")).distinct()
    return users.join(active, "id", "left_anti").select("id", "userid")


def plays_without_profile(kept: DataFrame, users: DataFrame) -> DataFrame:
    """Listeners with kept plays but no profile: plays and distinct tracks.

    Counting distinct tracks goes through (listener, track) pairs first, so
    both aggregation levels combine partially and a hot listener is cheap.
    """
    pairs = kept.groupBy("user_id", "traid").agg(F.count(F.lit(1)).alias("_n"))
    per_user = pairs.groupBy("user_id").agg(
        F.sum("_n").alias("n_plays"), F.count(F.lit(1)).alias("n_tracks")
    )
    ids = users.select(F.col("id").alias("user_id"))
    return per_user.join(ids, "user_id", "left_anti")
