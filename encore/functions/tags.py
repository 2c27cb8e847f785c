"""Listener tags: ``user_000758`` -> 758.

A tag's number is the text after its first five characters. Those five are not
checked, so ``USER_000123`` is listener 123. The rest must be a plain decimal
integer (optional sign, ASCII digits, no blanks) that fits in 32 bits;
anything else yields null. A bare cast would be too lenient: Spark trims
blanks before casting, so ``user_000123 `` would pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end of the text: "$" would also match before a trailing line break
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_number(tag: Column | str) -> Column:
    """The integer id carried by a tag, or null when the tag is not valid."""
    rest = F.substr(_col(tag), F.lit(6))
    return F.when(rest.rlike(DECIMAL_INTEGER), rest.try_cast("int"))


def is_valid_tag(tag: Column | str) -> Column:
    """True when ``tag_number`` gives an id; never null (for flag columns)."""
    return F.coalesce(tag_number(tag).isNotNull(), F.lit(False))


def valid_tag_filter(tag: Column | str) -> Column:
    """Row filter keeping valid tags (null counts as invalid).

    Written as plain predicates rather than ``is_valid_tag``'s null-safe
    form, so that the optimizer sees a selective filter (for dynamic
    partition pruning) and Parquet sees what it can push down.
    """
    rest = F.substr(_col(tag), F.lit(6))
    return rest.rlike(DECIMAL_INTEGER) & rest.try_cast("int").isNotNull()


def text_filter(c: Column | str) -> Column:
    """Row filter keeping non-empty text (null counts as empty); pushes down to Parquet."""
    return _col(c) != F.lit("")


def has_text(c: Column | str) -> Column:
    """Neither null nor the empty string (blanks count as text)."""
    c = _col(c)
    return F.coalesce(c != F.lit(""), F.lit(False))


def with_user_id(df, tag_col: str = "userid", out_col: str = "user_id"):
    """``df`` with the tag's integer id added (null where the tag is not valid)."""
    return df.withColumn(out_col, tag_number(tag_col))
