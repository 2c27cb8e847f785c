"""Size-checked broadcast for dimension tables joined to the play log.

Re-keying plays joins the largest table with a table of tracks. When the
track side is small enough to ship to every executor, broadcasting it spares
the shuffle of the whole play log and makes a hot track harmless. Whether it
is small is checked by its rows and bytes (cheap: such tables are checkpointed
or aggregated); above either limit the plain join is kept, and AQE plans it as
a sort-merge join with skewed partitions split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_ROWS = 2_000_000
DEFAULT_MAX_BYTES = 200_000_000


def _bytes(column: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes in a broadcast table."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 16
    if isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.NumericType, T.BooleanType)):
            return F.greatest(F.size(column), F.lit(0)) * 8 + 16
        each = F.transform(column, lambda x: _bytes(x, kind.elementType).cast("long"))
        return F.coalesce(F.aggregate(each, F.lit(0).cast("long"), lambda s, x: s + x), F.lit(0)) + 16
    if isinstance(kind, T.StructType):
        return sum((_bytes(column[f.name], f.dataType) for f in kind), F.lit(8))
    return F.lit(8)


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, max_bytes: int = DEFAULT_MAX_BYTES) -> bool:
    """Whether ``df`` has at most so many rows, and about so many bytes."""
    size = sum((_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema), F.lit(8))
    rows, held = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (held or 0) <= max_bytes


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it is small, else unchanged."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df
