"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import decimal
import math

import pandas as pd


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, places: int = 6, columns=None):
    """Multisets of rows must match, doubles rounded to ``places``."""
    a = sorted((tuple(_norm(v, places) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v, places) for v in r) for r in duck_rows), key=repr)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"first difference at sorted row {i} ({columns}):\n spark  {x}\n duckdb {y}"
