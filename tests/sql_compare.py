"""Helpers to compare a Spark result with result SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

from wxfact.sources.landing import TABLES, table_path


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _cell(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x, places) for x in v)
    if hasattr(v, "item"):
        return _cell(v.item(), places)
    return v


def rows_of(df: pd.DataFrame, places: int = 6) -> Counter:
    df = df.astype(object)
    df = df.where(df.map(lambda v: isinstance(v, (list, tuple, np.ndarray)) or pd.notna(v)), None)
    return Counter(tuple(_cell(v, places) for v in row) for row in df.itertuples(index=False, name=None))


def spark_rows(sdf, places: int = 6) -> Counter:
    out = Counter()
    for r in sdf.collect():
        out[tuple(_cell(v, places) for v in r)] += 1
    return out


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def unmatched(expected: Counter, got: Counter, tol: float = 2e-6) -> tuple[list, list]:
    """Rows left over on each side after pairing rows whose numbers agree within ``tol``.

    Rows equal after rounding pair first; the rest pair when every field is
    equal or, for numbers, within the tolerance (rounding can split two values
    that differ only in their last bits).
    """
    missing = list((expected - got).elements())
    extra = list((got - expected).elements())
    left = []
    for row in missing:
        for i, other in enumerate(extra):
            if _close(row, other, tol):
                extra.pop(i)
                break
        else:
            left.append(row)
    return left, extra
