"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        from datetime import timezone

        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, str):
        return v.item()
    return v


def rows_of(records, columns):
    return [tuple(_norm_value(r[c]) for c in columns) for r in records]


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, con, sql: str, tol: float = 1e-6, key=None):
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == columns, f"columns differ: {names} vs {columns}"
    want = rows_of([dict(zip(names, r)) for r in res.fetchall()], columns)
    if key:
        idx = [columns.index(k) for k in key]
        sort = lambda r: _sort_key(tuple(r[i] for i in idx))
    else:
        sort = _sort_key
    got.sort(key=sort)
    want.sort(key=sort)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"row differs:\n spark {g}\n sql   {w}"
