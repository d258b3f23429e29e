"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_connect(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def normalized_rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def duck_rows(source_dir: str, sql: str):
    con = duck_connect(source_dir)
    try:
        res = con.execute(sql)
        cols = [d[0] for d in res.description]
        return cols, res.fetchall()
    finally:
        con.close()


def assert_matches_sql(df, source_dir: str, sql: str):
    cols, expected = duck_rows(source_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalized_rows([tuple(r) for r in df.collect()])
    exp = normalized_rows(expected)
    assert len(got) == len(exp), f"row count {len(got)} vs {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"row differs:\n spark {g}\n duck  {e}"
