"""Row-set comparison between a Spark result and DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("businesses", "reviews", "users", "checkins", "feed_lines")


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "items"):
        return _norm(dict(v.items()), digits)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, dict):
                v = dict(v)
            vals.append(v)
        out.append(tuple(vals))
    return df.columns, out


def assert_same(df, sql: str, base_dir: str, digits: int = 9) -> int:
    """Assert equal column names and equal multisets of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, base_dir)
    assert s_cols == d_cols, f"columns differ: spark {s_cols} vs sql {d_cols}"
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:5]
        only_d = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs sql {len(b)}; only in spark {only_s}; only in sql {only_d}"
        )
    return len(a)
