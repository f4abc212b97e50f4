"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, dict)):
        return tuple(_norm(x) for x in (v.values() if isinstance(v, dict) else v))
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6) if abs(float(v)) < 1e9 else float(f"{float(v):.12g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], columns: list[str], limit: int = 8) -> None:
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    if a == b:
        return
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:limit]
    only_duck = [r for r in b if r not in sa][:limit]
    raise AssertionError(
        f"rows differ: spark={len(a)} duck={len(b)} columns={columns}\n"
        f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
    )
