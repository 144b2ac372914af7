"""Order-insensitive comparison of query results, with a tolerance for floating point."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
from collections import Counter

import duckdb
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)


def spark_rows(df, columns=None) -> Counter:
    cols = columns or df.columns
    return rows_of([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def duckdb_rows(sql: str, tables: dict[str, str], columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return rows_of(cur.fetchall())


def raw_tables(root: str) -> dict[str, str]:
    names = ["station_status", "station_lists", "station_information", "weather", "landed_payloads"]
    return {n: f"{root}/{n}.parquet" for n in names}


def formatted_plan(df) -> str:
    """The formatted physical plan of ``df`` as text."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
