"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("trade_events", "bus_messages", "known_keys", "unresolved", "processes",
          "process_nodes")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", int(ts.value // 1000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, np.datetime64):
        return _canon(pd.Timestamp(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, float, decimal.Decimal)):
        f = float(v)
        if f == int(f) and abs(f) < 2**53:
            return ("num", int(f))
        return ("num", round(f, 6))
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("num", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, dict):
        return tuple((k, _canon(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _canon(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return ("list", tuple(_canon(x) for x in v))
    return v


def canonical_rows(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_canon(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(df, con, sql: str) -> str | None:
    """None when equal, else a short description of the first difference."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    if list(scols) != list(dcols):
        return f"columns differ: {scols} vs {dcols}"
    a, b = canonical_rows(srows), canonical_rows(drows)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"first differing row:\n spark {x}\n sql   {y}"
    return None
