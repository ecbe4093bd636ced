"""Compare a Spark result with rows computed another way (DuckDB or pandas)."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("log_lines", "call_records", "view_requests", "call_links")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views, times in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return _norm(pd.Timestamp(value))
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        ts = value.tz_convert("UTC") if value.tzinfo else value.tz_localize("UTC")
        return int(ts.value // 1000)
    if hasattr(value, "isoformat") and not isinstance(value, str):
        v = pd.Timestamp(value)
        return _norm(v) if ":" in value.isoformat() else value.isoformat()
    if value is pd.NaT or (not isinstance(value, (str, bytes, list, dict)) and pd.isna(value)):
        return None
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(round(v, 3)) if isinstance(v, float) else str(v)) for v in row)


def same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when both hold the same multiset of rows (floats within tolerance)."""
    columns = list(want.columns)
    missing = [c for c in columns if c not in got.columns]
    if missing:
        return f"missing columns {missing}"
    a = sorted(rows_of(got, columns), key=_key)
    b = sorted(rows_of(want, columns), key=_key)
    if len(a) != len(b):
        return f"row counts differ: got {len(a)}, want {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{c}: {x!r} != {y!r} in {ra} vs {rb}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return f"{c}: {x!r} != {y!r} in {ra} vs {rb}"
            elif x != y:
                return f"{c}: {x!r} != {y!r} in {ra} vs {rb}"
    return None
