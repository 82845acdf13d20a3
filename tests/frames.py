"""Helpers comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["quote_bars", "quote_info", "fetch_requests", "web_pages", "watchlists", "events"]


def duck(landing_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(landing_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    """Order rows by texts and dates first, as numbers may differ in their last digits."""
    numbers = [v for v in row if isinstance(v, (int, float))]
    others = [(v is not None, type(v).__name__, repr(v)) for v in row if not isinstance(v, (int, float))]
    return others, [float(v) if float(v).is_integer() else float(f"{v:.7g}") for v in numbers]


def _close(a, b, rel):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.execute(sql).df()
    return list(pdf.columns), rows_of(pdf)


def assert_same(df, con, sql: str, rel: float = 1e-9, key_cols: int | None = None) -> int:
    """Assert a Spark frame equals a DuckDB statement as a multiset of rows."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: {len(srows)} vs {len(drows)}"
    k = key_cols or len(scols)
    srows.sort(key=lambda r: _key(r[:k]))
    drows.sort(key=lambda r: _key(r[:k]))
    for a, b in zip(srows, drows):
        assert _close(a, b, rel), f"row differs:\n spark {a}\n duck  {b}"
    return len(srows)


def sorted_rows(df) -> list[tuple]:
    """A Spark frame's rows as tuples in a total order (NULLs first)."""
    return sorted((tuple(r) for r in df.collect()), key=_key)


def same_rows(left, right, rel: float = 1e-9) -> bool:
    """Whether two Spark frames hold the same rows, doubles within a tolerance."""
    a, b = sorted_rows(left), sorted_rows(right)
    return len(a) == len(b) and _close(tuple(a), tuple(b), rel)
