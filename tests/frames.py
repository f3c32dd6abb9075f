"""Comparison of Spark results with DuckDB results or with hand-built rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
    return v


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(pd.Timestamp(v) if hasattr(v, "year") and hasattr(v, "hour") else v) for v in r))
    return out


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row, idx):
    return tuple((0, "") if row[i] is None else (1, str(row[i])) for i in idx)


def assert_same_rows(actual: list[tuple], expected: list[tuple], key_idx=None, rel=1e-9, abs_=1e-9, columns=None):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if key_idx is None:
        key_idx = list(range(len(actual[0]))) if actual else []
    a = sorted(actual, key=lambda r: _key(r, key_idx))
    e = sorted(expected, key=lambda r: _key(r, key_idx))
    bad = 0
    first = None
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, re_)):
            bad += 1
            if first is None:
                first = (ra, re_)
    assert bad == 0, f"{bad} rows differ; first: spark={first[0]} expected={first[1]} columns={columns}"


def assert_matches_sql(df, data_dir: str, sql: str, key: list[str], rel=1e-9, abs_=1e-9):
    con = duck(data_dir)
    expected_pdf = con.execute(sql).fetchdf()
    assert list(expected_pdf.columns) == df.columns, f"{list(expected_pdf.columns)} != {df.columns}"
    key_idx = [df.columns.index(k) for k in key] if key else None
    assert_same_rows(spark_rows(df), rows_of_pandas(expected_pdf), key_idx, rel, abs_, df.columns)
