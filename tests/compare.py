"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["observations", "feed_messages", "stream_catalog", "drift_truth", "uploaded_files"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except Exception:
            return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else str(v)) for v in row)


def assert_same(spark_df, duck_pdf: pd.DataFrame, tol: float = 1e-6) -> None:
    columns = spark_df.columns
    got = sorted(rows_of(spark_df.toPandas(), columns), key=_key)
    want = sorted(rows_of(duck_pdf, columns), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), f"{c}: {a} != {b} in {g} vs {w}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g} vs {w}"
