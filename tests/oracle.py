"""Compare a Spark result with the same table computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["load_series", "forecasts", "refresh_forecasts", "load_blocks", "series_catalog", "zones"]


def duck_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or v is np.ma.masked:
        return None
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row, float_cols):
    key = []
    for i, v in enumerate(row):
        if i in float_cols:
            continue
        key.append((v is None, str(v)))
    return key


def assert_same(spark_df, sql: str, data_dir: str, keys: list[str], rel: float = 1e-9, abs_: float = 1e-6) -> int:
    """Rows must match one to one on ``keys``; floats within tolerance."""
    got = spark_df.toPandas()
    want = duck_frame(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g = {tuple(r[cols.index(k)] for k in keys): r for r in _rows(got, cols)}
    w = {tuple(r[cols.index(k)] for k in keys): r for r in _rows(want, cols)}
    assert len(g) == len(got), "duplicate keys in the Spark result"
    assert len(w) == len(want), "duplicate keys in the reference result"
    missing = set(w) - set(g)
    extra = set(g) - set(w)
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]} ({len(missing)}/{len(extra)})"
    bad = []
    for k, wr in w.items():
        gr = g[k]
        for c, a, b in zip(cols, gr, wr):
            if not _close(a, b, rel, abs_):
                bad.append((k, c, a, b))
                break
        if len(bad) > 5:
            break
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
    return len(g)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b
