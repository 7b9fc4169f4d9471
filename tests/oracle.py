"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]")
    if type(v).__name__ == "date":
        return np.datetime64(v, "us")
    if hasattr(v, "tzinfo") and hasattr(v, "year") and hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64().astype("datetime64[us]")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def _close(a, b, rtol: float, atol: float) -> bool:
    if a is None or b is None:
        # toPandas turns a null in a numeric column into NaN, so the two are not told apart.
        return (a is None or a == "NaN") and (b is None or b == "NaN")
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (int, bool, np.bool_)) and isinstance(b, (int, bool, np.bool_)):
        return int(a) == int(b)
    return a == b


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in df[cols].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def compare(spark_df, sql: str, folder: str, keys: list[str], rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Assert the Spark result equals the reference query's rows (matched on ``keys``)."""
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != reference {len(want)}"
    order = keys + [c for c in cols if c not in keys]
    g = sorted(_rows(got, order), key=lambda r: _sort_key(r[: len(keys)]))
    w = sorted(_rows(want, order), key=lambda r: _sort_key(r[: len(keys)]))
    bad = []
    for a, b in zip(g, w):
        if not _close(a, b, rtol, atol):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]} columns {order}"
