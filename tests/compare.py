"""Comparison of a Spark result with a DuckDB result of the same reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["systems", "trip_files", "trip_records", "weather_reports", "events"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def _close(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel) for k in a)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def struct_to_dict(v):
    if hasattr(v, "asDict"):
        return {k: struct_to_dict(x) for k, x in v.asDict().items()}
    return v


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9) -> None:
    """Same columns, same keys, and values equal within ``rel`` (NaN and null alike)."""
    got = pd.DataFrame([{k: struct_to_dict(v) for k, v in r.asDict().items()} for r in spark_df.collect()],
                       columns=spark_df.columns)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)} expected"
    for k in keys:
        if any(pd.api.types.is_datetime64_any_dtype(frame[k]) for frame in (got, expected)):  # Spark's dates arrive as objects
            for frame in (got, expected):
                frame[k] = frame[k].astype("datetime64[us]")
    g = got.set_index(keys).sort_index()
    e = expected.set_index(keys).sort_index()
    assert not g.index.duplicated().any(), "duplicate keys in result"
    assert list(g.index) == list(e.index), "key sets differ"
    bad = []
    for c in g.columns:
        for idx, a, b in zip(g.index, g[c].tolist(), e[c].tolist()):
            if not _close(a, b, rel):
                bad.append((c, idx, a, b))
    assert not bad, f"{len(bad)} differing values, first: {bad[:5]}"
