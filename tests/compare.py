"""Comparison of a Spark result with a DuckDB result, as unordered bags of rows."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["holter_devices", "ecg_files", "ecg_samples", "annotation_lines", "beat_sheet"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return round(v, digits) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return ts.isoformat()
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts
        return ts.isoformat()
    return v


def normalise(pdf: pd.DataFrame, columns: list[str], digits: int = 8) -> list[tuple]:
    rows = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v if not (isinstance(v, float) and math.isnan(v)) else None, digits)
                          for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, digits: int = 8) -> None:
    columns = list(got.columns)
    assert columns == list(expected.columns), (columns, list(expected.columns))
    a, b = normalise(got, columns, digits), normalise(expected, columns, digits)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"


def spark_rows(df) -> pd.DataFrame:
    """Collect a Spark result with Python objects only (no Arrow type coercion)."""
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=False) for r in rows], columns=df.columns)
