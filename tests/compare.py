"""Helpers to compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["cities", "payloads", "air_readings", "weather_readings", "aqi_features", "model_registry"]


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _plain(value):
    """Structs as dicts and arrays as lists, at any depth."""
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, (list, np.ndarray)):
        return [_plain(v) for v in value]
    value = value.item() if hasattr(value, "item") else value
    return None if isinstance(value, float) and math.isnan(value) else value


def _canon(value, digits: int):
    if isinstance(value, (dict, list, tuple, np.ndarray)):
        return (2, str(_plain(value)))
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (0, "")
        return (1, value + 0.0)
    if isinstance(value, bool):
        return (1, float(value))
    if isinstance(value, int):
        return (1, float(value))
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        return (3, pd.Timestamp(value).isoformat())
    if isinstance(value, dt.date):
        return (3, pd.Timestamp(value).isoformat())
    if value is pd.NaT:
        return (0, "")
    try:
        if pd.isna(value):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _canon(value.item(), digits)
    return (2, str(value))


def canonical_rows(pdf: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    rows = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        rows.append(tuple(_canon(v, digits) for v in rec))
    return sorted(rows)


def same_rows(got: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> bool:
    """Multiset equality of two pandas frames with the same columns (floats within tolerance)."""
    columns = list(got.columns)
    if list(expected.columns) != columns:
        return False
    a = canonical_rows(got, columns, digits)
    b = canonical_rows(expected, columns, digits)
    return len(a) == len(b) and all(_close(x, y, 10.0 ** -digits) for x, y in zip(a, b))


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    a = canonical_rows(got, columns, digits)
    b = canonical_rows(expected, columns, digits)
    assert len(a) == len(b), (len(a), len(b))
    tol = 10.0 ** -digits
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    assert not mismatches, mismatches[:5]


def _close(x: tuple, y: tuple, tol: float) -> bool:
    for (kx, vx), (ky, vy) in zip(x, y):
        if kx != ky:
            return False
        if kx == 1:
            if not math.isclose(vx, vy, rel_tol=tol, abs_tol=tol):
                return False
        elif vx != vy:
            return False
    return True
