"""Helpers that compare a Spark result with an expected table, ignoring row order."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

from barledger.sources.tables import SCHEMAS


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def normalized_rows(df: pd.DataFrame, columns) -> list:
    rows = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, rel=1e-9):
    columns = list(columns or expected.columns)
    assert set(columns) <= set(actual.columns), f"missing columns {set(columns) - set(actual.columns)}"
    a, e = normalized_rows(actual, columns), normalized_rows(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for col, x, y in zip(columns, ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), f"{col}: {x} != {y} in {ra} vs {re_}"
            else:
                assert x == y, f"{col}: {x!r} != {y!r} in\n{ra}\nvs\n{re_}"
