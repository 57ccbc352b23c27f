"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import pandas as pd

TABLES = (
    "card_taps", "card_week", "segment_centres", "crime_areas", "crime_lines", "feature_rows", "roster_lines",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, datetime)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else ((1, round(v, 6)) if isinstance(v, float) else (1, str(v))) for v in row)


def rows_equal(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> tuple[bool, str]:
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_):
                    return False, f"value differs: {x} vs {y}"
            elif u != v:
                return False, f"value differs: {x} vs {y}"
    return True, ""


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    if list(spark_df.columns) != cols:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    return rows_equal(got, expected)
