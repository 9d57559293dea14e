"""Compare a Spark job with its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for entry in os.scandir(tables_dir):
        table, suffix = os.path.splitext(entry.name)
        if suffix == ".parquet":
            files = f"{entry.path}/*.parquet" if entry.is_dir() else entry.path
            con.execute(f'CREATE VIEW "{table}" AS SELECT * FROM read_parquet(\'{files}\')')
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a, b = normalized(s_rows), normalized(d_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_duck = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} Spark rows vs {len(b)} DuckDB rows; only in Spark: {only_spark}; "
            f"only in DuckDB: {only_duck}")
