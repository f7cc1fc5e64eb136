"""Compare a Spark result with plain SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(spark_rows, duck_rows, places: int = 6, ordered: bool = False) -> bool:
    a = [tuple(_norm(v, places) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, places) for v in r) for r in duck_rows]
    if ordered:
        return a == b
    return Counter(a) == Counter(b)


def assert_matches_sql(df, folder: str, sql: str, places: int = 6, ordered: bool = False):
    cols, expected = duck(folder, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_of(df)
    if not same_rows(got, expected, places, ordered):
        a = Counter(tuple(_norm(v, places) for v in r) for r in got)
        b = Counter(tuple(_norm(v, places) for v in r) for r in expected)
        only_spark = list((a - b).items())[:5]
        only_sql = list((b - a).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in Spark: "
                             f"{only_spark}; only in SQL: {only_sql}")
