"""Compare a Spark result with reference SQL run in DuckDB over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5):
    """Return (ok, message) comparing the Spark result with the SQL result as multisets."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = spark_rows(spark_df)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    a, b = as_multiset(got), as_multiset(expected)
    if a == b:
        return True, f"{len(got)} rows equal"
    only_spark = list((a - b).items())[:limit]
    only_sql = list((b - a).items())[:limit]
    return False, f"{len(got)} vs {len(expected)} rows; only spark {only_spark}; only sql {only_sql}"
