"""Run a reference DuckDB query over a folder of input tables and compare it with a job."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def normalize(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(normalize(x) for x in r) for r in rows)


def compare(spark_df, root: str, sql: str) -> str | None:
    """None when the job's rows equal the reference rows as a multiset, else a description."""
    cols, ref = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: job {got_cols} vs reference {cols}"
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(ref)
    if got == want:
        return None
    extra = list((got - want).elements())[:5]
    missing = list((want - got).elements())[:5]
    return f"{sum(got.values())} rows vs {sum(want.values())}; only in job: {extra}; only in reference: {missing}"
