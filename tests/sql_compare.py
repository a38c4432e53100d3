"""Run a reference SQL statement in DuckDB over a table folder and compare it with a Spark result."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def compare(spark_df, folder: str, sql: str):
    """None when equal as multisets (floats within 1e-9), else a short description of the first difference."""
    cols, want = duckdb_rows(folder, sql)
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            return f"first difference: spark {g} vs sql {w}"
    return None
