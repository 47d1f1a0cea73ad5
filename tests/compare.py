"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["movie_ratings", "movie_catalog", "catalog_lines", "rating_lines", "score_requests"]


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)) and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, tuple):
            out.append((2, str(v)))
        else:
            out.append((3, str(v)))
    return out


def assert_same_rows(spark_rows, spark_cols, sql_cols, sql_rows, rel=1e-7, abs_=1e-7):
    assert [c.lower() for c in spark_cols] == [c.lower() for c in sql_cols], (spark_cols, sql_cols)
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in sql_rows], key=_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                assert va is not None and vb is not None, (ra, rb)
                assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_), (ra, rb)
            else:
                assert va == vb, (ra, rb)
