"""Comparing Spark results with SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import re

import duckdb


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with every table under ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = set(re.findall(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b", sql, flags=re.IGNORECASE))
    for name in names:
        path = f"{root}/{name}.parquet"
        try:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        except duckdb.Error:
            pass
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, str(v)) if not isinstance(v, (int, bool)) else (1, v))
    return [(a, str(b)) if not isinstance(b, (int, float)) else (a, b) for a, b in out]


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected_cols, expected_rows, ordered=False, rel=1e-9):
    """Spark rows equal the expected rows (as a multiset unless ``ordered``)."""
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in expected_cols]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got = sorted(got, key=_sort_key)
        exp = sorted(exp, key=_sort_key)
    for g, e in zip(got, exp):
        assert all(same_value(a, b, rel) for a, b in zip(g, e)), (g, e)


def assert_matches_sql(spark_df, root: str, sql: str, ordered=False, rel=1e-9):
    cols, rows = duck_rows(root, sql)
    assert_same_rows(spark_df, cols, rows, ordered=ordered, rel=rel)
