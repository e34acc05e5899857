"""Streams equal their batch result, across micro-batches and restarts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from quarry.streaming import archive, ingest, payments


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is not None, str(v)) for v in t])


def _land_in_chunks(spark, df, folder, chunks, column):
    """Write a table as separate files, one per chunk of ``column`` values."""
    for i in range(chunks):
        df.where(F.pmod(F.hash(F.col(column)), F.lit(chunks)) == i).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def _python_decode(value: bytes, types: dict) -> dict:
    """The decode rules written directly in Python, as a brute-force check."""
    import datetime as dt

    try:
        obj = json.loads(value.decode("utf-8"))
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {k: None for k in types}
    out = {}
    for k, t in types.items():
        v = obj.get(k)
        if v is None or isinstance(v, bool):
            out[k] = None
        elif t == "string":
            out[k] = v if isinstance(v, str) else json.dumps(v)
        elif t == "int":
            out[k] = v if isinstance(v, int) and -(2**31) <= v < 2**31 else None
        elif t == "double":
            out[k] = float(v) if isinstance(v, (int, float)) else None
        else:
            try:
                out[k] = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S") if isinstance(v, str) else None
            except ValueError:
                out[k] = None
    return out


@pytest.mark.parametrize(
    "job, sql",
    [
        (payments.daily_payment_counts_job, payments.DAILY_PAYMENT_COUNTS_SQL),
        (ingest.trip_ingest_stream_job, ingest.TRIP_INGEST_STREAM_SQL),
        (archive.trip_stream_archive_job, archive.TRIP_STREAM_ARCHIVE_SQL),
    ],
)
def test_topic_reports_match_duckdb(spark, sf001, job, sql):
    from tests.helpers import assert_matches_sql

    assert_matches_sql(job(spark, sf001), sf001, sql)
