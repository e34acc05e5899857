"""Deliveries into a history table, and joins with keys that many rows share."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import attach_by_key
from quarry.plans.history import FLIGHT_HISTORY_SQL, load_flight_history
from quarry.sources import read_table
from tests.helpers import assert_matches_sql, assert_same_rows

COLUMNS = "year int, month int, tail string, note string"


def files_under(folder: str) -> dict[str, float]:
    return {
        os.path.join(at, name): os.path.getmtime(os.path.join(at, name))
        for at, _, names in os.walk(folder)
        for name in names
        if name.endswith(".parquet")
    }


def test_overlapping_deliveries_keep_each_row_once(spark, scratch):
    name, location = "history_of_rows", f"{scratch}/history"
    first = [(2023, 1, "N1", None), (2023, 1, None, "N1"), (2023, 1, "n1", None), (2023, 2, "N1", ""), (None, None, "N1", "")]
    history = load_flight_history(spark.createDataFrame(first + first, COLUMNS), name, location)
    assert_same_rows(history, history.columns, first)
    before = files_under(location)
    assert load_flight_history(spark.createDataFrame(first[:3], COLUMNS), name, location).count() == 5
    assert files_under(location) == before

    # Columns come in any order; only the month with a new row gets a file.
    later = spark.createDataFrame([(2023, 2, "N1", None), (2023, 2, "N1", "")], COLUMNS)
    found = load_flight_history(later.select("tail", "month", "note", "year"), name, location)
    assert found.count() == 6 and found.columns == ["tail", "month", "note", "year"]
    added = set(files_under(location)) - set(before)
    assert len(added) == 1 and "month=2" in added.pop()

    # A delivery that fails halfway changes nothing, and the folder outlives its table.
    bad = later.withColumn("note", F.when(F.col("note").isNull(), F.raise_error("cut off")).otherwise("new"))
    with pytest.raises(Exception, match="cut off"):
        load_flight_history(bad, name, location)
    spark.sql(f"DROP TABLE {name}")
    assert load_flight_history(later.limit(0), name, location).count() == 6


def test_flight_history_matches_duckdb_sql(spark, sf0001, scratch):
    flights = read_table(spark, sf0001, "flights")
    load_flight_history(flights.where("day > 10"), "flights_twice", f"{scratch}/flights")
    history = load_flight_history(flights, "flights_twice", f"{scratch}/flights")
    assert_matches_sql(history, sf0001, FLIGHT_HISTORY_SQL)


def test_frequent_and_missing_keys_stay_in_their_tasks(spark):
    rows = spark.range(6000, numPartitions=6).select(
        "id", F.expr("case when id % 3 = 0 then 7 when id % 3 = 1 then null else id end").alias("key")
    )
    names = spark.range(0, 5000).select(F.col("id").alias("key"), F.concat(F.lit("n"), "id").alias("name"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = attach_by_key(rows, names, "key", frequent_keys=5)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("task")).count().collect()]
        assert sum(sizes) == 6000 and max(sizes) < 1000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = [(k, i, f"n{k}" if k is not None and k < 5000 else None) for i in range(6000) for k in [[7, None, i][i % 3]]]
    assert_same_rows(joined, ["key", "id", "name"], want)
