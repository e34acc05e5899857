"""Flight reports against DuckDB SQL, brute-force checks and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import flights as fl
from tests.helpers import assert_matches_sql, duck_rows


@pytest.mark.parametrize(
    "job, sql, ordered",
    [
        (fl.top_aircraft_job, fl.TOP_AIRCRAFT_SQL, True),
        (fl.top_routes_job, fl.TOP_ROUTES_SQL, True),
        (fl.route_stats_job, fl.ROUTE_STATS_SQL, True),
        (fl.airport_delays_job, fl.AIRPORT_DELAYS_SQL, True),
        (fl.airport_delays_inclusive_job, fl.AIRPORT_DELAYS_INCLUSIVE_SQL, True),
        (fl.flight_dashboard_job, fl.FLIGHT_DASHBOARD_SQL, False),
        (fl.airline_reliability_job, fl.AIRLINE_RELIABILITY_SQL, True),
        (fl.airline_monthly_reliability_job, fl.AIRLINE_MONTHLY_RELIABILITY_SQL, True),
        (fl.airport_cancellation_causes_job, fl.AIRPORT_CANCELLATION_CAUSES_SQL, True),
        (fl.airport_traffic_job, fl.AIRPORT_TRAFFIC_SQL, True),
        (fl.delay_cause_minutes_job, fl.DELAY_CAUSE_MINUTES_SQL, True),
        (fl.flight_reports_export_job, fl.FLIGHT_REPORTS_EXPORT_SQL, False),
    ],
)
def test_report_matches_duckdb_sql(spark, sf001, job, sql, ordered):
    assert_matches_sql(job(spark, sf001), sf001, sql, ordered=ordered)


def test_exactly_1000_separates_strict_and_inclusive(spark, sf001):
    strict = {r.ORIGIN_AIRPORT for r in fl.airport_delays_job(spark, sf001).collect()}
    incl = {r.ORIGIN_AIRPORT: r.max_delay for r in fl.airport_delays_inclusive_job(spark, sf001).collect()}
    assert strict < set(incl)
    assert all(incl[a] == 1000 for a in set(incl) - strict)


def test_top_k_ties_break_by_key(spark):
    rows = [(f"N{i:02d}", "1") for i in range(12)]
    df = spark.createDataFrame(rows, "tail_number string, flight_number string")
    out = [r.TAIL_NUMBER for r in fl.top_aircraft(df).collect()]
    assert out == [f"N{i:02d}" for i in range(10)]


def test_top_aircraft_counts_flight_numbers_not_rows(spark):
    df = spark.createDataFrame(
        [("N1", None), ("N1", None), ("N2", "7"), (None, "8")],
        "tail_number string, flight_number string",
    )
    out = {r.TAIL_NUMBER: r["count"] for r in fl.top_aircraft(df).collect()}
    assert out == {"N2": 1, "N1": 0}


def test_correlation_is_null_not_error(spark):
    # Made-up delays for the test.
    df = spark.createDataFrame(
        [("A", 1500, 1), ("A", 1200, 1), ("B", 2000, 3), ("C", 1100, 2), ("C", 1300, 5)],
        "origin_airport string, departure_delay int, day_of_week int",
    )
    out = {r.ORIGIN_AIRPORT: r.corr_delay2day_of_week for r in fl.airport_delays(df).collect()}
    assert out["A"] is None and out["B"] is None
    assert out["C"] == pytest.approx(1.0)


def test_reliability_flags(spark):
    # Made-up flights and airlines for the test, with NULL flags.
    flights = spark.createDataFrame(
        [("AA", 1, 1, "A"), ("AA", None, None, None), ("AA", 0, 0, "B"), ("ZZ", 0, 1, None)],
        "airline string, cancelled int, diverted int, cancellation_reason string",
    ).withColumn("distance", F.lit(100)).withColumn("air_time", F.lit(None).cast("int"))
    airlines = spark.createDataFrame([("AA", " Air A "), ("BB", "Air B")], "iata_code string, airline string")
    out = {r.AIRLINE_NAME: r for r in fl.airline_reliability(flights, airlines).collect()}
    assert set(out) == {" Air A ", None}
    a = out[" Air A "]
    assert (a.correct_count, a.cancelled_count, a.diverted_count) == (2, 1, 1)
    assert (a.airline_issue_count, a.weather_issue_count) == (1, 1)
    assert a.avg_air_time is None
    assert out[None].correct_count == 0


def test_dashboard_drops_unknown_airports_keeps_unknown_airlines(spark):
    # Made-up flights, airlines and airports for the test.
    flights = spark.createDataFrame(
        [("AA", "N1", "X", "Y"), ("XQ9", "N2", "X", "X"), ("AA", "N3", "X", "12345")],
        "airline string, tail_number string, origin_airport string, destination_airport string",
    )
    airlines = spark.createDataFrame([("AA", "Air A")], "iata_code string, airline string")
    airports = spark.createDataFrame(
        [("X", "Xport", "C", "S", "US", 1.0, None), ("Y", "Yport", "C", "S", "FR", 2.0, 3.0)],
        "iata_code string, airport string, city string, state string, country string, "
        "latitude float, longitude float",
    )
    out = {r.TAIL_NUMBER: r for r in fl.flight_dashboard(flights, airlines, airports).collect()}
    assert set(out) == {"N1", "N2"}
    assert out["N2"].AIRLINE_NAME is None and out["N1"].DESTINATION_COUNTRY == "FR"
    assert out["N1"].ORIGIN_LONGITUDE is None


def test_delay_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.origin_airport: r for r in fl.departure_delay_quantiles_job(spark, sf001).collect()}
    _, rows = duck_rows(
        sf001,
        "SELECT origin_airport, list(departure_delay ORDER BY departure_delay) FROM flights "
        "WHERE departure_delay IS NOT NULL GROUP BY 1",
    )
    assert len(rows) == len(got)
    for code, delays in rows:
        r = got[code]
        n = len(delays)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, d in enumerate(delays) if d == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_distinct_aircraft_close_to_exact(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = {r.airline: r for r in fl.distinct_aircraft_approx_job(spark, root).collect()}
    _, rows = duck_rows(
        root, "SELECT airline, count(*), count(DISTINCT tail_number) FROM flights GROUP BY 1"
    )
    assert len(rows) == len(got)
    for airline, n, exact in rows:
        assert got[airline].exact_flights == n
        assert abs(got[airline].aircraft - exact) <= (0.05 * exact if exact >= 100 else 0)


def test_export_writes_one_folder_per_report(spark, sf001, scratch):
    from quarry.sources import table_path

    args = [table_path(sf001, t) for t in ("flights", "airlines", "airports")]
    first = {r.report: r for r in fl.export_flight_reports(spark, *args, scratch, [1, 3, 5]).collect()}
    again = {r.report: r for r in fl.export_flight_reports(spark, *args, scratch, [1, 3, 5]).collect()}
    assert first == again
    assert first[1].row_count == 10 and first[1].column_count == 2
    assert first[5].column_count == 10
    assert spark.read.parquet(f"{scratch}/top_aircraft").count() == 10


def test_plans_have_no_python_udf_or_cartesian(spark, sf001):
    for job in (fl.flight_dashboard_job, fl.airport_traffic_job, fl.top_routes_job):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    top = fl.top_routes_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top
