"""Flight reports over the on-time table and its airline and airport dimensions.

Reports from the airline operations portfolio:

- ``top_aircraft``: the ten tail numbers with the most flights.
- ``top_routes``: the ten busiest directed routes, with mean air time.
- ``airport_delays``: delay profile of airports whose worst delay passes a
  threshold, with the delay's correlation to the weekday.
- ``flight_dashboard``: every flight with airline and both airports attached.
- ``airline_reliability``: completions, diversions, cancellations and causes.

Dashboards added on the same data: ``route_stats``,
``airline_monthly_reliability``, ``airport_cancellation_causes``,
``airport_traffic``, ``departure_delay_quantiles`` and
``distinct_aircraft_approx``.

Plans: airlines and airports are small dimensions, below the size at which
Spark broadcasts a table, so the flight table is not shuffled for a join (and
a hub airport's skew costs nothing there). Reports aggregate before
joining a dimension whenever the grouping allows it, so the join touches one
row per group. Rankings are sort-then-limit, which runs as a per-partition
top-k with no global sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import count_each, count_where, safe_corr
from quarry.operators import (
    filter_present,
    join_dimensions,
    join_two_roles,
    project_rename,
    top_k,
)
from quarry.sources import read_table, write_parquet

CAUSE_CODES = ["A", "B", "C", "D"]
CAUSE_COLUMNS = [
    "airline_issue_count",
    "weather_issue_count",
    "nas_issue_count",
    "security_issue_count",
]


def top_aircraft(flights: DataFrame, k: int = 10) -> DataFrame:
    """Tail numbers with the most flights (count of non-NULL flight numbers)."""
    counts = (
        filter_present(flights, "tail_number")
        .groupBy(F.col("tail_number").alias("TAIL_NUMBER"))
        .agg(F.count("flight_number").alias("count"))
    )
    return top_k(counts, "count", ["TAIL_NUMBER"], k)


def route_stats(flights: DataFrame) -> DataFrame:
    """Statistics for every directed route, busiest (by known tails) first."""
    return (
        flights.groupBy("origin_airport", "destination_airport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count("tail_number").alias("tail_count"),
            F.avg("air_time").alias("avg_air_time"),
            F.avg("distance").alias("avg_distance"),
        )
        .orderBy(F.desc("tail_count"), "origin_airport", "destination_airport")
    )


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The busiest directed routes by flights with a known tail number."""
    routes = flights.groupBy(
        F.col("origin_airport").alias("ORIGIN_AIRPORT"),
        F.col("destination_airport").alias("DESTINATION_AIRPORT"),
    ).agg(
        F.count("tail_number").alias("tail_count"),
        F.avg("air_time").alias("avg_air_time"),
    )
    return top_k(routes, "tail_count", ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"], k)


def airport_delays(
    flights: DataFrame, threshold: int = 1000, inclusive: bool = False
) -> DataFrame:
    """Departure-delay profile of airports whose worst delay passes ``threshold``.

    Strictly greater by default; ``inclusive`` keeps a worst delay equal to it.
    The correlation is NULL, never an error, for fewer than two rows or a
    constant column.
    """
    stats = flights.groupBy(F.col("origin_airport").alias("ORIGIN_AIRPORT")).agg(
        F.avg("departure_delay").alias("avg_delay"),
        F.min("departure_delay").alias("min_delay"),
        F.max("departure_delay").alias("max_delay"),
        safe_corr(F.col("departure_delay"), F.col("day_of_week")).alias("corr_delay2day_of_week"),
    )
    keep = F.col("max_delay") >= threshold if inclusive else F.col("max_delay") > threshold
    return stats.where(keep).orderBy(F.desc("max_delay"), F.asc("ORIGIN_AIRPORT"))


def _airline_names(airlines: DataFrame) -> DataFrame:
    return project_rename(airlines, {"iata_code": "__code", "airline": "AIRLINE_NAME"})


def flight_dashboard(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per flight with airline name and both airports' details.

    Unknown airlines keep a NULL name; flights whose origin or destination is
    not a known airport are dropped (inner joins).
    """
    names = _airline_names(airlines)
    f = flights.select("airline", "tail_number", "origin_airport", "destination_airport")
    with_airline = join_dimensions(f, [(names, f["airline"] == names["__code"])], how="left")
    located = join_two_roles(
        with_airline,
        airports.select("iata_code", "country", "airport", "latitude", "longitude"),
        dim_key="iata_code",
        roles={"ORIGIN_": "origin_airport", "DESTINATION_": "destination_airport"},
        columns={
            "country": "COUNTRY",
            "airport": "AIRPORT_NAME",
            "latitude": "LATITUDE",
            "longitude": "LONGITUDE",
        },
        how="inner",
    )
    return located.select(
        "AIRLINE_NAME",
        F.col("tail_number").alias("TAIL_NUMBER"),
        *[
            f"{role}{col}"
            for role in ("ORIGIN_", "DESTINATION_")
            for col in ("COUNTRY", "AIRPORT_NAME", "LATITUDE", "LONGITUDE")
        ],
    )


def _not_one(column: str):
    """True unless the flag equals 1; a NULL flag is not 1."""
    return ~F.col(column).eqNullSafe(1)


def airline_reliability(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Outcomes and cancellation causes per airline name.

    Unknown codes merge into one NULL-named group. A flight is correct when
    neither flag equals 1 (NULL flags count as correct); causes are counted
    whatever the cancelled flag says.
    """
    names = _airline_names(airlines)
    joined = join_dimensions(flights, [(names, flights["airline"] == names["__code"])], how="left")
    return (
        joined.groupBy("AIRLINE_NAME")
        .agg(
            count_where(_not_one("cancelled") & _not_one("diverted")).alias("correct_count"),
            F.sum("diverted").cast("bigint").alias("diverted_count"),
            F.sum("cancelled").cast("bigint").alias("cancelled_count"),
            F.avg("distance").alias("avg_distance"),
            F.avg("air_time").alias("avg_air_time"),
            *count_each(F.col("cancellation_reason"), CAUSE_CODES, CAUSE_COLUMNS),
        )
        .orderBy(F.asc_nulls_first("AIRLINE_NAME"))
    )


def airline_monthly_reliability(flights: DataFrame) -> DataFrame:
    """Monthly volume, cancellations, diversions and mean delays per airline code."""
    return (
        flights.groupBy("airline", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            count_where(F.col("cancelled") == 1).alias("cancelled_count"),
            count_where(F.col("diverted") == 1).alias("diverted_count"),
            F.avg("departure_delay").alias("avg_departure_delay"),
            F.avg("arrival_delay").alias("avg_arrival_delay"),
        )
        .orderBy("airline", "year", "month")
    )


def airport_cancellation_causes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Cancellations and their causes per origin airport, with its name."""
    per_airport = flights.groupBy("origin_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        count_where(F.col("cancelled") == 1).alias("cancelled_count"),
        *count_each(F.col("cancellation_reason"), CAUSE_CODES, CAUSE_COLUMNS),
    )
    names = airports.select(F.col("iata_code").alias("__code"), F.col("airport").alias("airport_name"))
    return (
        per_airport.join(names, per_airport["origin_airport"] == names["__code"], "left")
        .select(
            "origin_airport",
            "airport_name",
            "flights",
            "cancelled_count",
            *CAUSE_COLUMNS,
        )
        .orderBy(F.desc("cancelled_count"), F.asc("origin_airport"))
    )


def airport_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures, arrivals and distinct serving airlines per airport code.

    Each flight is read once and yields two rows (its origin as a departure,
    its destination as an arrival), so the table is scanned a single time.
    """
    ends = flights.select(
        "airline",
        F.inline(
            F.array(
                F.struct(
                    F.col("origin_airport").alias("iata_code"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("destination_airport").alias("iata_code"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        ),
    )
    per_code = ends.groupBy("iata_code").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"),
        F.count_distinct("airline").alias("airlines"),
    )
    info = airports.select(
        F.col("iata_code").alias("__code"), F.col("airport").alias("airport_name"), "country"
    )
    return (
        per_code.join(info, per_code["iata_code"] == info["__code"], "left")
        .select("iata_code", "airport_name", "country", "departures", "arrivals", "airlines")
        .orderBy(F.desc(F.col("departures") + F.col("arrivals")), F.asc("iata_code"))
    )


def departure_delay_quantiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of departure delay per origin.

    Uses a mergeable quantile sketch: map-side partial sketches are combined
    per airport, so memory per group is bounded by ``accuracy``, not by the
    number of rows, and the rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("departure_delay", [0.5, 0.9, 0.99], accuracy)
    return (
        flights.where(F.col("departure_delay").isNotNull())
        .groupBy("origin_airport")
        .agg(F.count("departure_delay").alias("n"), q.alias("__q"))
        .select(
            "origin_airport",
            "n",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


def distinct_aircraft_approx(flights: DataFrame, log_entries: int = 14) -> DataFrame:
    """Exact flights and estimated distinct tail numbers per airline code.

    A theta sketch keeps at most ``2 ** log_entries`` hashes per airline: it is
    exact for smaller fleets, and memory stays fixed for larger ones, where the
    relative error is about one in the root of that number.
    """
    # Sketches skip empty text, which is a value like any other here.
    known = F.concat(F.lit("N"), "tail_number")
    return flights.groupBy("airline").agg(
        F.count(F.lit(1)).alias("exact_flights"),
        F.theta_sketch_estimate(F.theta_sketch_agg(known, log_entries)).alias("aircraft"),
    )


# Minutes of arrival delay attributed to each cause (recorded only when the
# arrival was at least 15 minutes late).
CAUSE_DELAY_COLUMNS = [
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
]


def delay_cause_minutes(flights: DataFrame) -> DataFrame:
    """Per airline code: flights, flights with any cause recorded, and total
    minutes per delay cause (NULL when the cause was never recorded)."""
    any_cause = None
    for c in CAUSE_DELAY_COLUMNS:
        any_cause = F.col(c).isNotNull() if any_cause is None else any_cause | F.col(c).isNotNull()
    return (
        flights.groupBy("airline")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            count_where(any_cause).alias("delayed_flights"),
            *[F.sum(c).cast("bigint").alias(f"{c}_minutes") for c in CAUSE_DELAY_COLUMNS],
        )
        .orderBy("airline")
    )


# The command-line export: report number -> (folder name, builder).
EXPORT_REPORTS = {
    1: ("top_aircraft", lambda f, al, ap: top_aircraft(f)),
    2: ("top_routes", lambda f, al, ap: top_routes(f)),
    3: ("airport_delays", lambda f, al, ap: airport_delays(f)),
    4: ("flight_dashboard", lambda f, al, ap: flight_dashboard(f, al, ap)),
    5: ("airline_reliability", lambda f, al, ap: airline_reliability(f, al)),
}


def export_flight_reports(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    airports_path: str,
    result_path: str,
    reports: Sequence[int] = (1, 2, 3, 4, 5),
) -> DataFrame:
    """Run the chosen reports and overwrite one Parquet folder per report.

    Inputs are read with their stored schemas. Returns one row per report
    with the rows and columns written.
    """
    flights = spark.read.parquet(flights_path)
    airlines = spark.read.parquet(airlines_path)
    airports = spark.read.parquet(airports_path)
    unknown = [n for n in reports if n not in EXPORT_REPORTS]
    if unknown:
        raise ValueError(f"unknown reports {unknown}; choose from {sorted(EXPORT_REPORTS)}")

    def run(number: int) -> tuple[int, int, int]:
        name, build = EXPORT_REPORTS[number]
        path = f"{result_path.rstrip('/')}/{name}"
        write_parquet(build(flights, airlines, airports), path, mode="overwrite")
        written = spark.read.parquet(path)
        return int(number), written.count(), len(written.columns)

    # Reports are independent jobs; running them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=max(1, len(reports))) as pool:
        rows = list(pool.map(run, reports))
    return spark.createDataFrame(rows, "report int, row_count bigint, column_count int")


# Jobs over a root folder of tables.


def _flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def top_aircraft_job(spark: SparkSession, root: str) -> DataFrame:
    return top_aircraft(_flights(spark, root))


def top_routes_job(spark: SparkSession, root: str) -> DataFrame:
    return top_routes(_flights(spark, root))


def route_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return route_stats(_flights(spark, root))


def airport_delays_job(spark: SparkSession, root: str) -> DataFrame:
    return airport_delays(_flights(spark, root))


def airport_delays_inclusive_job(spark: SparkSession, root: str) -> DataFrame:
    return airport_delays(_flights(spark, root), inclusive=True)


def flight_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    return flight_dashboard(
        _flights(spark, root), read_table(spark, root, "airlines"), read_table(spark, root, "airports")
    )


def airline_reliability_job(spark: SparkSession, root: str) -> DataFrame:
    return airline_reliability(_flights(spark, root), read_table(spark, root, "airlines"))


def airline_monthly_reliability_job(spark: SparkSession, root: str) -> DataFrame:
    return airline_monthly_reliability(_flights(spark, root))


def airport_cancellation_causes_job(spark: SparkSession, root: str) -> DataFrame:
    return airport_cancellation_causes(_flights(spark, root), read_table(spark, root, "airports"))


def airport_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    return airport_traffic(_flights(spark, root), read_table(spark, root, "airports"))


def departure_delay_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return departure_delay_quantiles(_flights(spark, root))


def distinct_aircraft_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_aircraft_approx(_flights(spark, root))


def delay_cause_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    return delay_cause_minutes(_flights(spark, root))


def flight_reports_export_job(spark: SparkSession, root: str) -> DataFrame:
    from quarry.session import work_dir
    from quarry.sources import table_path

    return export_flight_reports(
        spark,
        table_path(root, "flights"),
        table_path(root, "airlines"),
        table_path(root, "airports"),
        work_dir(spark, "flight-reports"),
    )


# DuckDB SQL over the tables as views.

TOP_AIRCRAFT_SQL = """
SELECT tail_number AS TAIL_NUMBER, count(flight_number) AS count
FROM flights WHERE tail_number IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

TOP_ROUTES_SQL = """
SELECT origin_airport AS ORIGIN_AIRPORT, destination_airport AS DESTINATION_AIRPORT,
       count(tail_number) AS tail_count, avg(air_time) AS avg_air_time
FROM flights GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10
"""

ROUTE_STATS_SQL = """
SELECT origin_airport, destination_airport, count(*) AS flights,
       count(tail_number) AS tail_count, avg(air_time) AS avg_air_time,
       avg(distance) AS avg_distance
FROM flights GROUP BY 1, 2 ORDER BY 4 DESC, 1, 2
"""


def _airport_delays_sql(op: str) -> str:
    return f"""
SELECT origin_airport AS ORIGIN_AIRPORT,
       avg(departure_delay) AS avg_delay,
       min(departure_delay) AS min_delay,
       max(departure_delay) AS max_delay,
       CASE WHEN regr_sxx(departure_delay, day_of_week) * regr_syy(departure_delay, day_of_week) > 0
            THEN regr_sxy(departure_delay, day_of_week)
                 / sqrt(regr_sxx(departure_delay, day_of_week) * regr_syy(departure_delay, day_of_week))
       END AS corr_delay2day_of_week
FROM flights GROUP BY 1
HAVING max(departure_delay) {op} 1000
ORDER BY max_delay DESC, 1
"""


AIRPORT_DELAYS_SQL = _airport_delays_sql(">")
AIRPORT_DELAYS_INCLUSIVE_SQL = _airport_delays_sql(">=")

FLIGHT_DASHBOARD_SQL = """
SELECT al.airline AS AIRLINE_NAME, f.tail_number AS TAIL_NUMBER,
       o.country AS ORIGIN_COUNTRY, o.airport AS ORIGIN_AIRPORT_NAME,
       o.latitude AS ORIGIN_LATITUDE, o.longitude AS ORIGIN_LONGITUDE,
       d.country AS DESTINATION_COUNTRY, d.airport AS DESTINATION_AIRPORT_NAME,
       d.latitude AS DESTINATION_LATITUDE, d.longitude AS DESTINATION_LONGITUDE
FROM flights f
LEFT JOIN airlines al ON f.airline = al.iata_code
JOIN airports o ON f.origin_airport = o.iata_code
JOIN airports d ON f.destination_airport = d.iata_code
"""

AIRLINE_RELIABILITY_SQL = """
SELECT al.airline AS AIRLINE_NAME,
       count(*) FILTER (WHERE f.cancelled IS DISTINCT FROM 1 AND f.diverted IS DISTINCT FROM 1) AS correct_count,
       CAST(sum(f.diverted) AS BIGINT) AS diverted_count,
       CAST(sum(f.cancelled) AS BIGINT) AS cancelled_count,
       avg(f.distance) AS avg_distance,
       avg(f.air_time) AS avg_air_time,
       count(*) FILTER (WHERE f.cancellation_reason = 'A') AS airline_issue_count,
       count(*) FILTER (WHERE f.cancellation_reason = 'B') AS weather_issue_count,
       count(*) FILTER (WHERE f.cancellation_reason = 'C') AS nas_issue_count,
       count(*) FILTER (WHERE f.cancellation_reason = 'D') AS security_issue_count
FROM flights f LEFT JOIN airlines al ON f.airline = al.iata_code
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

AIRLINE_MONTHLY_RELIABILITY_SQL = """
SELECT airline, year, month, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_count,
       count(*) FILTER (WHERE diverted = 1) AS diverted_count,
       avg(departure_delay) AS avg_departure_delay,
       avg(arrival_delay) AS avg_arrival_delay
FROM flights GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

AIRPORT_CANCELLATION_CAUSES_SQL = """
SELECT f.origin_airport, ap.airport AS airport_name, count(*) AS flights,
       count(*) FILTER (WHERE f.cancelled = 1) AS cancelled_count,
       count(*) FILTER (WHERE f.cancellation_reason = 'A') AS airline_issue_count,
       count(*) FILTER (WHERE f.cancellation_reason = 'B') AS weather_issue_count,
       count(*) FILTER (WHERE f.cancellation_reason = 'C') AS nas_issue_count,
       count(*) FILTER (WHERE f.cancellation_reason = 'D') AS security_issue_count
FROM flights f LEFT JOIN airports ap ON f.origin_airport = ap.iata_code
GROUP BY 1, 2 ORDER BY 4 DESC, 1
"""

AIRPORT_TRAFFIC_SQL = """
WITH ends AS (
  SELECT origin_airport AS iata_code, 1 AS dep, 0 AS arr, airline FROM flights
  UNION ALL
  SELECT destination_airport AS iata_code, 0 AS dep, 1 AS arr, airline FROM flights
), per_code AS (
  SELECT iata_code, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
         count(DISTINCT airline) AS airlines
  FROM ends GROUP BY 1
)
SELECT p.iata_code, ap.airport AS airport_name, ap.country, p.departures, p.arrivals, p.airlines
FROM per_code p LEFT JOIN airports ap ON p.iata_code = ap.iata_code
ORDER BY p.departures + p.arrivals DESC, p.iata_code
"""

DELAY_CAUSE_MINUTES_SQL = """
SELECT airline, count(*) AS flights,
       count(*) FILTER (WHERE air_system_delay IS NOT NULL OR security_delay IS NOT NULL
                         OR airline_delay IS NOT NULL OR late_aircraft_delay IS NOT NULL
                         OR weather_delay IS NOT NULL) AS delayed_flights,
       CAST(sum(air_system_delay) AS BIGINT) AS air_system_delay_minutes,
       CAST(sum(security_delay) AS BIGINT) AS security_delay_minutes,
       CAST(sum(airline_delay) AS BIGINT) AS airline_delay_minutes,
       CAST(sum(late_aircraft_delay) AS BIGINT) AS late_aircraft_delay_minutes,
       CAST(sum(weather_delay) AS BIGINT) AS weather_delay_minutes
FROM flights GROUP BY 1 ORDER BY 1
"""

FLIGHT_REPORTS_EXPORT_SQL = f"""
SELECT 1 AS report, (SELECT count(*) FROM ({TOP_AIRCRAFT_SQL})) AS row_count, 2 AS column_count
UNION ALL SELECT 2, (SELECT count(*) FROM ({TOP_ROUTES_SQL})), 4
UNION ALL SELECT 3, (SELECT count(*) FROM ({AIRPORT_DELAYS_SQL})), 5
UNION ALL SELECT 4, (SELECT count(*) FROM ({FLIGHT_DASHBOARD_SQL})), 10
UNION ALL SELECT 5, (SELECT count(*) FROM ({AIRLINE_RELIABILITY_SQL})), 10
"""
