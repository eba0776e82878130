"""Jobs over flight legs (``flights``), fleet snapshots (``aircraft``) and gate stays (``parking``).

``aircraft`` is a fleet register of bounded size (one to a few snapshots per aircraft), so
joins against it are planned as broadcast joins by Spark's size estimate; ``flights`` and
``parking`` grow with the data and are joined by shuffle on ``flight_code``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.compass import COMPASS_POINTS, compass_abbr, compass_degrees, compass_point, compass_sector
from tidewater.functions.numeric import ratio
from tidewater.functions.time import millis_to_timestamp, utc_date
from tidewater.operators.aggregates import count_by_key
from tidewater.operators.intervals import next_start, shared_periods
from tidewater.operators.joins import aliased_join, enrich_chain, inner_join, join_fanout, left_join
from tidewater.sources.files import read_table


def _flights(spark, tables_dir):
    return read_table(spark, tables_dir, "flights")


def _aircraft(spark, tables_dir):
    return read_table(spark, tables_dir, "aircraft")


def _parking(spark, tables_dir):
    return read_table(spark, tables_dir, "parking")


def flights_compass_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight heading classified into one of 32 compass points (name and abbreviation)."""
    f = _flights(spark, tables_dir)
    return f.select("flight_code", "heading",
                    compass_point("heading").alias("point"), compass_abbr("heading").alias("abbr"))


def flights_compass_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight heading with its sector's point, abbreviation, wind name and bearings."""
    f = _flights(spark, tables_dir).select("flight_code", "heading", compass_sector("heading").alias("s"))
    return f.select("flight_code", "heading", F.col("s.point").alias("point"), F.col("s.abbr").alias("abbr"),
                    F.col("s.wind_point").alias("wind_name"), F.col("s.minimum").alias("minimum"),
                    F.col("s.direction").alias("direction"), F.col("s.maximum").alias("maximum"))


def flights_wind_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported wind directions (compass names or abbreviations) as centre bearings."""
    f = _flights(spark, tables_dir)
    return f.select("flight_code", "wind_point", compass_degrees("wind_point").alias("wind_degrees"))


def flights_heading_sector_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per compass sector of their heading; unusable headings form the NULL group."""
    f = _flights(spark, tables_dir).select(compass_abbr("heading").alias("abbr"))
    return count_by_key(f, "abbr", out="flight_rows")


def flights_departure_ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure epoch milliseconds as timestamps, truncated to the second and kept to the ms."""
    f = _flights(spark, tables_dir)
    return f.select("flight_code", "start_ms",
                    millis_to_timestamp("start_ms").alias("departure_ts"),
                    millis_to_timestamp("start_ms", keep_millis=True).alias("departure_ts_ms"))


def flights_idle_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle time over total time per flight; NULL for a zero or missing divisor."""
    f = _flights(spark, tables_dir)
    return f.select("flight_code", "idle_time", "total_time", ratio("idle_time", "total_time").alias("idle_ratio"))


_SNAPSHOT_COLS = ["aircraft_id", "aircraft_type", "operator_code", "snapshot_date"]


def flights_with_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights paired with every fleet snapshot of their aircraft (inner join, one key copy)."""
    f = _flights(spark, tables_dir).select("flight_code", "aircraft_id", "start_time")
    a = _aircraft(spark, tables_dir).select(*_SNAPSHOT_COLS)
    return inner_join(f, a, "aircraft_id").select(
        "flight_code", "aircraft_id", "start_time", "aircraft_type", "operator_code", "snapshot_date")


def flights_snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight with the fleet snapshot in force on its UTC departure date.

    Of several snapshots on one date, the one with the most flight hours counts. Each snapshot
    holds until the aircraft's next one, so a flight meets at most one of them.
    """
    best = Window.partitionBy("aircraft_id", "snapshot_date").orderBy(
        F.desc_nulls_last("flight_hours"), F.asc_nulls_last("operator_code"), F.asc_nulls_last("prod_status"))
    snapshots = (_aircraft(spark, tables_dir).filter("snapshot_date IS NOT NULL")
                 .select("aircraft_id", "snapshot_date", "operator_code", "prod_status", "flight_hours", F.row_number().over(best).alias("n"))
                 .filter("n = 1")
                 .withColumn("next_date", F.lead("snapshot_date").over(Window.partitionBy("aircraft_id").orderBy("snapshot_date"))))
    f = _flights(spark, tables_dir).select("flight_code", "aircraft_id", "start_time")
    day = utc_date(f.start_time)
    in_force = (f.aircraft_id == snapshots.aircraft_id) & (day >= snapshots.snapshot_date) & (
        snapshots.next_date.isNull() | (day < snapshots.next_date))
    return f.join(snapshots, in_force, "left").select(
        "flight_code", f.aircraft_id, "start_time", "snapshot_date", "operator_code", "prod_status", "flight_hours")


def flights_left_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`flights_with_aircraft`, keeping flights of unknown aircraft with NULL snapshot."""
    f = _flights(spark, tables_dir).select("flight_code", "aircraft_id", "start_time")
    a = _aircraft(spark, tables_dir).select(*_SNAPSHOT_COLS)
    return left_join(f, a, "aircraft_id").select(
        "flight_code", "aircraft_id", "start_time", "aircraft_type", "operator_code", "snapshot_date")


def flights_parking_aliased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights left-joined to gate stays by flight code; clashing time columns picked by alias."""
    return aliased_join(
        _flights(spark, tables_dir), _parking(spark, tables_dir), "flight_code",
        [F.col("f.flight_code"), F.col("f.start_time").alias("flight_start_time"),
         F.col("f.end_time").alias("flight_end_time"), F.col("p.total_time").alias("client_parking_total_time")],
        how="left", left_alias="f", right_alias="p")


def parking_stand_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which two or more flights hold the same stand at once, with a row for each flight involved.

    A stay without an end lasts until the next one starts on its stand. Several stays of a flight count as one flight.
    """
    stays = _parking(spark, tables_dir).select("stand", "flight_code", "start_time", "end_time").distinct()
    following = next_start(stays, "stand", "start_time", "next_time")
    ended = stays.join(following, ["stand", "start_time"]).withColumn("end_time", F.coalesce("end_time", "next_time"))
    return shared_periods(ended, "stand", "flight_code", "start_time", "end_time").select(
        "stand", "from_time", "to_time", "flight_code", F.col("most").cast("int").alias("most_flights"))


def flights_enrich_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed flights with idle share, aircraft type and gate stays, in one chain."""
    types = _aircraft(spark, tables_dir).select("aircraft_id", "aircraft_type").distinct()
    stays = _parking(spark, tables_dir).select("flight_code", "stand", F.col("total_time").alias("stay_minutes"))
    steps = [
        lambda d: d.filter(F.col("end_time").isNotNull()),
        lambda d: d.withColumn("idle_share", ratio("idle_time", "total_time")),
        lambda d: inner_join(d, types, "aircraft_id"),
        lambda d: left_join(d, stays, "flight_code"),
        lambda d: d.drop("idle_time", "total_time"),
    ]
    f = _flights(spark, tables_dir).select("flight_code", "aircraft_id", "start_time", "end_time",
                                           "idle_time", "total_time")
    return enrich_chain(f, steps).select("flight_code", "aircraft_id", "aircraft_type", "start_time", "end_time",
                                         "idle_share", "stand", "stay_minutes")


def flights_aircraft_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft ids that would multiply flight rows in a join to fleet snapshots."""
    return join_fanout(_flights(spark, tables_dir).select("aircraft_id"),
                       _aircraft(spark, tables_dir).select("aircraft_id"), "aircraft_id")


# Reference SQL (DuckDB). The compass checks classify by interval lookup against the 32
# sectors, an independent method from the arithmetic used by the jobs.
_POINT_ROWS = ", ".join(
    "({}, '{}', '{}', '{}')".format(i, p, a, w.replace("'", "''")) for i, (p, a, w) in enumerate(COMPASS_POINTS))

_SECTORS_CTE = f"""
pts(i, point, abbr, wind_point) AS (VALUES {_POINT_ROWS}),
sectors AS (
  SELECT i, point, abbr, wind_point,
         CAST(CASE WHEN i = 0 THEN 354.375 ELSE i * 11.25 - 5.625 END AS DOUBLE) AS minimum,
         CAST(i * 11.25 AS DOUBLE) AS direction,
         CAST(i * 11.25 + 5.625 AS DOUBLE) AS maximum
  FROM pts),
hx AS (
  SELECT flight_code, heading, CASE WHEN heading IS NULL OR isnan(heading) OR isinf(heading) THEN NULL
                 ELSE heading - 360 * floor(heading / 360) END AS x
  FROM flights),
classified AS (
  SELECT hx.flight_code, hx.heading, hx.x, s.point, s.abbr, s.wind_point, s.minimum, s.direction, s.maximum
  FROM hx LEFT JOIN sectors s
    ON (s.i = 0 AND (hx.x >= 354.375 OR hx.x < 5.625))
    OR (s.i > 0 AND hx.x >= s.minimum AND hx.x < s.maximum))
"""

FLIGHTS_COMPASS_POINT_SQL = f"""
WITH {_SECTORS_CTE}
SELECT flight_code, heading, point, abbr FROM classified
"""

FLIGHTS_COMPASS_DETAILS_SQL = f"""
WITH {_SECTORS_CTE}
SELECT flight_code, heading, point, abbr, wind_point AS wind_name, minimum, direction, maximum
FROM classified
"""

FLIGHTS_HEADING_SECTOR_COUNTS_SQL = f"""
WITH {_SECTORS_CTE}
SELECT abbr, COUNT(*) AS flight_rows FROM classified GROUP BY abbr
"""

FLIGHTS_WIND_DEGREES_SQL = f"""
WITH pts(i, point, abbr, wind_point) AS (VALUES {_POINT_ROWS}),
names AS (
  SELECT replace(point, '-', ' ') AS name, CAST(i * 11.25 AS DOUBLE) AS deg FROM pts
  UNION ALL SELECT lower(abbr), CAST(i * 11.25 AS DOUBLE) FROM pts)
SELECT f.flight_code, f.wind_point, n.deg AS wind_degrees
FROM flights f LEFT JOIN names n
  ON n.name = regexp_replace(lower(trim(regexp_replace(f.wind_point, '[_-]', ' ', 'g'))), '\\s+', ' ', 'g')
"""

FLIGHTS_DEPARTURE_MS_SQL = """
SELECT flight_code, start_ms,
       make_timestamp(CAST(floor(start_ms / 1000.0) AS BIGINT) * 1000000) AS departure_ts,
       make_timestamp(start_ms * 1000) AS departure_ts_ms
FROM flights
"""

FLIGHTS_IDLE_RATIO_SQL = """
SELECT flight_code, idle_time, total_time,
       CASE WHEN total_time = 0 THEN NULL ELSE idle_time / total_time END AS idle_ratio
FROM flights
"""

FLIGHTS_WITH_AIRCRAFT_SQL = """
SELECT f.flight_code, f.aircraft_id, f.start_time, a.aircraft_type, a.operator_code, a.snapshot_date
FROM flights f JOIN aircraft a ON f.aircraft_id = a.aircraft_id
"""

FLIGHTS_SNAPSHOT_AS_OF_SQL = """
SELECT f.flight_code, f.aircraft_id, f.start_time, a.snapshot_date, a.operator_code, a.prod_status, a.flight_hours
FROM flights f LEFT JOIN (
  SELECT *, LEAD(snapshot_date) OVER (PARTITION BY aircraft_id ORDER BY snapshot_date) AS next_date
  FROM (SELECT *, row_number() OVER (PARTITION BY aircraft_id, snapshot_date ORDER BY flight_hours DESC NULLS LAST,
                  operator_code NULLS LAST, prod_status NULLS LAST) AS n FROM aircraft WHERE snapshot_date IS NOT NULL)
  WHERE n = 1) a
ON f.aircraft_id = a.aircraft_id AND CAST(f.start_time AT TIME ZONE 'UTC' AS DATE) >= a.snapshot_date
   AND (a.next_date IS NULL OR CAST(f.start_time AT TIME ZONE 'UTC' AS DATE) < a.next_date)
"""

FLIGHTS_LEFT_AIRCRAFT_SQL = """
SELECT f.flight_code, f.aircraft_id, f.start_time, a.aircraft_type, a.operator_code, a.snapshot_date
FROM flights f LEFT JOIN aircraft a ON f.aircraft_id = a.aircraft_id
"""

FLIGHTS_PARKING_ALIASED_SQL = """
SELECT f.flight_code, f.start_time AS flight_start_time, f.end_time AS flight_end_time,
       p.total_time AS client_parking_total_time
FROM flights f LEFT JOIN parking p ON f.flight_code = p.flight_code
"""

FLIGHTS_ENRICH_CHAIN_SQL = """
WITH t AS (SELECT DISTINCT aircraft_id, aircraft_type FROM aircraft)
SELECT f.flight_code, f.aircraft_id, t.aircraft_type, f.start_time, f.end_time,
       CASE WHEN f.total_time = 0 THEN NULL ELSE f.idle_time / f.total_time END AS idle_share,
       p.stand, p.total_time AS stay_minutes
FROM flights f JOIN t ON f.aircraft_id = t.aircraft_id
LEFT JOIN parking p ON f.flight_code = p.flight_code
WHERE f.end_time IS NOT NULL
"""

FLIGHTS_AIRCRAFT_FANOUT_SQL = """
WITH l AS (SELECT aircraft_id, COUNT(*) AS left_rows FROM flights GROUP BY aircraft_id),
     r AS (SELECT aircraft_id, COUNT(*) AS right_rows FROM aircraft GROUP BY aircraft_id)
SELECT l.aircraft_id, l.left_rows, r.right_rows, l.left_rows * r.right_rows AS joined_rows
FROM l JOIN r ON l.aircraft_id = r.aircraft_id WHERE r.right_rows > 1
"""

PARKING_STAND_CONFLICTS_SQL = """
WITH stays AS (
  SELECT DISTINCT stand, flight_code, start_time, COALESCE(end_time,
         (SELECT MIN(q.start_time) FROM parking q WHERE q.stand = p.stand AND q.start_time > p.start_time), TIMESTAMP '9999-12-31') AS end_time
  FROM parking p),
held AS (SELECT * FROM stays WHERE end_time > start_time),
moments AS (SELECT stand, start_time AS t FROM held UNION SELECT stand, end_time FROM held),
counted AS (
  SELECT m.stand, m.t, COUNT(DISTINCT h.flight_code) AS n
  FROM moments m LEFT JOIN held h ON h.stand = m.stand AND h.start_time <= m.t AND m.t < h.end_time GROUP BY m.stand, m.t),
marked AS (
  SELECT *, LEAD(t) OVER (PARTITION BY stand ORDER BY t) AS until, SUM(CAST(n < 2 AS INTEGER)) OVER (PARTITION BY stand ORDER BY t) AS breaks
  FROM counted),
periods AS (SELECT stand, MIN(t) AS from_time, MAX(until) AS to_time, MAX(n) AS most FROM marked WHERE n >= 2 GROUP BY stand, breaks)
SELECT DISTINCT c.stand, from_time, CASE WHEN to_time < TIMESTAMP '9999-12-31' THEN to_time END AS to_time, flight_code, CAST(most AS INTEGER) AS most_flights
FROM periods c JOIN held h ON h.stand = c.stand AND h.start_time < c.to_time AND h.end_time > c.from_time
"""
