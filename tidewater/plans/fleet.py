"""Jobs over fleet snapshots (``aircraft``) and build runs (``ci_runs``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import parse_int
from tidewater.functions.time import days_open
from tidewater.operators.aggregates import group_average
from tidewater.operators.projection import case_labels, filter_and_drop, select_contract, service_status
from tidewater.operators.windows import running_sum_overall
from tidewater.sources.files import read_table

DEFAULT_STATUS_AS_OF = dt.date(2025, 1, 1)
DEFAULT_RUNS_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

def aircraft_contract() -> list[tuple]:
    """The declared output shape of a fleet snapshot: ``(output name, source, type)``."""
    return [
        ("aircraft_id", "aircraft_id", "bigint"),
        ("aircraft_msn", "aircraft_msn", "string"),
        ("aircraft_type", "aircraft_type", "string"),
        ("operator_code", "operator_code", "string"),
        ("registration", "aircraft_registration", "string"),
        ("number_of_economy_seats", parse_int("number_of_economy_seats", "bigint"), "bigint"),
        ("number_of_business_seats", parse_int("number_of_business_seats", "bigint"), "bigint"),
        ("retirement_date", None, "date"),
        ("snapshot_date", "snapshot_date", "date"),
    ]


def aircraft_contract_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet snapshots selected, renamed and cast into the declared shape."""
    return select_contract(read_table(spark, tables_dir, "aircraft"), aircraft_contract())


def aircraft_fleet_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean staleness and flight hours per aircraft over its snapshots."""
    a = read_table(spark, tables_dir, "aircraft")
    out = group_average(a, ["aircraft_id", "aircraft_type"], ["staleness", "flight_hours"], count_as="snapshots")
    return out.select("aircraft_id", "aircraft_type", "snapshots", "avg_staleness", "avg_flight_hours")


def aircraft_service_status(spark: SparkSession, tables_dir: str, as_of=DEFAULT_STATUS_AS_OF) -> DataFrame:
    """Each fleet snapshot labelled 'In Service' or NULL as of a fixed date."""
    a = read_table(spark, tables_dir, "aircraft")
    return service_status(a, as_of).select("aircraft_id", "snapshot_date", "prod_status", "service_status")


def ci_runs_executing_tested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build runs that are executing and have tests, without the helper flag."""
    runs = read_table(spark, tables_dir, "ci_runs")
    return filter_and_drop(runs, F.col("event") == "executing", F.col("has_tests"), drop=["has_tests"])


def ci_runs_safety_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each build run's safety from its flags; the first true condition wins."""
    runs = read_table(spark, tables_dir, "ci_runs")
    label = case_labels([(F.col("has_tests"), "is safe"), (F.col("has_executed"), "no tests but runs")],
                        default="not safe")
    return runs.select("run_id", label.alias("safety"))


def ci_runs_days_open(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RUNS_AS_OF) -> DataFrame:
    """Fractional days each build run was open; open runs are measured to ``as_of``."""
    runs = read_table(spark, tables_dir, "ci_runs")
    return runs.select("run_id", "created_at", "closed_at",
                       days_open("created_at", "closed_at", as_of).alias("days_open"))


def ci_runs_open_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many build runs were open from each moment at which one opened or closed until the next.

    Runs that closed no later than they were created were never open.
    """
    runs = read_table(spark, tables_dir, "ci_runs").filter("closed_at is null or closed_at > created_at")
    change = lambda at, opened, closed: F.struct(F.col(at).alias("moment"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    changes = runs.select(F.inline(F.array(change("created_at", 1, 0), change("closed_at", 0, 1)))).filter("moment is not null")
    moments = changes.groupBy("moment").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")).withColumn("change", F.col("opened") - F.col("closed"))
    return running_sum_overall(moments, "moment", "change", "open_runs").drop("change")


# Reference SQL (DuckDB).
CI_RUNS_OPEN_OVER_TIME_SQL = """
WITH runs AS (SELECT * FROM ci_runs WHERE closed_at IS NULL OR closed_at > created_at),
moments AS (
  SELECT moment, CAST(SUM(o) AS BIGINT) AS opened, CAST(SUM(c) AS BIGINT) AS closed
  FROM (SELECT created_at AS moment, 1 AS o, 0 AS c FROM runs UNION ALL SELECT closed_at, 0, 1 FROM runs WHERE closed_at IS NOT NULL)
  GROUP BY moment)
SELECT *, CAST(SUM(opened - closed) OVER (ORDER BY moment) AS BIGINT) AS open_runs FROM moments
"""

AIRCRAFT_CONTRACT_SELECT_SQL = """
SELECT aircraft_id, aircraft_msn, aircraft_type, operator_code, aircraft_registration AS registration,
       CASE WHEN regexp_matches(trim(number_of_economy_seats), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(number_of_economy_seats) AS BIGINT) END AS number_of_economy_seats,
       CASE WHEN regexp_matches(trim(number_of_business_seats), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(number_of_business_seats) AS BIGINT) END AS number_of_business_seats,
       CAST(NULL AS DATE) AS retirement_date, snapshot_date
FROM aircraft
"""

AIRCRAFT_FLEET_AVERAGES_SQL = """
SELECT aircraft_id, aircraft_type, COUNT(*) AS snapshots,
       AVG(staleness) AS avg_staleness, AVG(flight_hours) AS avg_flight_hours
FROM aircraft GROUP BY aircraft_id, aircraft_type
"""

AIRCRAFT_SERVICE_STATUS_SQL = """
SELECT aircraft_id, snapshot_date, prod_status,
       CASE WHEN prod_status = 'Delivered'
              OR (deliveryDate_actual < DATE '2025-01-01'
                  AND (regexp_matches(currentRegistration, '.')
                       OR originalOperator <> '' OR currentOperator <> ''))
            THEN 'In Service' END AS service_status
FROM aircraft
"""

CI_RUNS_EXECUTING_TESTED_SQL = """
SELECT run_id, repo, event, has_executed, created_at, closed_at
FROM ci_runs WHERE event = 'executing' AND has_tests
"""

CI_RUNS_SAFETY_LABELS_SQL = """
SELECT run_id, CASE WHEN has_tests THEN 'is safe' WHEN has_executed THEN 'no tests but runs'
                    ELSE 'not safe' END AS safety
FROM ci_runs
"""

CI_RUNS_DAYS_OPEN_SQL = """
SELECT run_id, created_at, closed_at,
       (epoch(date_trunc('second', COALESCE(closed_at, TIMESTAMPTZ '2025-01-01 00:00:00+00')))
        - epoch(date_trunc('second', created_at))) / 86400.0 AS days_open
FROM ci_runs
"""
