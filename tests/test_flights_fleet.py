import pytest

from tests.oracle import assert_matches_sql
from tidewater.plans import fleet, flights

CASES = [
    (flights.flights_compass_point, flights.FLIGHTS_COMPASS_POINT_SQL),
    (flights.flights_compass_details, flights.FLIGHTS_COMPASS_DETAILS_SQL),
    (flights.flights_heading_sector_counts, flights.FLIGHTS_HEADING_SECTOR_COUNTS_SQL),
    (flights.flights_wind_degrees, flights.FLIGHTS_WIND_DEGREES_SQL),
    (flights.flights_departure_ms, flights.FLIGHTS_DEPARTURE_MS_SQL),
    (flights.flights_idle_ratio, flights.FLIGHTS_IDLE_RATIO_SQL),
    (flights.flights_with_aircraft, flights.FLIGHTS_WITH_AIRCRAFT_SQL),
    (flights.flights_left_aircraft, flights.FLIGHTS_LEFT_AIRCRAFT_SQL),
    (flights.flights_snapshot_as_of, flights.FLIGHTS_SNAPSHOT_AS_OF_SQL),
    (flights.flights_parking_aliased, flights.FLIGHTS_PARKING_ALIASED_SQL),
    (flights.flights_enrich_chain, flights.FLIGHTS_ENRICH_CHAIN_SQL),
    (flights.flights_aircraft_fanout, flights.FLIGHTS_AIRCRAFT_FANOUT_SQL),
    (flights.parking_stand_conflicts, flights.PARKING_STAND_CONFLICTS_SQL),
    (fleet.aircraft_contract_select, fleet.AIRCRAFT_CONTRACT_SELECT_SQL),
    (fleet.aircraft_fleet_averages, fleet.AIRCRAFT_FLEET_AVERAGES_SQL),
    (fleet.aircraft_service_status, fleet.AIRCRAFT_SERVICE_STATUS_SQL),
    (fleet.ci_runs_executing_tested, fleet.CI_RUNS_EXECUTING_TESTED_SQL),
    (fleet.ci_runs_safety_labels, fleet.CI_RUNS_SAFETY_LABELS_SQL),
    (fleet.ci_runs_days_open, fleet.CI_RUNS_DAYS_OPEN_SQL),
    (fleet.ci_runs_open_over_time, fleet.CI_RUNS_OPEN_OVER_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), tables, sql)
