"""Whole queries over the two made-up days of ``small_city``, with results worked out by hand."""

from __future__ import annotations

import pytest

from tests.small_city import write_city
from urbanmove.plans import estimates, ingest, loads, profiling, reports

FIRST = {"day": "2017-01-01"}
COUNTS = {"dc_taxi": 2, "ny_taxi": 3, "dc_bike": 4, "ny_bike": 3, "dc_bike_stations": 4, "weather_hist": 3}


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("city"))
    write_city(spark, folder)
    return folder


# Query, its arguments, columns compared, rows that must come back.
CASES = [
    (loads.conform_dc_bike_day, FIRST,
     "hour_id, city_id, start_object_id, end_object_id, trip_distance, trip_duration, staging_record_id",
     [(8, 1, 1, 2, 0.8653, 600, 1)]),
    (loads.conform_ny_bike_day, FIRST,
     "hour_id, city_id, start_object_id, end_object_id, trip_distance, trip_duration, staging_record_id",
     [(10, 2, 10, 11, 1.1119, 1200, 2)]),
    (loads.load_fact_taxi_trips_day, FIRST,
     "hour_id, city_id, trip_distance, trip_duration, trip_cost_fare, trip_cost_tip, staging_record_id",
     [(10, 1, 0, 600, 5.5, None, 1), (10, 2, 1.6093, 1800, 10, 2, 2), (11, 2, 1.6093, -900, 10, 2, 3)]),
    (loads.load_fact_taxi_trip_locations_day, FIRST, "id = taxi_trip_id, pickup_latitude, staging_record_id",
     [(True, 38.9, 1), (True, None, 2), (True, None, 3)]),
    (loads.load_fact_bike_trips_day, FIRST, "city_id, hour_id, trip_distance, staging_record_id",
     [(1, 8, 0.8653, 1), (2, 10, 1.1119, 2)]),
    (loads.run_daily_warehouse_load, FIRST, "label, rows",
     list((COUNTS | {"dim_bike_station": 4, "fact_taxi_trips": 3, "fact_taxi_trip_locations": 3,
                     "fact_bike_trips": 2, "fact_weather": 2}).items())),
    (loads.audit_row_counts, {}, "label, rows",
     list((COUNTS | {"dim_bike_station": 5, "fact_taxi_trips": 3, "fact_taxi_trip_locations": 3,
                     "fact_bike_trips": 3, "fact_weather": 2}).items())),
    (loads.load_month_with_restart, {}, "table_name, day(date_id), rows",
     [("fact_taxi_trips", 1, 3), ("fact_taxi_trip_locations", 1, 3), ("fact_bike_trips", 1, 2),
      ("fact_weather", 1, 2)]),
    (loads.backfill_facts_range, {}, "table_name, month(date_id), rows",
     [("fact_taxi_trips", 1, 3), ("fact_taxi_trip_locations", 1, 3), ("fact_bike_trips", 1, 2),
      ("fact_bike_trips", 2, 1), ("fact_weather", 1, 2)]),
    (loads.load_dim_bike_station_day, FIRST, "source_system_object_id, name, record_end_date IS NULL",
     [(1, "A", True), (2, "B", True), (10, "NY 10", True), (11, "NY 11", True)]),
    (loads.stack_station_roles, FIRST, "role, object_id, name, record_id",
     [("dc", "1", "A", 1), ("dc", "2", "B", 2), ("start", "10", "NY 10", 2), ("start", None, None, 3),
      ("end", "11", "NY 11", 2), ("end", "10", "NY 10", 3)]),
    (ingest.stage_dc_taxi, {}, "record_id, source_system, origindatetime_tr, fareamount, gratuityamount",
     [(1, "dc taxi", "01-01-2017 10:30", "5.5", None)]),
    (ingest.stage_dc_bike, {}, "source_system, start_date, start_station, end_station",
     [("dc bike", "2017-01-01 08:50", "A", "B"), ("dc bike", "2017-01-01 09:00", "A", "Nowhere")]),
    (ingest.stage_ny_bike, {}, "source_system, starttime, start_station_id, end_station_id",
     [("ny bike", "2017-01-01T10:05:00", "10", "11")] * 2 + [("ny bike", "2017-01-01T11:05:00", None, "10")]),
    (ingest.stage_weather, {}, "source_system, location, date_time, tempc",
     [("wwo", "washington-dc", "2017-01-01 10:00:00", "3"), ("wwo", "new-york", "2017-01-01 10:00:00", "1"),
      ("wwo", "new-york", "2017-01-01 10:00:00", "2")]),
    # Stations staged today are unknown on the trips' day, so only New York's, taken from its trips, are found.
    (ingest.run_end_to_end, FIRST, "label, rows",
     [("dc_taxi", 1), ("ny_taxi", 3), ("dc_bike", 2), ("ny_bike", 3), ("dc_bike_stations", 2), ("weather_hist", 3),
      ("dim_bike_station", 2), ("fact_taxi_trips", 3), ("fact_taxi_trip_locations", 3), ("fact_bike_trips", 1),
      ("fact_weather", 2)]),
    (loads.warehouse_sql, {}, "city, month, mode, trips, km",
     [("ny", 1, "taxi", 2, 3.2186), ("dc", 1, "taxi", 1, 0), ("ny", 1, "bike", 1, 1.1119),
      ("dc", 1, "bike", 1, 0.8653), ("dc", 2, "bike", 1, 0.8653)]),
    (loads.station_version_as_of, {"day": "2017-01-31"}, "source_system_object_id, name",
     [(1, "A"), (2, "B"), (10, "NY 10"), (11, "NY 11")]),
    (loads.classify_station_changes, {}, "source_system_object_id, action, name", [(2, "Update", "Bee")]),
    (loads.ny_station_routes, FIRST, "start_station_id, end_station_id, latest_record_id",
     [("10", "11", 2), (None, "10", 3)]),
    (loads.bike_trips_without_station, {}, "city_id, staging_record_id, missing", [(1, 2, "end"), (2, 3, "start")]),
    (reports.hourly_trips_with_weather_report, {},
     "city_id, month(date_id), hour_id, taxi_trips, bike_trips, tempc, precipmm",
     [(1, 1, 8, 0, 1, None, None), (1, 1, 10, 1, 0, 3, 0), (1, 2, 9, 0, 1, None, None), (2, 1, 10, 1, 1, 2, 0.4),
      (2, 1, 11, 1, 0, None, None)]),
    (reports.daily_trips_by_mode_report, {}, "city_id, month(date_id), taxi_trips, taxi_km, bike_trips, bike_km",
     [(1, 1, 1, 0, 1, 0.8653), (1, 2, 0, 0, 1, 0.8653), (2, 1, 2, 3.2186, 1, 1.1119)]),
    (reports.taxi_daily_revenue_report, {}, "city_id, trips, fare, tip, total, refunds",
     [(1, 1, 5.5, None, 5.5, 0), (2, 2, 20, 4, 24, 0)]),
    (reports.station_daily_flows_report, {}, "source_system_object_id, month(date_id), departures, arrivals",
     [(1, 1, 1, 0), (2, 1, 0, 1), (1, 2, 0, 1), (2, 2, 1, 0), (10, 1, 1, 0), (11, 1, 0, 1)]),
    (reports.top_bike_routes_report, {}, "city_id, month, rank, start_object_id, end_object_id, trips",
     [(1, 1, 1, 1, 2, 1), (1, 2, 1, 2, 1, 1), (2, 1, 1, 10, 11, 1)]),
    (reports.station_change_log_report, {}, "source_system_object_id, month(change_date), renamed, moved",
     [(2, 2, True, False)]),
    (reports.weather_demand_by_condition_report, {}, "city_id, condition, hour_id, hours, bike_trips",
     [(1, "dry", 10, 1, 0), (2, "wet", 10, 1, 1)]),
    (reports.trip_distance_histogram_report, {}, "city_id, mode, bucket_km, trips",
     [(1, "taxi", 0, 1), (2, "taxi", 1, 2), (1, "bike", 0, 2), (2, "bike", 1, 1)]),
    (profiling.quarantine_unreadable_rows, {}, "feed, record_id, raw_value",
     [("dc_taxi", 2, "13-32-2017 25:61"), ("dc_bike", 4, "junk")]),
    (estimates.approx_daily_active_bikes, {}, "city_id, month(date_id), active_bikes", [(1, 1, 1), (1, 2, 1), (2, 1, 1)]),
    (estimates.approx_duration_quantiles, {}, "city_id, mode, p90",
     [(1, "taxi", 600), (2, "taxi", 1800), (1, "bike", 600), (2, "bike", 1200)]),
    (estimates.approx_top_start_stations, {}, "start_station_id, approx_trips", [("10", 1)]),
]


def _plain(value):
    return value if value is None or isinstance(value, (str, bool)) else round(float(value), 4)


@pytest.mark.parametrize("query, arguments, columns, expected", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_query_gives_the_expected_rows(spark, city, query, arguments, columns, expected):
    rows = query(spark, city, **arguments)
    if {"taxi_trips", "bike_trips"} <= set(rows.columns):
        # These reports also list the hours and days without trips.
        rows = rows.where("taxi_trips + bike_trips > 0")
    elif "table_name" in rows.columns:
        rows = rows.where("rows > 0")
    found = [tuple(map(_plain, r)) for r in rows.selectExpr(*columns.split(", ")).collect()]
    assert sorted(found, key=str) == sorted((tuple(map(_plain, r)) for r in expected), key=str)
