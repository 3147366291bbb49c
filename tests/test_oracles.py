"""Queries checked against independently written DuckDB SQL over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import duck_rows, same_rows
from urbanmove.plans import loads, profiling

SQL_DIR = Path(loads.__file__).parent

CASES = [
    ("conformed_dc_taxi_day", loads.conform_dc_taxi_day),
    ("conformed_ny_taxi_day", loads.conform_ny_taxi_day),
    ("latest_weather_by_location_hour", loads.latest_weather_readings),
    ("latest_station_snapshot_rows", loads.latest_station_rows),
    ("trip_payload_copies", profiling.dedup_trip_payloads),
    ("staged_event_times", profiling.parse_event_times),
    ("taxi_elapsed_seconds", profiling.taxi_trip_durations),
    ("taxi_payment_mix", profiling.payment_mix_by_city),
    ("ny_rider_mix", profiling.rider_mix_by_month),
    ("weather_hour_gaps", profiling.missing_weather_hours),
    ("late_staged_rows_per_day", profiling.late_rows_by_day),
    ("calendar_days_2016_2021", loads.load_dim_date),
]


def _weather_without_id(spark, folder):
    return loads.load_fact_weather_day(spark, folder).drop("id")


CASES.append(("weather_facts_day", _weather_without_id))


@pytest.mark.parametrize("sql_name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_dir, sql_name, query, scale):
    folder = f"{data_dir}/{scale}"
    cols, expected = duck_rows(folder, (SQL_DIR / f"{sql_name}.sql").read_text())
    got = query(spark, folder)
    assert got.columns == cols
    ok, why = same_rows([tuple(r) for r in got.collect()], expected)
    assert ok, why
