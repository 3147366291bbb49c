"""Outliers among fares and silent stations, on rows built for each case."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from urbanmove.plans.anomalies import fare_formula, fare_outliers, station_outage_hours

MEASURES = ("trip_cost_fare", "trip_distance", "trip_duration")


def test_fares_off_the_fitted_formula(spark):
    # Fares of 3 + 2 per km + 0.01 per second, a few cents up or down.
    rows = [(1, n, 3 + 2 * (n % 7 + 1) + (60 + 10 * (n % 11)) / 100 + (n % 3 - 1) / 50, n % 7 + 1, 60 + 10 * (n % 11))
            for n in range(2000)]
    odd = [(1, 5000, 90, 3, 100), (1, 5001, 0, 3, 100), (1, 5002, -5, 3, 100), (1, 5003, 90, None, 100),
           (1, 5004, None, 3, 100), (None, 5005, 90, 3, 100), (2, 5006, 90, 3, 100), (2, 5007, 9, 3, 100)]
    taxi = spark.createDataFrame([(*r[:2], *(None if x is None else str(x) for x in r[2:])) for r in rows + odd],
                                 ["city_id", "staging_record_id", *MEASURES])
    taxi = taxi.withColumns({c: F.col(c).cast("decimal(18,4)") for c in MEASURES})
    found = {r["staging_record_id"]: r for r in fare_outliers(taxi).collect()}
    # City 2 has two equal trips, which determine no formula.
    assert sorted(found) == [5000, 5001]
    assert abs(found[5001]["expected_fare"] - 10) < 0.3 and float(found[5000]["fare"]) == 90


def test_formula_is_that_of_exact_fares(spark):
    rows = [(2, float(x), float(y), 1.5 + 2.25 * x + 0.5 * y) for x in range(1, 6) for y in range(1, 5)]
    row = fare_formula(spark.createDataFrame(rows, "city_id int, distance double, duration double, fare double")).first()
    assert [round(row[c], 9) for c in "abc"] == [1.5, 2.25, 0.5]


def test_silent_hours_of_busy_stations(spark):
    """Brute force over every hour of three weeks, with silent hours of all kinds."""
    first = dt.date(2017, 1, 2)
    quiet = {(3, 8), (3, 9), (9, 23), (10, 0), (12, 8)}
    hourly = {}
    for day in range(21):
        for hour in (0, 7, 8, 9, 17, 23):
            if (day, hour) not in quiet:
                hourly[1, day, hour] = 2 + (hour == 8) * 4 + day % 2
        hourly[2, day, 12] = 1
    rows = [(3, s, first + dt.timedelta(days=d), h, n) for (s, d, h), n in hourly.items()]
    rows += [(3, 1, first + dt.timedelta(days=3), 8, 0)]
    found = station_outage_hours(spark.createDataFrame(
        rows, "source_system_id int, source_system_object_id int, date_id date, hour_id int, departures bigint"))
    got = {(r[1], (r[2] - first).days, r[3]): round(r[4], 6) for r in map(tuple, found.collect())}

    expected = {}
    for station in (1, 2):
        def usual(day, hour):
            same = [d for d in range(21) if (d % 7 >= 5) == (day % 7 >= 5)]
            return sum(hourly.get((station, d, hour), 0) for d in same) / len(same)

        busy = sorted(d * 24 + h for s, d, h in hourly if s == station)
        for a, b in zip(busy, busy[1:]):
            gap = [divmod(t, 24) for t in range(a + 1, b)]
            if sum(usual(*t) for t in gap) >= 5:
                expected |= {(station, *t): round(usual(*t), 6) for t in gap}
    assert got == expected and (1, 3, 8) in got and (1, 12, 8) in got
