"""Audits of warehouses with links broken on purpose, and comparisons worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.small_city import write_city
from urbanmove.plans import jobs
from urbanmove.plans.audits import check_warehouse, compare_warehouses
from urbanmove.plans.warehouse import FACT_TABLES, Warehouse

QUARTER = (jobs.QUARTER_FIRST, jobs.QUARTER_LAST)
DAY = dt.date(2017, 1, 1)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory) -> jobs.Feeds:
    folder = str(tmp_path_factory.mktemp("city"))
    write_city(spark, folder)
    return jobs.Feeds.from_folder(spark, folder)


def _load(spark, feeds) -> Warehouse:
    wh = jobs.new_warehouse(spark)
    jobs.load_dimensions(wh)
    jobs.load_days(wh, feeds, *QUARTER)
    return wh


@pytest.fixture(scope="module")
def sound(spark, feeds) -> Warehouse:
    """A warehouse that no test changes."""
    return _load(spark, feeds)


def _replace(wh: Warehouse, table: str, change) -> None:
    """Store ``change`` of the first day's rows in their place."""
    rows = change(wh.read(table).where(F.col("date_id") == DAY)).collect()
    wh.replace_days(table, wh.spark.createDataFrame(rows, wh.schema_of(table)), DAY, DAY)


def _problems(wh: Warehouse) -> set:
    return {tuple(r) for r in check_warehouse(wh).select("table_name", "date_id", "problem", "rows").collect()}


def test_sound_and_empty_warehouses_have_no_problem(spark, sound):
    assert _problems(sound) == set()
    assert _problems(jobs.new_warehouse(spark)) == set()


def test_broken_links_are_counted_by_day(spark, feeds):
    wh = _load(spark, feeds)
    # Of three trips, record 1 loses its place, 2 has two, and a place names no trip; a NULL link is none.
    _replace(wh, "fact_taxi_trip_locations", lambda rows: (
        rows.where("staging_record_id = 2").unionByName(rows.where("staging_record_id <> 1"))
        .unionByName(rows.limit(1).withColumn("taxi_trip_id", F.lit(-1).cast("bigint")))
        .unionByName(rows.limit(1).withColumn("taxi_trip_id", F.lit(None).cast("bigint")))))
    _replace(wh, "fact_weather", lambda rows: rows.withColumn("hour_id", F.lit(24)).withColumn(
        "city_id", F.when(F.col("city_id") == 1, 9)))
    wh.write_snapshot("dim_date", wh.read("dim_date").where("id <> DATE'2017-02-02'"))
    wh.write_snapshot("dim_bike_station", wh.read("dim_bike_station").where("source_system_object_id <> 1"))
    later = dt.date(2017, 2, 2)
    assert _problems(wh) == {
        ("fact_taxi_trips", DAY, "no_location", 1), ("fact_taxi_trips", DAY, "many_locations", 1),
        ("fact_taxi_trip_locations", DAY, "no_trip", 1),
        ("fact_weather", DAY, "no_hour", 2), ("fact_weather", DAY, "no_city", 1),
        ("fact_bike_trips", DAY, "no_start_station", 1), ("fact_bike_trips", later, "no_end_station", 1),
        ("fact_bike_trips", later, "no_date", 1)}


def _compared(old: Warehouse, new: Warehouse) -> dict:
    return {tuple(r)[:2]: tuple(r)[2:] for r in compare_warehouses(old, new).select(
        "table_name", "date_id", "in_both", "only_old", "only_new").collect()}


def test_changes_between_warehouses(spark, feeds, sound):
    old, new = sound, _load(spark, feeds)
    same = _compared(old, new)
    assert {table for table, _ in same} == set(FACT_TABLES) and all(r[1:] == (0, 0) for r in same.values())

    # Other ids for the same stations and trips change nothing.
    new.write_snapshot("dim_bike_station", new.read("dim_bike_station").withColumn("id", F.col("id") + 7))
    _replace(new, "fact_bike_trips", lambda rows: rows.withColumns(
        {c: F.col(c) + 7 for c in ("id", "start_station_id", "end_station_id")}))
    # One trip has another fare; one of its places is stored three times.
    _replace(new, "fact_taxi_trips", lambda rows: rows.withColumn("id", F.col("id") + 5).withColumn(
        "trip_cost_fare", F.when(F.col("city_id") == 1, F.lit(6).cast("decimal(18,4)")).otherwise(F.col("trip_cost_fare"))))
    _replace(new, "fact_taxi_trip_locations", lambda rows: (
        rows.unionByName(rows.where("city_id = 1")).unionByName(rows.where("city_id = 1"))
        .withColumn("taxi_trip_id", F.col("taxi_trip_id") + 5)))
    found = _compared(old, new)
    assert found["fact_bike_trips", DAY] == (2, 0, 0)
    assert found["fact_taxi_trips", DAY] == (2, 1, 1)
    assert found["fact_taxi_trip_locations", DAY] == (3, 0, 2)
    assert found["fact_weather", DAY] == (2, 0, 0)


def test_locations_of_both_warehouses_meet_their_trips_in_one_join(spark):
    old, new = jobs.new_warehouse(spark), jobs.new_warehouse(spark)
    for wh, trip_city in ((old, 1), (new, 2)):
        # Trip 7 is stored twice and is another trip in each warehouse; no trip has the id 8 or NULL.
        for table, rows in (("fact_taxi_trips", [{"id": 7, "city_id": c, "staging_record_id": 1} for c in (trip_city, 3)]),
                            ("fact_taxi_trip_locations", [{"taxi_trip_id": t} for t in (7, 8, None)])):
            stored = spark.createDataFrame([row | {"date_id": DAY} for row in rows], wh.schema_of(table))
            wh.replace_days(table, stored, DAY, DAY)
    assert _compared(old, new)["fact_taxi_trip_locations", DAY] == (2, 1, 1)
    plan = compare_warehouses(old, new)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join LeftOuter" in line and "taxi_trip_id" in line for line in plan.splitlines()) == 1


def test_counts_add_up_to_both_tables(spark, data_dir):
    feeds = jobs.Feeds.from_folder(spark, f"{data_dir}/odd")
    part = jobs.Feeds({name: rows.where("record_id % 5 > 0") for name, rows in feeds.frames.items()})
    old, new = _load(spark, part), _load(spark, feeds)
    found = _compared(old, new)
    for wh, side in ((old, 1), (new, 2)):
        for table in FACT_TABLES:
            stored = Counter(r[0] for r in wh.read(table).select("date_id").collect())
            assert stored == Counter({day: r[0] + r[side] for (t, day), r in found.items() if t == table})
