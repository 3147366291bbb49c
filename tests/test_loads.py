"""Reads that are pruned, loads that count what they write, and SQL over the warehouse."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.small_city import write_city
from urbanmove.functions.geo import great_circle, register_distance
from urbanmove.plans import conform, jobs, loads
from urbanmove.plans.warehouse import Warehouse
from urbanmove.sources import feeds as fd
from urbanmove.sources.staging import stage_folder
from urbanmove.workspace import new_run_folder


def test_a_days_load_lets_parquet_skip_other_days(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/sf0.001/ny_bike.parquet")
    plan = conform.rows_in_days(trips, fd.NY_BIKE, "2017-01-15", "2017-01-16")._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(starttime,2017-01-15)" in plan


@pytest.mark.parametrize("feed", [fd.NY_TAXI, fd.NY_BIKE, fd.WEATHER, fd.DC_BIKE, fd.DC_TAXI], ids=lambda f: f.name)
def test_pruning_loses_no_row(spark, data_dir, feed):
    for folder in ("odd", "sf0.01"):
        rows = spark.read.parquet(f"{data_dir}/{folder}/{feed.name}.parquet")
        day = conform.event_time(feed).cast("date")
        plain = rows.where(day.between(F.lit(dt.date(2017, 1, 31)), F.lit(dt.date(2017, 2, 1))))
        pruned = conform.rows_in_days(rows, feed, "2017-01-31", "2017-02-01")
        assert sorted(r[0] for r in pruned.select("record_id").collect()) == sorted(
            r[0] for r in plain.select("record_id").collect())


@pytest.mark.parametrize("feed", [fd.NY_TAXI, fd.DC_TAXI], ids=lambda f: f.name)
def test_a_range_may_end_with_the_calendar(spark, feed):
    last = {fd.NY_TAXI: "9999-12-31 23:59:59", fd.DC_TAXI: "12-31-9999 23:59"}[feed]
    rows = spark.createDataFrame([(1, last), (2, "no time"), (3, None)], f"record_id long, {feed.event_column} string")
    for first in (dt.date.min, dt.date.max):
        assert [r["record_id"] for r in conform.rows_in_days(rows, feed, first, dt.date.max).collect()] == [1]


def test_distance_in_sql_equals_the_column_function(spark):
    points = [(0.0, 0.0, 0.0, 180.0), (38.9, -77.0, 40.7, -74.0), (1.0, 2.0, 1.0, 2.0), (None, 0.0, 0.0, 0.0),
              (89.999999, 10.0, 89.999999, 10.000001)]
    register_distance(spark)
    rows = spark.createDataFrame(points, "a double, b double, c double, d double")
    both = [great_circle(*map(F.col, "abcd"), unit) for unit in "KM"]
    for r in rows.select(*both, *(F.expr(f"calculate_distance(a, b, c, d, {u})") for u in ("'K'", "'k'", "NULL"))).collect():
        assert list(r)[2:] == pytest.approx([r[0], r[1], r[1]])


def test_statements_that_write_are_refused(spark, tmp_path):
    write_city(spark, str(tmp_path))
    for statement in ("CREATE TEMPORARY VIEW mine AS SELECT 1", "DROP VIEW dim_city", "SET spark.sql.ansi.enabled=false"):
        with pytest.raises(PySparkException):
            loads.run_query(spark, statement)
    assert loads.run_query(spark, "WITH t AS (SELECT :n AS n) SELECT n + 1 FROM t;", {"n": 2}).first()[0] == 3
    found = loads.sql_distance_function(spark, str(tmp_path)).collect()
    assert {(r["city_id"], r["staging_record_id"], r["km"], r["miles"]) for r in found} == {
        (1, 1, 0.0, 0.0), (2, 2, None, None), (2, 3, None, None)}


def test_loads_report_what_they_staged(spark, tmp_path):
    folder = tmp_path / "taxi"
    folder.mkdir()
    # Made-up trips, one of them without a readable pickup time.
    line = ",".join(["{}"] + ["1"] * (len(fd.NY_TAXI.columns) - 1)).format
    for n, times in enumerate((["2017-01-01 00:00:00", "junk"], ["2017-01-02 00:00:00"])):
        (folder / f"part-{n}.csv").write_text("\n".join([",".join(fd.NY_TAXI.columns), *map(line, times)]) + "\n")
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    first, second = (stage_folder(wh, fd.NY_TAXI, str(folder)) for _ in range(2))
    assert (first.first_id, first.rows, first.unreadable, second.first_id) == (1, 3, 1, 4)
    assert [r[0] for r in wh.read("ny_taxi").orderBy("record_id").select("pickup_datetime").collect()] == [
        "2017-01-01 00:00:00", "junk", "2017-01-02 00:00:00"] * 2


def test_replacing_a_long_range_empties_days_without_rows(spark):
    wh = jobs.new_warehouse(spark)
    days = [dt.date(2016, 1, 1) + dt.timedelta(days=n) for n in range(0, 200, 9)]

    def readings(kept):
        rows = spark.createDataFrame([(n, d) for n, d in enumerate(kept)], "id bigint, date_id date")
        return rows.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in wh.schema_of("fact_weather")
                                  if f.name not in ("id", "date_id")))

    wh.replace_days("fact_weather", readings(days), days[0], days[-1])
    wh.replace_days("fact_weather", readings(days[3:8]), days[2], days[-2])
    stored = sorted(r[0] for r in wh.read("fact_weather").select("date_id").collect())
    assert stored == [*days[:2], *days[3:8], days[-1]]


def test_replacing_days_looks_up_only_days_without_rows(spark, monkeypatch):
    wh, days = jobs.new_warehouse(spark), [dt.date(2017, 1, n) for n in (1, 2, 3)]

    def trips(kept):
        return spark.createDataFrame([{"id": n, "date_id": day} for n, day in enumerate(kept)], wh.schema_of("fact_bike_trips"))

    wh.replace_days("fact_bike_trips", trips(days), days[0], days[-1])
    looked_up, read = [], wh.read
    monkeypatch.setattr(wh, "read", lambda table: looked_up.append(table) or read(table))
    wh.replace_days("fact_bike_trips", trips(days), days[0], days[-1])
    wh.replace_days("fact_bike_trips", trips(days[:1]), days[0], days[-1], only=days[:1])
    assert not looked_up
    wh.replace_days("fact_bike_trips", trips(days[:1]), days[0], days[-1], only=days[:2])
    assert looked_up and sorted(r.date_id for r in read("fact_bike_trips").collect()) == [days[0], days[2]]
