"""Loads and reports over hand-written feeds with the expected rows written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from urbanmove.operators import stations as st
from urbanmove.plans import facts, jobs, loads, models, profiling, reports, trips
from urbanmove.plans.warehouse import Warehouse
from urbanmove.sources import feeds as fd
from urbanmove.sources.delivered import read_delivered
from urbanmove.sources.landing import NULL_MARK, land_csv, read_landed
from urbanmove.workspace import new_run_folder

JAN = [dt.datetime(2017, 1, d, 6, tzinfo=dt.timezone.utc) for d in range(1, 32)]


def staged(spark, feed: fd.Feed, *rows: dict):
    """Staged rows numbered from 1; payload columns that are not given are NULL."""
    columns = "record_id bigint, ingested_at timestamp, source_system string, " + ", ".join(
        f"{c} string" for c in feed.columns)
    return spark.createDataFrame(
        [(n, r.get("ingested_at", JAN[20]), feed.source_system, *(r.get(c) for c in feed.columns))
         for n, r in enumerate(rows, start=1)], columns)


def dc_trip(start: str, end: str, a: str, b: str) -> dict:
    return {"start_date": start, "end_date": end, "start_station": a, "end_station": b, "duration": "60"}


@pytest.fixture(scope="module")
def feeds(spark) -> jobs.Feeds:
    """Station A is known from 1 January, B only from 5 January."""
    stations = [{"objectid": i, "name": n, "latitude": "38.9", "longitude": "-77.0", "ingested_at": JAN[day]}
                for i, n, day in (("1", "A", 0), ("2", "B", 4))]
    rides = [dc_trip(f"2017-01-{d:02d} 08:50", f"2017-01-{d:02d} 09:40", "A", "B" if d > 1 else "A")
             for d in range(1, 9)]
    taxi = [{"origindatetime_tr": "01-03-2017 10:05", "destinationdatetime_tr": "01-03-2017 10:15",
             "origin_block_latitude": lat, "origin_block_longitude": "-77.036500", "fareamount": "5"}
            for lat in ("4073.5", "38.900000", "38.909999", None)]
    frames = {"dc_bike": staged(spark, fd.DC_BIKE, *rides), "dc_taxi": staged(spark, fd.DC_TAXI, *taxi),
              "dc_bike_stations": staged(spark, fd.FEEDS["dc_bike_stations"], *stations)}
    return jobs.Feeds({name: frames.get(name) or staged(spark, feed, {}).limit(0)
                       for name, feed in fd.FEEDS.items()})


@pytest.mark.parametrize("days", [1, 3, 31])
def test_facts_do_not_depend_on_the_days_loaded_together(spark, feeds, days):
    wh = jobs.new_warehouse(spark)
    jobs.load_days_resumable(wh, feeds, "2017-01-01", "2017-01-08", f"by-{days}", batch_days=days)
    found = sorted(str(r["date_id"]) for r in wh.read("fact_bike_trips").collect())
    # Trips to B before it was known have no station.
    assert found == [f"2017-01-0{d}" for d in (1, 5, 6, 7, 8)]


def test_reloading_a_day_leaves_its_neighbours(spark, feeds):
    wh = jobs.new_warehouse(spark)
    jobs.load_days(wh, feeds, "2017-01-05", "2017-01-07")
    none = jobs.Feeds(feeds.frames | {"dc_bike": feeds["dc_bike"].limit(0)})
    jobs.load_days(wh, none, "2017-01-06", "2017-01-06")
    assert sorted(r["date_id"].day for r in wh.read("fact_bike_trips").collect()) == [5, 7]


def test_coordinates_too_large_to_store_are_null(spark, feeds):
    wh = jobs.new_warehouse(spark)
    facts.load_taxi_days(wh, feeds["dc_taxi"], feeds["ny_taxi"], "2017-01-03", "2017-01-03")
    found = {r["staging_record_id"]: r["pickup_latitude"] for r in wh.read("fact_taxi_trip_locations").collect()}
    assert found == {1: None, 2: Decimal("38.9"), 3: Decimal("38.909999"), 4: None}


def quarter(feeds: jobs.Feeds) -> reports.QuarterFacts:
    return reports.QuarterFacts(feeds, jobs.QUARTER_FIRST, jobs.QUARTER_LAST)


def test_bikes_arrive_in_the_hour_their_trip_ends(feeds):
    q = quarter(feeds)
    hourly = reports.station_hourly_net_flow(q.bike, q.stations)
    found = {(r["source_system_object_id"], r["hour_id"]): (r["departures"], r["arrivals"])
             for r in hourly.where("date_id = '2017-01-06'").collect()}
    assert found == {(1, 8): (1, 0), (2, 9): (0, 1)}
    needs = reports.station_rebalancing_needs(hourly, q.first, q.last).where("day(date_id) IN (1, 6)")
    assert {tuple(r)[1:2] + (r["date_id"].day, *tuple(r)[3:]) for r in needs.collect()} == {
        (1, 1, 1, 8, 0), (1, 6, 1, 8, 1), (2, 6, 0, None, -1)}


def test_heatmap_cells_round_down(feeds):
    found = [tuple(r) for r in reports.taxi_zone_heatmap(quarter(feeds).taxi).collect()]
    assert found == [(Decimal("38.90"), Decimal("-77.04"), 10, 2)]


def test_weather_gaps_take_the_nearest_reading(spark):
    weather = staged(spark, fd.WEATHER, *({"location": "x", "date_time": f"2017-01-0{d} {h}:00:00", "tempc": t}
                                          for d, h, t in ((1, "01", "1"), (1, "05", "4"), (1, "05", "5"), (2, "00", None))))
    rows = reports.weather_gap_fill(weather, "2017-01-01 02:00:00", "2017-01-01 06:00:00").collect()
    assert [(r["reading_hour"].hour, r["source_hour"].hour, r["filled"], int(r["tempc"]))
            for r in sorted(rows, key=lambda r: r["reading_hour"])] == [
        (2, 1, True, 1), (3, 1, True, 1), (4, 5, True, 5), (5, 5, False, 5), (6, 5, True, 5)]


def test_trips_without_a_tip_are_predicted_too(spark):
    day = "2017-03-{:02d} 10:00:00".format
    rides = [{"pickup_datetime": day(1 + n % 28), "dropoff_datetime": day(1 + n % 28), "payment_type": "1",
              "fare_amount": str(n % 28), "tip_amount": None if n % 9 == 0 else str(n % 28 / 5), "trip_distance": "1"}
             for n in range(112)]
    ny = staged(spark, fd.NY_TAXI, *(t | {"passenger_count": str(n)} for n, t in enumerate(rides)))
    result = models.taxi_tips(models.card_paid_ny_trips(ny, jobs.QUARTER_FIRST, jobs.QUARTER_LAST))
    assert result.predictions.count() == 44
    # Predictions read the trips that were conformed and written once, not the staged rows again.
    assert result.predictions.inputFiles()


def test_the_latest_trip_of_a_day_describes_a_station(spark):
    def ride(start, end, day=1):
        return {"starttime": f"2017-01-0{day}T10:00:00", "start_station_id": "7", "start_station_name": start,
                "end_station_id": "7", "end_station_name": end}

    trips = staged(spark, fd.NY_BIKE, ride("old", "old"), ride("new", "other"), ride("old", "old", day=2))
    found = st.ny_candidates(trips, "2017-01-01", "2017-01-31")
    assert sorted((str(r["day"]), r["name"]) for r in found.collect()) == [("2017-01-01", "new"), ("2017-01-02", "old")]
    # Equal descriptions are combined before anything is sorted.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Sort" if "Sort" in plan else "Window") < plan.find("HashAggregate")


def test_station_history_reads_each_trip_once(spark, feeds):
    read = spark.sparkContext.accumulator(0)

    def count(name):
        read.add(1)
        return name

    rides = [{"starttime": f"2017-01-0{d}T10:00:00", "start_station_id": "7", "start_station_name": "S"} for d in range(1, 6)]
    counted = F.udf(count).asNondeterministic()(F.col("start_station_name"))
    trips = staged(spark, fd.NY_BIKE, *rides).withColumn("start_station_name", counted)
    history = jobs.station_history(jobs.Feeds(feeds.frames | {"ny_bike": trips}))
    assert history.where("name = 'S'").count() == 1
    assert read.value == len(rides)


def test_numbers_equal_only_if_all_digits_are(spark):
    fares = ["12.5", "12.50", "+012.5", "0.1234567890123", "0.1234567890124", "7", "7.", "70", "-0", "0.0"]
    rows = staged(spark, fd.DC_TAXI, *({"fareamount": f} for f in fares))
    assert {tuple(r) for r in profiling.numeric_near_duplicates(rows).collect()} == {(3, 3, 3), (7, 2, 2), (10, 2, 2)}


def test_landed_text_that_looks_like_a_null_mark(spark):
    folder = new_run_folder(spark, "landed")
    names = ["\\N", None, "", "NULL", "\\"]
    rows = staged(spark, fd.FEEDS["dc_bike_stations"], *({"objectid": str(n), "name": t} for n, t in enumerate(names)))
    land_csv(rows, fd.FEEDS["dc_bike_stations"], folder)
    found = read_landed(spark, fd.FEEDS["dc_bike_stations"], folder, strict=True)
    assert [r["name"] for r in found.orderBy("objectid").collect()] == names
    with pytest.raises(PySparkException, match="marks NULL"):
        land_csv(rows.replace("NULL", NULL_MARK, "name"), fd.FEEDS["dc_bike_stations"], f"{folder}-refused")


def test_bikes_moved_without_a_rider(spark):
    def trip(start, end, a, b, bike="W1"):
        return dc_trip(start, end, "x", "y") | {"start_station_number": a, "end_station_number": b, "bike_number": bike}

    rides = [trip("2017-01-01 08:00", "2017-01-01 08:10", "1", "2"), trip("2017-01-01 09:00", "junk", "2", "3"),
             trip("2017-01-01 10:00", "2017-01-01 10:10", "4", "5"), trip("2017-01-01 10:00", "2017-01-01 10:10", "4", "5"),
             trip("2017-01-01 11:00", "2017-01-01 11:10", None, "6"), trip("2017-01-01 07:00", "2017-01-01 07:10", "9", "9", "W2")]
    found = trips.bike_relocations(staged(spark, fd.DC_BIKE, *rides), fd.DC_BIKE, "bike_number",
                                   "start_station_number", "end_station_number", "end_date").collect()
    assert [tuple(r) for r in found] == [("dc_bike", "W1", 2, 4, "3", "4", None, dt.datetime(2017, 1, 1, 10))]


def test_station_names_are_repaired(spark):
    versions = spark.createDataFrame([(1, "Élm St  & 3rd"), (2, "ÉLM ST & 3RD"), (3, "Oak")],
                                     "source_system_object_id int, name string")
    rides = [dc_trip("2017-01-01 08:00", "", a, b) for a, b in (
        ("élm st & 3rd ", "élm st & 3rd "), ("Oak", "oak\t"), ("Pine", None), ("Pine", "Oak"))]
    found = trips.station_name_repairs(staged(spark, fd.DC_BIKE, *rides), versions).collect()
    assert {tuple(r) for r in found} == {("élm st & 3rd ", 1, 2), ("oak\t", 1, 3), ("Pine", 2, None)}


def test_trip_mart_has_one_row_per_fact(feeds):
    rows = {(r["feed"], r["staging_record_id"]): r for r in trips.trip_mart(quarter(feeds)).collect()}
    assert sorted(rows) == [("dc_bike", n) for n in (1, 5, 6, 7, 8)] + [("dc_taxi", n) for n in (1, 2, 3, 4)]
    ride = rows["dc_bike", 6]
    assert (ride["city"], ride["day_of_week"], ride["start_station"], ride["end_station"]) == ("Washington DC", 4, "A", "B")
    assert ride["trip_cost_total"] is None and rows["dc_taxi", 2]["start_latitude"] == Decimal("38.9")


def test_delivered_files_need_their_columns(spark, tmp_path):
    # A made-up file with headers in another order and case, quoted text and a surplus column.
    (tmp_path / "a.txt").write_text('EXTRA|NAME|OBJECTID|LONGITUDE|LATITUDE\n1|"a|""b"""|7||""\n')
    (tmp_path / "b.txt").write_text("NAME|OBJECTID\nx|1\n")
    (tmp_path / "c.txt").write_text("NAME|OBJECTID|LONGITUDE|LATITUDE\nx|1|2\n")
    found = read_delivered(spark, str(tmp_path / "a.txt"), fd.DC_STATIONS, "|").collect()
    assert [tuple(r) for r in found] == [("7", "", None, 'a|"b"')]
    with pytest.raises(ValueError, match="latitude"):
        read_delivered(spark, str(tmp_path / "b.txt"), fd.DC_STATIONS, "|")
    with pytest.raises(Exception, match="Malformed"):
        read_delivered(spark, str(tmp_path / "c.txt"), fd.DC_STATIONS, "|").collect()


def test_stored_warehouse_answers_queries_only(spark, feeds):
    wh = jobs.new_warehouse(spark)
    jobs.load_dimensions(wh)
    jobs.load_days(wh, feeds, "2017-01-03", "2017-01-03")
    again = Warehouse(spark, wh.root)
    assert [tuple(r) for r in loads.query_warehouse(again, loads.WEEKDAY_FARES).collect()] == [
        ("Washington DC", 1, 4, Decimal(20))]
    with pytest.raises(PySparkException):
        loads.query_warehouse(again, "DROP VIEW dim_city")
