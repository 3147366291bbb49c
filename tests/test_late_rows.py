"""Late rows and what became of staged ones, on the made-up days of ``small_city`` and on sample feeds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.small_city import write_city
from urbanmove.operators.dedup import payload_digest, payload_groups
from urbanmove.plans import jobs, late_rows
from urbanmove.plans.warehouse import FACT_TABLES

FIRST, LAST = jobs.QUARTER_FIRST, jobs.QUARTER_LAST


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("late-city"))
    write_city(spark, folder)
    return folder


def _staged_before(feeds: jobs.Feeds, cutoff: str) -> jobs.Feeds:
    return jobs.Feeds({name: rows.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp"))
                       for name, rows in feeds.frames.items()})


def _refreshed(spark, feeds: jobs.Feeds, cutoff: str):
    """A warehouse loaded in two steps, the days of the second, and the files of the first."""
    wh = jobs.new_warehouse(spark)
    jobs.load_days(wh, _staged_before(feeds, cutoff), FIRST, LAST)
    files = {t: set(_files(wh, t)) for t in FACT_TABLES}
    return wh, late_rows.refresh_after_late_rows(wh, feeds, cutoff, FIRST, LAST), files


def _files(wh, table: str):
    for folder, _, names in os.walk(wh.path(table).removeprefix("file:")):
        yield from (os.path.join(folder, n) for n in names if n.endswith(".parquet"))


def _rows(wh, table: str) -> list:
    return sorted(wh.read(table).collect(), key=str)


def test_every_staged_row_has_one_outcome(spark, city):
    found = late_rows.account_for_staged_rows_report(spark, city).collect()
    assert {(r.feed, r.record_id): (r.outcome, r.replaced_by) for r in found if r.outcome != "loaded"} == {
        ("dc_taxi", 2): ("unreadable", None), ("dc_bike", 2): ("no_station", None),
        ("dc_bike", 4): ("unreadable", None), ("ny_taxi", 1): ("replaced", 2), ("ny_bike", 1): ("replaced", 2),
        ("ny_bike", 3): ("no_station", None), ("weather_hist", 2): ("replaced", 3)}
    assert len(found) == 15


def test_days_before_and_after_late_rows(spark, city):
    found = late_rows.refresh_after_late_rows_report(spark, city, cutoff="2017-02-03 00:00:00+00:00").collect()
    new_year, february = dt.date(2017, 1, 1), dt.date(2017, 2, 2)
    assert {(r.table_name, r.date_id): (r.rows_before, r.rows_after) for r in found} == {
        ("fact_taxi_trips", new_year): (0, 3), ("fact_taxi_trip_locations", new_year): (0, 3),
        ("fact_bike_trips", new_year): (0, 2), ("fact_bike_trips", february): (0, 1), ("fact_weather", new_year): (0, 2)}


def test_a_late_station_name_reloads_the_days_of_its_trips(spark, city):
    staged = jobs.Feeds.from_folder(spark, city)
    early = F.lit("2017-01-10 00:00:00+00:00").cast("timestamp")
    feeds = jobs.Feeds({name: rows if name == "dc_bike_stations" else rows.withColumn("ingested_at", early)
                        for name, rows in staged.frames.items()})
    wh, days, _ = _refreshed(spark, feeds, "2017-01-31 00:00:00+00:00")
    assert {t: d for t, d in days.items() if d} == {"fact_bike_trips": {dt.date(2017, 2, 2)}}
    assert [(r.date_id.month, r.staging_record_id) for r in _rows(wh, "fact_bike_trips")] == [(1, 1), (1, 2), (2, 3)]


def test_refreshed_facts_equal_a_full_load_and_other_days_stay(spark, data_dir):
    feeds = jobs.Feeds.from_folder(spark, f"{data_dir}/sf0.001")
    wh, days, before = _refreshed(spark, feeds, "2017-04-10 00:00:00+00:00")
    whole = jobs.new_warehouse(spark)
    jobs.load_days(whole, feeds, FIRST, LAST)
    for table in FACT_TABLES:
        assert _rows(wh, table) == _rows(whole, table)
        gone = before[table] - set(_files(wh, table))
        assert {f.split("date_id=")[1][:10] for f in gone} <= {d.isoformat() for d in days[table]}
    assert 0 < len(days["fact_taxi_trips"]) < 90


def test_copies_are_found_without_shuffling_their_payload(spark, city):
    plan = late_rows.account_for_staged_rows_report(spark, city)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not [line for line in shuffled if "fareamount" in line or "fare_amount" in line]


def test_copies_are_equal_in_every_column(spark):
    """Made-up rows: 1 and 4 are equal, all others differ in a NULL, an empty text or where a text stands."""
    rows = [(1, "a", None, "b"), (2, None, "a", "b"), (3, "a", "", "b"), (4, "a", None, "b"), (5, "a", "b", None),
            (6, "ab", None, ""), (7, None, None, None), (8, "-", "a", "b"), (9, "a1:b", None, None)]
    staged = spark.createDataFrame(rows, "record_id long, x string, y string, z string")
    found = payload_groups(staged.withColumn("payload", payload_digest(["x", "y", "z"])), ["payload"]).collect()
    assert sorted((r.record_id, r.copies) for r in found) == [(n, 2 if n == 4 else 1) for n in range(2, 10)]


def test_late_rows_are_searched_once(spark, city, monkeypatch):
    searches, search = [], late_rows.late_days
    monkeypatch.setattr(late_rows, "late_days", lambda *args: searches.append(search(*args)) or searches[-1])
    late_rows.refresh_after_late_rows_report(spark, city, cutoff="2017-02-03 00:00:00+00:00")
    plan, = [s._jdf.queryExecution().executedPlan().toString() for s in searches]
    assert plan.count("FileScan") == 5
