"""Streams fed in several micro-batches with a restart match their batch results."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tests.small_city import write_city
from urbanmove.operators.dedup import latest_per_key
from urbanmove.plans import conform as cf
from urbanmove.plans import profiling
from urbanmove.plans.jobs import Feeds
from urbanmove.sources import feeds as fd
from urbanmove.streaming import jobs as sj
from urbanmove.streaming.sinks import merge_days, read_days, run_to_end, staged_stream

PARTS = 4


def _split(src_dir: str, name: str, dest: str, parts: int = PARTS) -> list[str]:
    """Write the table as ``parts`` files in record_id order, oldest first."""
    table = pq.read_table(f"{src_dir}/{name}.parquet").sort_by("record_id")
    os.makedirs(f"{dest}/{name}.parquet", exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dest}/{name}.parquet/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory, data_dir):
    dest = str(tmp_path_factory.mktemp("split"))
    for name in ("dc_taxi", "ny_taxi", "ny_bike", "weather_hist", "dc_bike"):
        _split(f"{data_dir}/sf0.01", name, dest)
    return dest


def _stream(spark, split_dir, feed):
    return staged_stream(spark, split_dir, feed.name, sj._staged_schema(feed), files_per_batch=1)


def test_weather_upsert_matches_latest_readings(spark, split_dir, data_dir, tmp_path):
    q = sj.weather_upsert(_stream(spark, split_dir, fd.WEATHER), str(tmp_path / "t"),
                          str(tmp_path / "c"))
    run_to_end(q)
    got = sj.current_weather(spark, str(tmp_path / "t"))
    feeds = Feeds.from_folder(spark, f"{data_dir}/sf0.01")
    want = cf.latest_weather(feeds["weather_hist"]).select(got.columns)
    ok, why = same_rows(_rows(got), _rows(want))
    assert ok, why


def test_taxi_facts_stream_matches_batch_conform(spark, split_dir, data_dir, tmp_path):
    for feed in (fd.DC_TAXI, fd.NY_TAXI):
        run_to_end(sj.taxi_fact_upsert(_stream(spark, split_dir, feed), feed, str(tmp_path / "t"),
                                       str(tmp_path / f"c-{feed.name}")))
    got = sj.current_taxi_facts(spark, str(tmp_path / "t"))
    feeds = Feeds.from_folder(spark, f"{data_dir}/sf0.01")
    want = (cf.conform_dc_taxi(feeds["dc_taxi"], *sj.ALL_DAYS)
            .unionByName(cf.conform_ny_taxi(feeds["ny_taxi"], *sj.ALL_DAYS))
            .select(got.columns))
    ok, why = same_rows(_rows(got), _rows(want))
    assert ok, why


def test_a_later_copy_of_a_taxi_trip_replaces_its_fact_on_any_day(spark, tmp_path):
    write_city(spark, str(tmp_path / "in"))
    table = str(tmp_path / "t")
    trips = spark.read.parquet(str(tmp_path / "in" / "ny_taxi.parquet"))
    folder = str(tmp_path / "more" / "ny_taxi.parquet")
    for batch in range(2):
        again = trips.where("record_id IN (1, 3)").withColumns({
            "record_id": F.col("record_id") + 10 * batch,
            "pickup_datetime": F.when(F.col("record_id") == 3, "9999-12-31 23:30:00").otherwise(F.col("pickup_datetime"))})
        again.coalesce(1).write.mode("append").parquet(folder)
        run_to_end(sj.taxi_fact_upsert(_stream(spark, str(tmp_path / "more"), fd.NY_TAXI), fd.NY_TAXI, table,
                                       str(tmp_path / "c")))
    facts = sj.current_taxi_facts(spark, table).select(F.col("date_id").cast("string"), "staging_record_id")
    assert sorted(_rows(facts)) == [("2017-01-01", 11), ("9999-12-31", 13)]


def test_departures_survive_a_restart(spark, tmp_path, data_dir):
    dest = str(tmp_path / "in")
    paths = _split(f"{data_dir}/sf0.01", "ny_bike", dest)
    held = [p + ".held" for p in paths[2:]]
    for p, h in zip(paths[2:], held):
        os.rename(p, h)
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    run_to_end(sj.hourly_departures(_stream(spark, dest, fd.NY_BIKE), table, ckpt))
    for p, h in zip(paths[2:], held):
        os.rename(h, p)
        os.utime(p, (time.time() + 10, time.time() + 10))
    run_to_end(sj.hourly_departures(_stream(spark, dest, fd.NY_BIKE), table, ckpt))
    got = sj.current_departures(spark, table)
    ny = Feeds.from_folder(spark, f"{data_dir}/sf0.01")["ny_bike"]
    ts = F.col("event_ts")
    want = (ny.withColumn("event_ts", cf.event_time(fd.NY_BIKE))
            .where(ts.isNotNull() & F.col("start_station_id").isNotNull())
            .select(*fd.NY_BIKE.columns, "event_ts").distinct()
            .groupBy("start_station_id",
                     F.timestamp_add("HOUR", F.hour(ts), ts.cast("date").cast("timestamp_ntz"))
                     .alias("window_start"))
            .agg(F.count(F.lit(1)).alias("departures")))
    ok, why = same_rows(_rows(got), _rows(want.select(got.columns)))
    assert ok, why


def test_first_seen_keeps_lowest_record_id(spark, split_dir, data_dir, tmp_path):
    run_to_end(sj.first_seen_trips(_stream(spark, split_dir, fd.NY_BIKE), str(tmp_path / "t"),
                                   str(tmp_path / "c")))
    got = sj.passed_trips(spark, str(tmp_path / "t"))
    ny = Feeds.from_folder(spark, f"{data_dir}/sf0.01")["ny_bike"]
    want = (ny.groupBy(*fd.NY_BIKE.columns).agg(F.min("record_id").alias("record_id"))
            .select("record_id", "starttime"))
    ok, why = same_rows(_rows(got), _rows(want))
    assert ok, why


def test_late_alerts_match_late_row_counts(spark, split_dir, data_dir, tmp_path):
    for feed in (fd.DC_TAXI, fd.NY_TAXI, fd.NY_BIKE, fd.WEATHER, fd.DC_BIKE):
        run_to_end(sj.late_row_alerts(_stream(spark, split_dir, feed), feed, str(tmp_path / "t"),
                                      str(tmp_path / f"c-{feed.name}")))
    got = (sj.raised_alerts(spark, str(tmp_path / "t"))
           .groupBy("feed", "event_date").agg(F.count(F.lit(1)).alias("n")))
    want = (profiling.late_rows(Feeds.from_folder(spark, f"{data_dir}/sf0.01"))
            .where(F.col("late_rows") > 0).select("feed", "event_date",
                                                  F.col("late_rows").alias("n")))
    ok, why = same_rows(_rows(got), _rows(want))
    assert ok, why


def test_malformed_landed_file_is_set_aside_whole(spark, tmp_path):
    watch, table = tmp_path / "landed", str(tmp_path / "t")
    watch.mkdir()
    width = len(fd.NY_TAXI.columns)
    header = ",".join(fd.NY_TAXI.columns)

    def land(name: str, *lines: str) -> None:
        (watch / name).write_text("\n".join([header, *lines]) + "\n")
        landed = time.time() + len(list(watch.iterdir()))
        os.utime(watch / name, (landed, landed))

    def line(pickup: str) -> str:
        return pickup + "," * (width - 1)

    def stage() -> None:
        run_to_end(sj.stage_landing_stream(spark, fd.NY_TAXI, str(watch), table, str(tmp_path / "c")))

    land("z.csv", line("2017-01-01 10:00:00"), line("2017-01-02 10:00:00"))
    land("b.csv", line("2017-01-03 10:00:00"), "cut,short")
    land("a.csv", line("2017-01-04 10:00:00"))
    stage()
    land("c.csv", line("no time"))
    stage()
    staged = sj.staged_by_stream(spark, fd.NY_TAXI, table).orderBy("record_id")
    assert [(r["record_id"], r["pickup_datetime"][:10]) for r in staged.collect()] == [
        (1, "2017-01-01"), (2, "2017-01-02"), (3, "2017-01-04"), (4, "no time")]
    assert [os.path.basename(r[0]) for r in sj.rejected_files(spark, table).collect()] == ["b.csv"]


def test_replayed_batch_changes_nothing(spark, tmp_path):
    """A correction in a later batch replaces a reading, also if its batch runs twice."""
    table = str(tmp_path / "t")

    def batch(*rows):
        return spark.createDataFrame(rows, "day string, place string, id long, value string")

    def merge(rows, n):
        merge_days(rows, table, n, ["day", "place"], "id")

    merge(batch(("2017-01-01", "x", 1, "old"), ("2017-01-02", "x", 2, "kept"), ("none", None, 3, None)), 0)
    for _ in range(2):
        merge(batch(("2017-01-01", "x", 4, "new"), ("2017-01-01", "y", 5, "more")), 1)
    merge(batch(("2017-01-01", "y", 4, "late"),), 2)
    merge(batch(), 3)
    found = read_days(spark, table, "place string, id long, value string, day string")
    assert sorted(map(str, _rows(found.select("day", "id", "value")))) == sorted(map(str, [
        ("2017-01-01", 4, "new"), ("2017-01-01", 5, "more"), ("2017-01-02", 2, "kept"), ("none", 3, None)]))
