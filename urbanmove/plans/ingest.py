"""Landing and staging entry points, and the whole extract-to-warehouse job.

Landing writes under ``{shared}/landing-*`` and staging into a fresh
warehouse under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from urbanmove.plans.jobs import Feeds, audit_counts, load_days, load_dimensions, new_warehouse
from urbanmove.sources import feeds as fd
from urbanmove.sources.landing import (land_csv, landing_folder, month_rows, newest_snapshot_rows,
                                       read_landed, weather_rows)
from urbanmove.sources.staging import stage_folder
from urbanmove.workspace import new_run_folder

WEATHER_LOCATIONS = ("washington-dc", "new-york")


def land_month(spark: SparkSession, source_dir: str, feed: fd.Feed, root: str,
               year: int = 2017, month: int = 1) -> str:
    """Land one month of ``feed`` under ``root``; return the folder."""
    folder = landing_folder(root, feed, year, month)
    land_csv(month_rows(Feeds.from_folder(spark, source_dir)[feed.name], feed, year, month),
             feed, folder)
    return folder


def land_weather(spark: SparkSession, source_dir: str, root: str, first: str = "2017-01-01",
                 last: str = "2017-01-03", locations=WEATHER_LOCATIONS) -> str:
    """Land the listed locations' readings of ``first``..``last`` under ``root``."""
    d = dt.date.fromisoformat(first)
    folder = landing_folder(root, fd.WEATHER, d.year, d.month)
    land_csv(weather_rows(Feeds.from_folder(spark, source_dir)["weather_hist"], first, last,
                          locations), fd.WEATHER, folder)
    return folder


def land_station_snapshot(spark: SparkSession, source_dir: str, root: str,
                          snapshot_date: str | None = None) -> str:
    """Land one DC station snapshot (default the newest) under ``root``."""
    folder = landing_folder(root, fd.DC_STATIONS)
    rows = newest_snapshot_rows(Feeds.from_folder(spark, source_dir)["dc_bike_stations"],
                                snapshot_date)
    land_csv(rows, fd.DC_STATIONS, folder)
    return folder


def _landed(spark: SparkSession, feed: fd.Feed, folder: str) -> DataFrame:
    return read_landed(spark, feed, folder)


def land_dc_taxi_month(spark: SparkSession, source_dir: str, year=2017, month=1) -> DataFrame:
    root = new_run_folder(spark, "landing")
    return _landed(spark, fd.DC_TAXI, land_month(spark, source_dir, fd.DC_TAXI, root, year, month))


def land_ny_taxi_month(spark: SparkSession, source_dir: str, year=2017, month=1) -> DataFrame:
    root = new_run_folder(spark, "landing")
    return _landed(spark, fd.NY_TAXI, land_month(spark, source_dir, fd.NY_TAXI, root, year, month))


def land_dc_bike_month(spark: SparkSession, source_dir: str, year=2017, month=1) -> DataFrame:
    root = new_run_folder(spark, "landing")
    return _landed(spark, fd.DC_BIKE, land_month(spark, source_dir, fd.DC_BIKE, root, year, month))


def land_ny_bike_month(spark: SparkSession, source_dir: str, year=2017, month=1) -> DataFrame:
    root = new_run_folder(spark, "landing")
    return _landed(spark, fd.NY_BIKE, land_month(spark, source_dir, fd.NY_BIKE, root, year, month))


def land_weather_range(spark: SparkSession, source_dir: str, first="2017-01-01",
                       last="2017-01-03", locations=WEATHER_LOCATIONS) -> DataFrame:
    root = new_run_folder(spark, "landing")
    return _landed(spark, fd.WEATHER, land_weather(spark, source_dir, root, first, last,
                                                   locations))


def land_dc_station_snapshot(spark: SparkSession, source_dir: str,
                             snapshot_date: str | None = None) -> DataFrame:
    root = new_run_folder(spark, "landing")
    return _landed(spark, fd.DC_STATIONS,
                   land_station_snapshot(spark, source_dir, root, snapshot_date))


def _stage(spark: SparkSession, feed: fd.Feed, folder: str, encoding: str = "UTF-8") -> DataFrame:
    wh = new_warehouse(spark)
    stage_folder(wh, feed, folder, encoding)
    return wh.read(feed.name)


def stage_dc_taxi(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_folder(spark, "landing")
    return _stage(spark, fd.DC_TAXI, land_month(spark, source_dir, fd.DC_TAXI, root))


def stage_ny_taxi(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_folder(spark, "landing")
    return _stage(spark, fd.NY_TAXI, land_month(spark, source_dir, fd.NY_TAXI, root))


def stage_dc_bike(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_folder(spark, "landing")
    return _stage(spark, fd.DC_BIKE, land_month(spark, source_dir, fd.DC_BIKE, root))


def stage_ny_bike(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_folder(spark, "landing")
    return _stage(spark, fd.NY_BIKE, land_month(spark, source_dir, fd.NY_BIKE, root))


def stage_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_folder(spark, "landing")
    return _stage(spark, fd.WEATHER, land_weather(spark, source_dir, root))


def stage_dc_stations(spark: SparkSession, source_dir: str, encoding: str = "UTF-8") -> DataFrame:
    root = new_run_folder(spark, "landing")
    return _stage(spark, fd.DC_STATIONS, land_station_snapshot(spark, source_dir, root), encoding)


def run_end_to_end(spark: SparkSession, source_dir: str, year: int = 2017, month: int = 1,
                   day: str = "2017-01-15") -> DataFrame:
    """Land a month of every feed (weather for its first three days, the
    newest station snapshot), stage the landed folders into an empty
    warehouse, load ``day`` and return the 11 row counts."""
    root = new_run_folder(spark, "landing")
    wh = new_warehouse(spark)
    for feed in fd.TRIP_FEEDS:
        stage_folder(wh, feed, land_month(spark, source_dir, feed, root, year, month))
    first = dt.date(year, month, 1)
    stage_folder(wh, fd.WEATHER, land_weather(spark, source_dir, root, first.isoformat(),
                                              (first + dt.timedelta(days=2)).isoformat()))
    stage_folder(wh, fd.DC_STATIONS, land_station_snapshot(spark, source_dir, root))
    staged = Feeds.from_warehouse(wh)
    load_dimensions(wh)
    load_days(wh, staged, day, day)
    return audit_counts(wh, staged)
