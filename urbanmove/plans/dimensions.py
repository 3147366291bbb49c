"""Date, hour, city and lookup tables; the station dimension's daily load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.functions.calendar import calendar_columns
from urbanmove.operators.lookup import cities_frame, source_systems_frame
from urbanmove.operators.stations import build_history, empty_dimension

CALENDAR_FIRST = dt.date(2016, 1, 1)
CALENDAR_LAST = dt.date(2021, 12, 31)


def calendar_days(spark: SparkSession, first, last) -> DataFrame:
    """One row per day of ``first``..``last`` with its calendar attributes."""
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"),
        F.expr("INTERVAL 1 DAY"))).alias("id"))
    return days.select("id", *calendar_columns(F.col("id")))


def add_missing_days(existing: DataFrame, first=CALENDAR_FIRST, last=CALENDAR_LAST) -> DataFrame:
    """The date dimension with every missing day of the range added."""
    new = calendar_days(existing.sparkSession, first, last).join(existing.select("id"), "id",
                                                                  "left_anti")
    return existing.unionByName(new)


def add_missing_hours(existing: DataFrame) -> DataFrame:
    """The hour dimension with every missing hour 0-23 added."""
    hours = existing.sparkSession.range(24).select(F.col("id").cast("int").alias("id"))
    return existing.unionByName(hours.join(existing.select("id"), "id", "left_anti"))


def city_dimension(spark: SparkSession) -> DataFrame:
    return cities_frame(spark)


def source_systems(spark: SparkSession) -> DataFrame:
    return source_systems_frame(spark)


def load_station_day(stations: DataFrame, trips: DataFrame, day,
                     dim: DataFrame | None = None) -> DataFrame:
    """The station dimension after loading ``day``'s candidates onto ``dim``."""
    base = dim if dim is not None else empty_dimension(stations.sparkSession)
    return build_history(stations, trips, day, day, base)
