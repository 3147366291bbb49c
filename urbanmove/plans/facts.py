"""Fact rows for a range of days, and their loads into the warehouse.

Fact ids come from lineage (``record_id * 1000 + feed source id``), so a
reload of unchanged input reproduces them and no shuffle or global window is
needed to number rows.  A taxi location row shares its trip's id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanmove.functions.numbers import COORDINATE
from urbanmove.operators.keys import fact_id
from urbanmove.plans.conform import (conform_dc_bike, conform_dc_taxi, conform_ny_bike,
                                     conform_ny_taxi, conform_weather)
from urbanmove.sources import feeds as fd
from urbanmove.workspace import written_once


def taxi_trips(dc_taxi: DataFrame, ny_taxi: DataFrame, first, last) -> DataFrame:
    """Conformed DC and NY taxi trips of the range with fact ids and coordinates."""
    dc = conform_dc_taxi(dc_taxi, first, last).withColumn(
        "id", fact_id(F.col("staging_record_id"), fd.DC_TAXI.source_id))
    ny = conform_ny_taxi(ny_taxi, first, last).withColumn(
        "id", fact_id(F.col("staging_record_id"), fd.NY_TAXI.source_id))
    return dc.unionByName(ny)


def taxi_locations(trips: DataFrame) -> DataFrame:
    """One location row per taxi trip, coordinates as decimal(9,6), even when all
    NULL; a coordinate too large to store is NULL."""
    return trips.select(
        F.col("id"), F.col("id").alias("taxi_trip_id"), "city_id", "staging_record_id",
        "date_id",
        *[F.col(c).try_cast(COORDINATE).alias(c) for c in
          ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")])


def bike_trips(dc_bike: DataFrame, ny_bike: DataFrame, dim: DataFrame, first, last,
               first_covers_earlier: bool = False) -> DataFrame:
    """Conformed DC and NY bike trips of the range with fact ids.

    By default a trip sees the station versions that had started by its day, so
    any number of days loaded together gives what loading day by day gives.
    """
    dc = conform_dc_bike(dc_bike, dim, first, last, first_covers_earlier).withColumn(
        "id", fact_id(F.col("staging_record_id"), fd.DC_BIKE.source_id))
    ny = conform_ny_bike(ny_bike, dim, first, last, first_covers_earlier).withColumn(
        "id", fact_id(F.col("staging_record_id"), fd.NY_BIKE.source_id))
    return dc.unionByName(ny)


def weather_readings(weather: DataFrame, first, last) -> DataFrame:
    """Weather facts of the range, one per location and hour, with fact ids."""
    return conform_weather(weather, first, last).withColumn(
        "id", fact_id(F.col("staging_record_id"), fd.WEATHER.source_id))


def _on(rows: DataFrame, only: Collection[dt.date] | None) -> DataFrame:
    return rows if only is None else rows.where(F.col("date_id").isin(*only))


def load_taxi_days(wh, dc_taxi: DataFrame, ny_taxi: DataFrame, first, last,
                   only: Collection[dt.date] | None = None) -> None:
    """Replace the range's taxi facts and their location rows, or those of the
    range's days in ``only``.

    Trips are conformed once and feed both writes; the location partitions of
    the same days are replaced, which removes the children of earlier trips.
    """
    with written_once(_on(taxi_trips(dc_taxi, ny_taxi, first, last), only), "taxi-trips") as trips:
        wh.replace_days("fact_taxi_trips", trips, first, last, only)
        wh.replace_days("fact_taxi_trip_locations", taxi_locations(trips), first, last, only)


def load_bike_days(wh, dc_bike: DataFrame, ny_bike: DataFrame, dim: DataFrame,
                   first, last, first_covers_earlier: bool = False,
                   only: Collection[dt.date] | None = None) -> None:
    trips = bike_trips(dc_bike, ny_bike, dim, first, last, first_covers_earlier)
    wh.replace_days("fact_bike_trips", _on(trips, only), first, last, only)


def load_weather_days(wh, weather: DataFrame, first, last, only: Collection[dt.date] | None = None) -> None:
    wh.replace_days("fact_weather", _on(weather_readings(weather, first, last), only), first, last, only)
