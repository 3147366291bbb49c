"""Conforming staged feeds into fact rows for a range of event dates.

Every builder takes staged rows and an inclusive date range and returns the
rows of every day in it at once; a one-day load is the range ``[D, D]``.
Rows of a day are those whose event time falls on it.  Within the range,
rows equal in every payload column collapse to the highest ``record_id``
(the payload holds the event time, so this equals a per-day collapse).  When
the staged table carries the ``event_date`` partition column, the day filter
prunes partitions before anything is parsed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanmove.functions.geo import great_circle_km
from urbanmove.functions.numbers import (as_double, integer_id, measure, miles_to_km,
                                         whole_count)
from urbanmove.functions.times import (elapsed_seconds, event_time, parse_local_time, text_in_days)
from urbanmove.operators.dedup import latest_per_key
from urbanmove.operators.lookup import city_of_location, city_of_source
from urbanmove.operators.sizing import broadcast_within
from urbanmove.operators.stations import name_segments, validity_ranges
from urbanmove.sources import feeds as fd

TAXI_COLUMNS = [
    "date_id", "hour_id", "city_id", "trip_passengers", "trip_distance", "trip_duration",
    "trip_cost_fare", "trip_cost_tip", "trip_cost_total", "pickup_latitude",
    "pickup_longitude", "dropoff_latitude", "dropoff_longitude", "staging_record_id",
]
# More than the largest city id.
CITY_SLOTS = 1000
BIKE_COLUMNS = [
    "date_id", "hour_id", "city_id", "start_object_id", "end_object_id", "start_station_id",
    "end_station_id", "trip_distance", "trip_duration", "staging_record_id",
]


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def rows_in_days(staged: DataFrame, feed: fd.Feed, first, last) -> DataFrame:
    """Staged rows whose event time falls on ``first``..``last``, with ``event_ts``."""
    lo = F.lit(as_date(first).isoformat()).cast("date")
    hi = F.lit(as_date(last).isoformat()).cast("date")
    df = staged
    if "event_date" in staged.columns:
        df = df.where(F.col("event_date").between(lo, hi))
    else:
        # "~" sorts after all times of the last day, which may be the last that dates can hold.
        df = df.where(text_in_days(feed, as_date(first).isoformat(), as_date(last).isoformat() + "~"))
    return (df.withColumn("event_ts", event_time(feed))
            .where(F.col("event_ts").cast("date").between(lo, hi)))


def trips_of_days(staged: DataFrame, feed: fd.Feed, first, last) -> DataFrame:
    """One row per distinct payload of the range, with the ``record_id`` and the
    ``city_id`` of its latest copy.

    Both are packed into one number, so that Spark can find the latest copy by a
    hash aggregate, which combines copies before the shuffle and sorts nothing.
    """
    city = F.coalesce(city_of_source(F.col("source_system")), F.lit(0))
    latest = F.max(F.col("record_id") * CITY_SLOTS + city).alias("latest")
    city_id = F.nullif(F.col("latest") % CITY_SLOTS, F.lit(0)).cast("int")
    return (rows_in_days(staged, feed, first, last).groupBy(*feed.columns, "event_ts").agg(latest)
            .withColumns({"record_id": F.expr(f"latest DIV {CITY_SLOTS}"), "city_id": city_id}).drop("latest"))


def _keys() -> list[Column]:
    return [F.col("event_ts").cast("date").alias("date_id"),
            F.hour("event_ts").alias("hour_id"), F.col("city_id")]


def conform_dc_taxi(staged: DataFrame, first, last) -> DataFrame:
    """DC taxi trips: straight-line km between block centroids, no passengers."""
    t = trips_of_days(staged, fd.DC_TAXI, first, last)
    end = parse_local_time(F.col("destinationdatetime_tr"), fd.MDY_MINUTES)
    plat, plon = as_double(F.col("origin_block_latitude")), as_double(F.col("origin_block_longitude"))
    dlat = as_double(F.col("destination_block_latitude"))
    dlon = as_double(F.col("destination_block_longitude"))
    return t.select(
        *_keys(),
        F.lit(None).cast("int").alias("trip_passengers"),
        great_circle_km(plat, plon, dlat, dlon).alias("trip_distance"),
        elapsed_seconds(F.col("event_ts"), end).cast("decimal(18,4)").alias("trip_duration"),
        measure(F.col("fareamount")).alias("trip_cost_fare"),
        measure(F.col("gratuityamount")).alias("trip_cost_tip"),
        measure(F.col("totalamount")).alias("trip_cost_total"),
        plat.alias("pickup_latitude"), plon.alias("pickup_longitude"),
        dlat.alias("dropoff_latitude"), dlon.alias("dropoff_longitude"),
        F.col("record_id").alias("staging_record_id"))


def conform_ny_taxi(staged: DataFrame, first, last) -> DataFrame:
    """NY taxi trips: reported miles in km, guarded passenger counts."""
    t = trips_of_days(staged, fd.NY_TAXI, first, last)
    end = parse_local_time(F.col("dropoff_datetime"), fd.ISO)
    return t.select(
        *_keys(),
        whole_count(F.col("passenger_count")).alias("trip_passengers"),
        miles_to_km(F.col("trip_distance")).alias("trip_distance"),
        elapsed_seconds(F.col("event_ts"), end).cast("decimal(18,4)").alias("trip_duration"),
        measure(F.col("fare_amount")).alias("trip_cost_fare"),
        measure(F.col("tip_amount")).alias("trip_cost_tip"),
        measure(F.col("total_amount")).alias("trip_cost_total"),
        as_double(F.col("pickup_latitude")).alias("pickup_latitude"),
        as_double(F.col("pickup_longitude")).alias("pickup_longitude"),
        as_double(F.col("dropoff_latitude")).alias("dropoff_latitude"),
        as_double(F.col("dropoff_longitude")).alias("dropoff_longitude"),
        F.col("record_id").alias("staging_record_id"))


def _station_side(versions: DataFrame, role: str) -> DataFrame:
    return versions.select(*[F.col(c).alias(f"{role}_{c}") for c in versions.columns])


def _in_range(day: Column, lo: Column, hi: Column) -> Column:
    return (lo.isNull() | (lo <= day)) & (hi.isNull() | (hi >= day))


def match_dc_stations(trips: DataFrame, dim: DataFrame,
                      first_covers_earlier: bool = True) -> DataFrame:
    """Left-match both ends of DC trips to station versions by exact name.

    Adds ``start_*``/``end_*`` version columns, NULL where no version of that
    name is valid on the trip's day.  The resolved name table is
    dimension-sized and broadcast behind a row-count check on ``dim``, which
    callers pass materialised so the count reads only file metadata.
    """
    # Each version adds at most two range bounds, so pieces <= 2 x versions.
    segs = broadcast_within(name_segments(dim, fd.DC_BIKE.source_id, first_covers_earlier).select(
        "name", "seg_from", "seg_to", "id", "source_system_object_id", "latitude", "longitude"),
        2 * dim.count())
    day = F.col("event_ts").cast("date")
    out = trips
    for role, col in (("start", "start_station"), ("end", "end_station")):
        s = _station_side(segs, role)
        cond = ((F.col(col) == s[f"{role}_name"])
                & (s[f"{role}_seg_from"] <= day) & (s[f"{role}_seg_to"] >= day))
        out = out.join(s, cond, "left")
    return out


def match_ny_stations(trips: DataFrame, dim: DataFrame,
                      first_covers_earlier: bool = True) -> DataFrame:
    """Left-match both ends of NY trips to the NY version valid on the trip's day."""
    ranges = broadcast_within(
        validity_ranges(dim.where(F.col("source_system_id") == fd.NY_BIKE.source_id),
                        first_covers_earlier)
        .select("id", "source_system_object_id", "latitude", "longitude", "valid_from",
                "valid_to"), dim.count())
    day = F.col("event_ts").cast("date")
    out = trips
    for role in ("start", "end"):
        s = _station_side(ranges, role)
        oid = integer_id(F.col(f"{role}_station_id"))
        cond = ((oid == s[f"{role}_source_system_object_id"])
                & _in_range(day, s[f"{role}_valid_from"], s[f"{role}_valid_to"]))
        out = out.join(s, cond, "left")
    return out


def _bike_select(matched: DataFrame, duration_col: str, ended_at: Column) -> DataFrame:
    return matched.select(
        *_keys(),
        F.col("start_source_system_object_id").alias("start_object_id"),
        F.col("end_source_system_object_id").alias("end_object_id"),
        F.col("start_id").alias("start_station_id"),
        F.col("end_id").alias("end_station_id"),
        great_circle_km(F.col("start_latitude"), F.col("start_longitude"),
                        F.col("end_latitude"), F.col("end_longitude")).alias("trip_distance"),
        measure(F.col(duration_col)).alias("trip_duration"),
        ended_at.alias("ended_at"),
        F.col("record_id").alias("staging_record_id"))


def _both_matched() -> Column:
    return F.col("start_id").isNotNull() & F.col("end_id").isNotNull()


def conform_dc_bike(staged: DataFrame, dim: DataFrame, first, last,
                    first_covers_earlier: bool = True) -> DataFrame:
    """DC bike trips matched to station versions by name; unmatched trips drop."""
    m = match_dc_stations(trips_of_days(staged, fd.DC_BIKE, first, last), dim,
                          first_covers_earlier)
    return _bike_select(m.where(_both_matched()), "duration",
                        parse_local_time(F.col("end_date"), fd.DC_BIKE.time_layout))


def conform_ny_bike(staged: DataFrame, dim: DataFrame, first, last,
                    first_covers_earlier: bool = True) -> DataFrame:
    """NY bike trips matched to station versions by id; unmatched trips drop."""
    m = match_ny_stations(trips_of_days(staged, fd.NY_BIKE, first, last), dim,
                          first_covers_earlier)
    return _bike_select(m.where(_both_matched()), "tripduration",
                        parse_local_time(F.col("stoptime"), fd.NY_BIKE.time_layout))


def _missing_end() -> Column:
    s, e = F.col("start_id").isNull(), F.col("end_id").isNull()
    return F.when(s & e, "both").when(s, "start").when(e, "end")


def unmatched_bike_trips(dc: DataFrame, ny: DataFrame, dim: DataFrame, first, last) -> DataFrame:
    """Deduplicated bike trips the fact load drops, naming the unmatched ends."""
    parts = []
    for feed, staged, match in ((fd.DC_BIKE, dc, match_dc_stations),
                                (fd.NY_BIKE, ny, match_ny_stations)):
        m = match(trips_of_days(staged, feed, first, last), dim)
        parts.append(m.where(~_both_matched()).select(
            "city_id",
            F.col("record_id").alias("staging_record_id"),
            F.col("event_ts").cast("date").alias("date_id"),
            _missing_end().alias("missing")))
    return parts[0].unionByName(parts[1])


def latest_weather(staged: DataFrame) -> DataFrame:
    """The highest-``record_id`` reading per exact (location, date_time) text."""
    return latest_per_key(staged, ["location", "date_time"])


def conform_weather(staged: DataFrame, first, last) -> DataFrame:
    """Weather readings of the range, latest correction per location and hour."""
    r = latest_weather(rows_in_days(staged, fd.WEATHER, first, last))
    return r.select(
        F.col("event_ts").cast("date").alias("date_id"),
        F.hour("event_ts").alias("hour_id"),
        city_of_location(F.col("location")).alias("city_id"),
        *[measure(F.col(m)).alias(m) for m in fd.WEATHER_MEASURES],
        F.col("record_id").alias("staging_record_id"))
