"""Data-quality and profiling reports over the staged feeds.

All of them read the staged tables whole and run as aggregations with
map-side partial aggregation; none moves a group or a table through one task.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.functions.times import elapsed_seconds, event_time, parse_local_time
from urbanmove.operators.dedup import dedup_full_payload, payload_groups
from urbanmove.operators.sizing import broadcast_if_small
from urbanmove.plans.jobs import Feeds
from urbanmove.sources import feeds as fd
from urbanmove.workspace import materialize

log = logging.getLogger(__name__)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def event_times(feeds: Feeds) -> DataFrame:
    """Every staged trip and weather row with its parsed event time and keys."""
    parts = []
    for feed in fd.TIMED_FEEDS:
        ts = event_time(feed)
        parts.append(feeds[feed.name].select(
            F.lit(feed.name).alias("feed"), "record_id", ts.alias("event_ts"),
            ts.cast("date").alias("date_id"), F.hour(ts).alias("hour_id")))
    return _union(parts)


def unreadable_rows(feeds: Feeds) -> DataFrame:
    """Staged rows whose event time cannot be read, with the raw text."""
    parts = []
    for feed in fd.TIMED_FEEDS:
        parts.append(feeds[feed.name].where(event_time(feed).isNull()).select(
            F.lit(feed.name).alias("feed"), "record_id",
            F.col(feed.event_column).alias("raw_value")))
    return _union(parts)


def taxi_durations(feeds: Feeds) -> DataFrame:
    """Whole seconds from start to end of every staged taxi row."""
    spec = ((fd.DC_TAXI, "destinationdatetime_tr", fd.MDY_MINUTES),
            (fd.NY_TAXI, "dropoff_datetime", fd.ISO))
    parts = []
    for feed, end_col, layout in spec:
        parts.append(feeds[feed.name].select(
            F.lit(feed.name).alias("feed"), "record_id",
            elapsed_seconds(event_time(feed), parse_local_time(F.col(end_col), layout))
            .cast("bigint").alias("duration_seconds")))
    return _union(parts)


def late_rows(feeds: Feeds) -> DataFrame:
    """Per feed and event date: rows, rows staged over 24 hours after the
    date's first staged row, and the staging time span.

    The first staging time per (feed, date) is a small aggregate joined back
    by broadcast, so a date holding a large share of rows is never gathered
    into one task; counting is a second partial aggregation.
    """
    rows = _union([feeds[f.name].select(F.lit(f.name).alias("feed"), "ingested_at",
                                        event_time(f).cast("date").alias("event_date"))
                   .where(F.col("event_date").isNotNull()) for f in fd.TIMED_FEEDS])
    firsts = rows.groupBy("feed", "event_date").agg(F.min("ingested_at").alias("first_ingested_at"))
    late = F.col("ingested_at") > F.col("first_ingested_at") + F.expr("INTERVAL 24 HOURS")
    return (rows.join(broadcast_if_small(firsts), ["feed", "event_date"])
            .groupBy("feed", "event_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .withColumn("needs_reload", F.col("late_rows") > 0))


def missing_hours(weather: DataFrame, first_hour: str, last_hour: str) -> DataFrame:
    """Per location seen in the feed, the hours of the range with no readable reading."""
    lo = F.lit(first_hour).cast("timestamp_ntz")
    hi = F.lit(last_hour).cast("timestamp_ntz")
    ts = event_time(fd.WEATHER)
    covered = (weather.select("location", ts.alias("missing_hour"))
               .where(F.col("missing_hour").isNotNull()).distinct())
    hours = (weather.select("location").distinct()
             .select("location", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR")))
                     .alias("missing_hour")))
    return hours.join(covered, ["location", "missing_hour"], "left_anti")


_NUMERIC_DC_TAXI = (
    "fareamount", "gratuityamount", "totalamount", "mileage", "origin_block_latitude",
    "origin_block_longitude", "destination_block_latitude", "destination_block_longitude",
)


def numeric_near_duplicates(dc_taxi: DataFrame) -> DataFrame:
    """Groups of DC taxi rows equal once numbers are read as numbers, holding
    at least two distinct raw payloads."""
    payload = list(fd.DC_TAXI.columns)
    raw = payload_groups(dc_taxi, payload).withColumnRenamed("copies", "rows")

    def normal(c: str):
        if c not in _NUMERIC_DC_TAXI:
            return F.col(c)
        # Without sign +, leading zeros, and zeros that end a fraction.
        short = F.regexp_replace(F.trim(c), r"^(-?)\+?0*(?=[0-9.])", "$1")
        short = F.when(F.contains(short, F.lit(".")), F.regexp_replace(short, r"\.?0*$", "")).otherwise(short)
        short = F.when(short.isin("", "-", "-0"), F.lit("0")).otherwise(short)
        return F.when(F.col(c).rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"), short).otherwise(
            F.concat(F.lit("text:"), F.col(c)))

    normed = raw.select(*[normal(c).alias(f"n_{c}") for c in payload], "record_id", "rows")
    return (normed.groupBy(*[f"n_{c}" for c in payload])
            .agg(F.max("record_id").alias("record_id"),
                 F.count(F.lit(1)).alias("raw_variants"),
                 F.sum("rows").cast("bigint").alias("rows"))
            .where(F.col("raw_variants") >= 2)
            .select("record_id", "raw_variants", "rows"))


def payment_mix(feeds: Feeds) -> DataFrame:
    """Deduplicated taxi trips per feed, start month and raw payment type."""
    parts = []
    for feed, pay in ((fd.DC_TAXI, "paymenttype"), (fd.NY_TAXI, "payment_type")):
        df = feeds[feed.name]
        ts = event_time(feed)
        distinct = df.where(ts.isNotNull()).select(*feed.columns).distinct()
        t = event_time(feed)
        parts.append(distinct.select(F.lit(feed.name).alias("feed"),
                                     F.year(t).alias("year"), F.month(t).alias("month"),
                                     F.col(pay).alias("payment_type")))
    return (_union(parts).groupBy("feed", "year", "month", "payment_type")
            .agg(F.count(F.lit(1)).alias("trips")))


def rider_mix(ny_bike: DataFrame) -> DataFrame:
    """Deduplicated NY bike trips per start month, user type and gender."""
    ts = event_time(fd.NY_BIKE)
    distinct = ny_bike.where(ts.isNotNull()).select(*fd.NY_BIKE.columns).distinct()
    t = event_time(fd.NY_BIKE)
    return (distinct.groupBy(F.year(t).alias("year"), F.month(t).alias("month"),
                             "usertype", "gender")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count("birth_year").alias("with_birth_year")))


def payload_copies(feeds: Feeds) -> DataFrame:
    """Per trip feed and distinct payload: the highest record_id and the copy count."""
    return _union([payload_groups(feeds[f.name], list(f.columns))
                   .select(F.lit(f.name).alias("feed"), "record_id", "copies")
                   for f in fd.TRIP_FEEDS])


# ----- entry points -------------------------------------------------------
def parse_event_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_times(Feeds.from_folder(spark, source_dir))


def quarantine_unreadable_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rows whose event time cannot be read, log their number per feed and return them."""
    found = materialize(unreadable_rows(Feeds.from_folder(spark, source_dir)), "unreadable-rows")
    for row in found.groupBy("feed").count().orderBy("feed").collect():
        log.warning("%s: %d rows without a readable event time", row["feed"], row["count"])
    return found


def taxi_trip_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return taxi_durations(Feeds.from_folder(spark, source_dir))


def late_rows_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_rows(Feeds.from_folder(spark, source_dir))


def missing_weather_hours(spark: SparkSession, source_dir: str,
                          first_hour: str = "2017-01-01 00:00:00",
                          last_hour: str = "2017-03-31 23:00:00") -> DataFrame:
    return missing_hours(Feeds.from_folder(spark, source_dir)["weather_hist"], first_hour,
                         last_hour)


def numeric_near_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return numeric_near_duplicates(Feeds.from_folder(spark, source_dir)["dc_taxi"])


def payment_mix_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_mix(Feeds.from_folder(spark, source_dir))


def rider_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return rider_mix(Feeds.from_folder(spark, source_dir)["ny_bike"])


def dedup_trip_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return payload_copies(Feeds.from_folder(spark, source_dir))
