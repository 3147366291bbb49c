"""What became of staged rows, and bringing facts up to date after late ones."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.functions.numbers import integer_id
from urbanmove.functions.times import event_time
from urbanmove.operators import stations as st
from urbanmove.operators.dedup import payload_digest, payload_groups
from urbanmove.operators.keys import fact_id
from urbanmove.plans import facts
from urbanmove.plans.jobs import (QUARTER_FIRST, QUARTER_LAST, Feeds, day_counts, load_days, new_warehouse,
                                  station_history)
from urbanmove.plans.reports import QuarterFacts, quarter_facts
from urbanmove.plans.warehouse import Warehouse
from urbanmove.sources import feeds as fd
from urbanmove.workspace import materialize

# The feeds whose rows make each fact table.
SOURCES = {
    "fact_taxi_trips": ("dc_taxi", "ny_taxi"), "fact_taxi_trip_locations": ("dc_taxi", "ny_taxi"),
    "fact_bike_trips": ("dc_bike", "ny_bike"), "fact_weather": ("weather_hist",),
}


def _union(parts) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _in_range(day: Column, first, last) -> Column:
    return day.between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))


def account_for_staged_rows(q: QuarterFacts) -> DataFrame:
    """One ``outcome`` for each staged trip and weather row.

    In this order: ``unreadable`` event time, ``outside`` the range, ``replaced``
    by the later copy ``replaced_by``, ``no_station`` for a bike trip that has no
    fact, else ``loaded``.
    """
    def rows(feed: fd.Feed) -> DataFrame:
        same = ["location", "date_time"] if feed is fd.WEATHER else feed.columns
        # Copies find each other by a digest, so that no payload is shuffled.
        staged = q.feeds[feed.name].select(
            F.lit(feed.name).alias("feed"), "record_id", payload_digest(same).alias("payload"),
            event_time(feed).cast("date").alias("day"), fact_id(F.col("record_id"), feed.source_id).alias("id"))
        # Only repeated rows are looked up, so the many copies of one row never meet in a task.
        copies = (payload_groups(staged, ["payload"]).where("copies > 1")
                  .select("payload", F.col("record_id").alias("latest")))
        return staged.join(copies, "payload", "left").drop("payload")

    bikes = SOURCES["fact_bike_trips"]
    rides = q.bike.select("id", F.lit(True).alias("has_fact"))
    trips = _union(rows(feed) for feed in fd.TIMED_FEEDS if feed.name in bikes).join(rides, "id", "left")
    others = _union(rows(feed) for feed in fd.TIMED_FEEDS if feed.name not in bikes)
    outcome = (F.when(F.col("day").isNull(), "unreadable")
               .when(~_in_range(F.col("day"), q.first, q.last), "outside")
               .when(F.col("latest") > F.col("record_id"), "replaced")
               .when(F.col("feed").isin(*bikes) & F.col("has_fact").isNull(), "no_station")
               .otherwise("loaded"))
    return (trips.unionByName(others, allowMissingColumns=True).withColumn("outcome", outcome)
            .select("feed", "record_id", "outcome",
                    F.when(F.col("outcome") == "replaced", F.col("latest")).alias("replaced_by")))


def late_days(feeds: Feeds, cutoff: str, first, last) -> DataFrame:
    """``table_name`` and ``date_id`` of the range for which rows were staged from ``cutoff`` on."""
    def days(feed: fd.Feed) -> DataFrame:
        tables = F.array(*[F.lit(table) for table, names in SOURCES.items() if feed.name in names])
        return (feeds[feed.name].where(F.col("ingested_at") >= F.lit(cutoff).cast("timestamp"))
                .select(F.explode(tables).alias("table_name"), event_time(feed).cast("date").alias("date_id")))

    return _union(map(days, fd.TIMED_FEEDS)).where(_in_range(F.col("date_id"), first, last)).distinct()


def _station_days(dim: DataFrame, first, last) -> DataFrame:
    """What each name (DC) or id (NY) on a trip of each day of the range refers to."""
    version = ["id", "source_system_object_id", "latitude", "longitude"]
    dc = st.name_segments(dim, fd.DC_BIKE.source_id, first_covers_earlier=False).select(
        F.lit("dc_bike").alias("feed"), F.col("name").alias("place"), *version, "seg_from", "seg_to")
    ny = st.validity_ranges(dim.where(F.col("source_system_id") == fd.NY_BIKE.source_id), False).select(
        F.lit("ny_bike").alias("feed"), F.col("source_system_object_id").cast("string").alias("place"), *version,
        F.col("valid_from").alias("seg_from"), F.col("valid_to").alias("seg_to"))
    start = F.greatest("seg_from", F.lit(str(first)).cast("date"))
    end = F.least("seg_to", F.lit(str(last)).cast("date"))
    return (dc.unionByName(ny).where(start <= end)
            .select("feed", "place", *version, F.explode(F.sequence(start, end)).alias("date_id")))


def days_with_other_stations(feeds: Feeds, before: DataFrame, after: DataFrame, first, last) -> DataFrame:
    """Days with a bike trip from or to a station that two histories describe differently."""
    both = _station_days(before, first, last).unionByName(_station_days(after, first, last))
    changed = both.groupBy(*both.columns).count().where("count = 1").select("feed", "place", "date_id")

    def places(name: str, start: Column, end: Column) -> DataFrame:
        return feeds[name].select(F.lit(name).alias("feed"), event_time(fd.FEEDS[name]).cast("date").alias("date_id"),
                                  F.explode(F.array(start, end)).alias("place")).distinct()

    used = places("dc_bike", F.col("start_station"), F.col("end_station")).unionByName(
        places("ny_bike", *[integer_id(F.col(f"{end}_station_id")).cast("string") for end in ("start", "end")]))
    return used.join(changed, ["feed", "place", "date_id"], "left_semi").select("date_id").distinct()


def refresh_after_late_rows(wh: Warehouse, feeds: Feeds, cutoff: str, first, last,
                            late: DataFrame | None = None) -> dict[str, set[dt.date]]:
    """Bring a warehouse that holds the rows staged before ``cutoff`` up to date with all of ``feeds``.

    ``first`` to ``last`` is the range that the warehouse holds.  Only days that
    late rows can change are written: their own, and for bike trips those whose
    stations look different once the station history includes the late rows.
    ``late`` gives the result of ``late_days`` where it is already at hand.
    Returns the days written per fact table.
    """
    changed: dict[str, set[dt.date]] = {table: set() for table in SOURCES}
    if late is None:
        late = late_days(feeds, cutoff, first, last)
    for row in late.collect():
        changed[row["table_name"]].add(row["date_id"])
    stations = station_history(feeds, first, last)
    changed["fact_bike_trips"] |= {row["date_id"] for row in days_with_other_stations(
        feeds, wh.read("dim_bike_station"), stations, first, last).collect()}
    wh.write_snapshot("dim_bike_station", stations)
    facts.load_taxi_days(wh, feeds["dc_taxi"], feeds["ny_taxi"], first, last, changed["fact_taxi_trips"])
    facts.load_bike_days(wh, feeds["dc_bike"], feeds["ny_bike"], stations, first, last,
                         only=changed["fact_bike_trips"])
    facts.load_weather_days(wh, feeds["weather_hist"], first, last, changed["fact_weather"])
    return changed


# ----- entry points -------------------------------------------------------
def account_for_staged_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_for_staged_rows(quarter_facts(spark, source_dir))


def refresh_after_late_rows_report(spark: SparkSession, source_dir: str, cutoff: str = "2017-04-15 00:00:00+00:00",
                                   first=QUARTER_FIRST, last=QUARTER_LAST) -> DataFrame:
    """Load the rows staged before ``cutoff``, then the others; return the rows of
    each day that late rows arrived for, before and after."""
    feeds = Feeds.from_folder(spark, source_dir)
    early = Feeds({name: rows.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp"))
                   for name, rows in feeds.frames.items()})
    wh = new_warehouse(spark)
    load_days(wh, early, first, last)
    before = materialize(day_counts(wh, first, last), "rows-before")
    late = materialize(late_days(feeds, cutoff, first, last), "late-days")
    refresh_after_late_rows(wh, feeds, cutoff, first, last, late)
    key = ["table_name", "date_id"]
    return (late.join(before.withColumnRenamed("rows", "rows_before"), key)
            .join(day_counts(wh, first, last).withColumnRenamed("rows", "rows_after"), key))
