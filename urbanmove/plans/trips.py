"""Questions that need all trips side by side, and the flat table that answers more."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanmove.functions.numbers import COORDINATE
from urbanmove.functions.times import event_time, parse_local_time
from urbanmove.operators import stations as st
from urbanmove.operators.dedup import payload_groups
from urbanmove.operators.keys import FEED_SLOTS
from urbanmove.plans.jobs import QUARTER_FIRST, QUARTER_LAST, Feeds
from urbanmove.plans.reports import QuarterFacts, quarter_facts
from urbanmove.sources import feeds as fd
from urbanmove.workspace import materialize, new_run_folder

COORDINATES = ("start_latitude", "start_longitude", "end_latitude", "end_longitude")


def bike_relocations(trips: DataFrame, feed: fd.Feed, bike: str, start: str, end: str, ended: str) -> DataFrame:
    """Successive trips of a bike where the later starts elsewhere than the earlier ended.

    ``bike``, ``start``, ``end`` and ``ended`` name the feed's columns for the
    bike, both stations and the end time.  Redelivered trips count once.
    """
    ordered = Window.partitionBy("bike_id").orderBy("taken_at", "to_record_id")
    rows = (payload_groups(trips, feed.columns).select(
        F.col(bike).alias("bike_id"), F.col("record_id").alias("to_record_id"), F.col(start).alias("to_station"),
        F.col(end).alias("ends_at"), parse_local_time(F.col(ended), feed.time_layout).alias("end_time"),
        event_time(feed).alias("taken_at"))
        .where(F.col("bike_id").isNotNull() & F.col("taken_at").isNotNull()))
    before = {"from_record_id": "to_record_id", "from_station": "ends_at", "parked_at": "end_time"}
    return (rows.withColumns({name: F.lag(of).over(ordered) for name, of in before.items()})
            .where(F.col("from_station") != F.col("to_station"))
            .select(F.lit(feed.name).alias("feed"), "bike_id", "from_record_id", "to_record_id", "from_station",
                    "to_station", "parked_at", "taken_at"))


def station_name_repairs(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Station names on DC trips that no station has, with the station they mean.

    Names fit if they are equal in lower case with white space trimmed and
    made single; the largest object id wins, and NULL means that none fits.
    """
    def plain(name: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(F.lower(name), r"\s+", " "), "^ | $", "")

    read = payload_groups(trips, fd.DC_BIKE.columns).where(event_time(fd.DC_BIKE).isNotNull())
    names = (read.select(F.explode(F.array_distinct(F.array("start_station", "end_station"))).alias("trip_name"))
             .dropna().groupBy("trip_name").agg(F.count(F.lit(1)).alias("trips")))
    known = versions.select(F.col("name").alias("trip_name")).dropna().distinct()
    meant = (versions.dropna(subset=["name"]).groupBy(plain(F.col("name")).alias("plain"))
             .agg(F.max("source_system_object_id").alias("object_id")))
    return (names.join(known, "trip_name", "left_anti").withColumn("plain", plain(F.col("trip_name")))
            .join(meant, "plain", "left").select("trip_name", "trips", "object_id"))


def _taxi(q: QuarterFacts) -> DataFrame:
    """Taxi facts with coordinates as stored."""
    return q.taxi.withColumns({c: F.col(old).try_cast(COORDINATE) for c, old in zip(COORDINATES, (
        "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"))})


def _bike(q: QuarterFacts) -> DataFrame:
    """Bike facts with the names and coordinates of their station versions."""
    def end(role: str) -> DataFrame:
        return q.stations.select(F.col("id").alias(f"{role}_station_id"), F.col("name").alias(f"{role}_station"),
                                 *[F.col(c).cast(COORDINATE).alias(f"{role}_{c}") for c in ("latitude", "longitude")])

    return q.bike.join(end("start"), "start_station_id", "left").join(end("end"), "end_station_id", "left")


def bike_or_taxi_faster(q: QuarterFacts) -> DataFrame:
    """Median travel times of both modes between squares of 0.02 degrees."""
    squares = [(F.floor(F.col(c) * 50) / 50).cast("decimal(6,2)").alias(c) for c in COORDINATES]
    rows = [t.select("city_id", *squares, F.col("trip_duration").cast("double").alias("seconds"), F.lit(mode).alias("mode"))
            for t, mode in ((_taxi(q), "taxi"), (_bike(q), "bike"))]

    def of(mode: str) -> Column:
        return F.when(F.col("mode") == mode, F.col("seconds"))

    return (rows[0].unionByName(rows[1]).where(F.col("city_id").isin(1, 2) & (F.col("seconds") > 0))
            .dropna(subset=list(COORDINATES)).groupBy("city_id", *COORDINATES)
            .agg(F.count(of("taxi")).alias("taxi_trips"), F.count(of("bike")).alias("bike_trips"),
                 F.median(of("taxi")).alias("taxi_seconds"), F.median(of("bike")).alias("bike_seconds"))
            .where("taxi_trips > 0 AND bike_trips > 0")
            .withColumn("bike_faster", F.col("bike_seconds") < F.col("taxi_seconds")))


def trip_mart(q: QuarterFacts) -> DataFrame:
    """One row per taxi or bike fact with its calendar, city, station and weather values."""
    cost = "trip_cost_total"
    none = {c: F.lit(None).cast("string") for c in ("start_station", "end_station")}
    columns = ["id", "staging_record_id", "city_id", "date_id", "hour_id", *none, *COORDINATES, "trip_distance",
               "trip_duration", cost]
    trips = _taxi(q).withColumns(none).select(*columns).unionByName(
        _bike(q).withColumn(cost, F.lit(None).cast("decimal(18,4)")).select(*columns))
    hour = ["city_id", "date_id", "hour_id"]
    weather = (q.weather.dropna(subset=["city_id"]).groupBy(*hour)
               .agg(F.max_by(F.struct("tempc", "precipmm"), "staging_record_id").alias("weather")))

    def named(key: Column, pairs) -> Column:
        return F.element_at(F.create_map(*(F.lit(x) for pair in pairs for x in pair)), key)

    feed = named((F.col("id") % FEED_SLOTS).cast("int"), [(f.source_id, f.name) for f in fd.TRIP_FEEDS])
    return trips.join(weather, hour, "left").select(
        feed.alias("feed"), "staging_record_id", named(F.col("city_id"), [(c, name) for c, _, name in fd.CITIES]).alias("city"),
        "date_id", "hour_id", F.weekday("date_id").alias("day_of_week"), *none, *COORDINATES, "trip_distance",
        "trip_duration", cost, "weather.tempc", "weather.precipmm")


def bike_relocations_report(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds.from_folder(spark, source_dir)
    return bike_relocations(
        feeds["dc_bike"], fd.DC_BIKE, "bike_number", "start_station_number", "end_station_number", "end_date").unionByName(
        bike_relocations(feeds["ny_bike"], fd.NY_BIKE, "bikeid", "start_station_id", "end_station_id", "stoptime"))


def station_name_repairs_report(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds.from_folder(spark, source_dir)
    versions = materialize(st.apply_candidates(
        st.empty_dimension(spark), st.dc_candidates(feeds["dc_bike_stations"], QUARTER_FIRST, QUARTER_LAST)))
    return station_name_repairs(feeds["dc_bike"], versions)


def bike_or_taxi_faster_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return bike_or_taxi_faster(quarter_facts(spark, source_dir))


def build_trip_mart(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Write the flat trip table to ``folder`` (default a new one), replacing an earlier one."""
    folder = folder or new_run_folder(spark, "trip-mart")
    trip_mart(quarter_facts(spark, source_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)
