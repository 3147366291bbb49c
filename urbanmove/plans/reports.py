"""Reports over the star schema.

Each report is a function of fact and dimension DataFrames, so it runs the
same over stored warehouse tables or over facts computed on the fly.  The
``*_report`` entry points take ``(spark, source_dir)`` and compute the
quarter's facts from the staged feeds in one set-based pass (equivalent to
backfilling every day of the quarter) without writing them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanmove.functions.geo import CUBE, cube_of, great_circle, grid_corner, in_neighbouring_cubes
from urbanmove.functions.numbers import COORDINATE, measure
from urbanmove.functions.times import event_time
from urbanmove.operators.sizing import broadcast_if_small
from urbanmove.plans import facts
from urbanmove.plans.jobs import QUARTER_FIRST, QUARTER_LAST, Feeds, station_history
from urbanmove.sources import feeds as fd

CITY_IDS = (1, 2)
SUM_TYPE = "decimal(38,4)"


class QuarterFacts:
    """Facts of every day of ``first``..``last`` computed from staged feeds.

    Each table is planned on first use, so a taxi-only report never builds
    the station history and the history is written once however many bike
    reports use it.
    """

    def __init__(self, feeds: Feeds, first, last):
        self.feeds, self.first, self.last = feeds, first, last

    @cached_property
    def stations(self) -> DataFrame:
        return station_history(self.feeds, self.first, self.last)

    @cached_property
    def taxi(self) -> DataFrame:
        return facts.taxi_trips(self.feeds["dc_taxi"], self.feeds["ny_taxi"], self.first,
                                self.last)

    @cached_property
    def bike(self) -> DataFrame:
        return facts.bike_trips(self.feeds["dc_bike"], self.feeds["ny_bike"], self.stations,
                                self.first, self.last)

    @cached_property
    def weather(self) -> DataFrame:
        return facts.weather_readings(self.feeds["weather_hist"], self.first, self.last)


def quarter_facts(spark: SparkSession, source_dir: str, first=QUARTER_FIRST,
                  last=QUARTER_LAST) -> QuarterFacts:
    """Facts of every day of ``first``..``last`` and the station history."""
    return QuarterFacts(Feeds.from_folder(spark, source_dir), first, last)


def _lit_date(d) -> Column:
    return F.lit(str(d)).cast("date")


def city_day_grid(spark: SparkSession, first, last, hours: bool = False) -> DataFrame:
    """Every (city, date[, hour]) of the range, generated without a join."""
    g = (spark.range(1)
         .select(F.explode(F.array(*[F.lit(c) for c in CITY_IDS])).alias("city_id"))
         .select("city_id", F.explode(F.sequence(_lit_date(first), _lit_date(last)))
                 .alias("date_id")))
    if hours:
        g = g.select("city_id", "date_id", F.explode(F.sequence(F.lit(0), F.lit(23)))
                     .alias("hour_id"))
    return g


def hourly_trips_with_weather(taxi: DataFrame, bike: DataFrame, weather: DataFrame,
                              first, last) -> DataFrame:
    """Taxi and bike trips per city, date and hour with that hour's weather."""
    keys = ["city_id", "date_id", "hour_id"]
    t = taxi.groupBy(*keys).agg(F.count(F.lit(1)).alias("taxi_trips"))
    b = bike.groupBy(*keys).agg(F.count(F.lit(1)).alias("bike_trips"))
    w = weather.groupBy(*keys).agg(F.max("tempc").alias("tempc"),
                                   F.max("precipmm").alias("precipmm"))
    grid = city_day_grid(taxi.sparkSession, first, last, hours=True)
    return (grid.join(t, keys, "left").join(b, keys, "left").join(w, keys, "left")
            .select(*keys,
                    F.coalesce("taxi_trips", F.lit(0)).cast("bigint").alias("taxi_trips"),
                    F.coalesce("bike_trips", F.lit(0)).cast("bigint").alias("bike_trips"),
                    "tempc", "precipmm"))


def daily_trips_by_mode(taxi: DataFrame, bike: DataFrame, first, last) -> DataFrame:
    """Trips and kilometres per city and day for each mode."""
    keys = ["city_id", "date_id"]

    def per_day(df: DataFrame, mode: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{mode}_trips"),
                                     F.sum("trip_distance").alias(f"{mode}_km"))

    grid = city_day_grid(taxi.sparkSession, first, last)
    out = grid.join(per_day(taxi, "taxi"), keys, "left").join(per_day(bike, "bike"), keys, "left")
    zero = F.lit(0).cast(SUM_TYPE)
    return out.select(
        *keys,
        F.coalesce("taxi_trips", F.lit(0)).cast("bigint").alias("taxi_trips"),
        F.coalesce(F.col("taxi_km").cast(SUM_TYPE), zero).alias("taxi_km"),
        F.coalesce("bike_trips", F.lit(0)).cast("bigint").alias("bike_trips"),
        F.coalesce(F.col("bike_km").cast(SUM_TYPE), zero).alias("bike_km"))


def taxi_daily_revenue(taxi: DataFrame) -> DataFrame:
    """Fares, tips, totals and refunds per city and day."""
    return taxi.groupBy("city_id", "date_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_cost_fare").cast(SUM_TYPE).alias("fare"),
        F.sum("trip_cost_tip").cast(SUM_TYPE).alias("tip"),
        F.sum("trip_cost_total").cast(SUM_TYPE).alias("total"),
        F.count(F.when(F.col("trip_cost_fare") < 0, 1)).alias("refunds"))


def _station_keys(stations: DataFrame) -> DataFrame:
    return broadcast_if_small(stations.select(
        F.col("id").alias("station_id"), "source_system_id", "source_system_object_id"))


def station_daily_flows(bike: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures and arrivals per station natural key and day."""
    ends = bike.select("date_id", F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("dep"),
                 F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("dep"),
                 F.lit(1).alias("arr")))))
    days = ends.groupBy("station_id", "date_id").agg(F.sum("dep").alias("dep"), F.sum("arr").alias("arr"))
    return (days.join(_station_keys(stations), "station_id")
            .groupBy("source_system_id", "source_system_object_id", "date_id")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals")))


def station_hourly_net_flow(bike: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures, arrivals and their difference per station natural key,
    date and hour: where bikes pile up or run out.

    A trip departs in the hour it starts and arrives in the hour it ends; one
    whose end time cannot be read arrives nowhere.
    """
    ends = bike.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), "date_id", "hour_id",
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.to_date("ended_at").alias("date_id"),
                 F.hour("ended_at").alias("hour_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")))))
    hours = (ends.where(F.col("date_id").isNotNull()).groupBy("station_id", "date_id", "hour_id")
             .agg(F.sum("dep").alias("dep"), F.sum("arr").alias("arr")))
    return (hours.join(_station_keys(stations), "station_id")
            .groupBy("source_system_id", "source_system_object_id", "date_id", "hour_id")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals"))
            .withColumn("net_outflow", F.col("departures") - F.col("arrivals")))


def station_rebalancing_needs(hourly: DataFrame, first, last) -> DataFrame:
    """Per station and day of the range, the most bikes that had left without
    return at any hour, the first hour of that deficit, and the day's net outflow.

    ``hourly`` is the result of ``station_hourly_net_flow``; each day starts from 0.
    """
    station_day = ["source_system_id", "source_system_object_id", "date_id"]
    so_far = Window.partitionBy(*station_day).orderBy("hour_id")
    balance = (hourly.where(F.col("date_id").between(_lit_date(first), _lit_date(last)))
               .withColumn("balance", F.sum("net_outflow").over(so_far)))
    worst = F.max(F.struct("balance", (-F.col("hour_id")).alias("earliest")))
    return (balance.groupBy(*station_day).agg(worst.alias("worst"), F.sum("net_outflow").alias("net_outflow"))
            .select(*station_day, F.greatest("worst.balance", F.lit(0)).cast("bigint").alias("bikes_needed"),
                    F.when(F.col("worst.balance") > 0, -F.col("worst.earliest")).alias("worst_hour"),
                    F.col("net_outflow").cast("bigint").alias("net_outflow")))


def taxi_zone_heatmap(taxi: DataFrame) -> DataFrame:
    """Pickups per grid cell of 0.01 degrees, named by its south-west corner, and hour."""
    stored = taxi.select("hour_id", *[F.col(c).try_cast(COORDINATE).alias(c)
                                      for c in ("pickup_latitude", "pickup_longitude")])
    return (stored.dropna(subset=["pickup_latitude", "pickup_longitude"])
            .groupBy(grid_corner(F.col("pickup_latitude")).alias("cell_latitude"),
                     grid_corner(F.col("pickup_longitude")).alias("cell_longitude"), "hour_id")
            .agg(F.count(F.lit(1)).alias("pickups")))


def weather_gap_fill(weather: DataFrame, first_hour: str, last_hour: str) -> DataFrame:
    """Every hour of the range per location, missing ones taken from the nearest reading.

    Of two equally near readings the earlier is taken; it may lie outside the
    range.  ``source_hour`` is its hour, ``filled`` whether that is another hour.
    """
    at = event_time(fd.WEATHER)
    newest = F.max_by(F.struct(*[measure(F.col(m)).alias(m) for m in fd.WEATHER_MEASURES]), "record_id")
    readings = (weather.withColumn("hour", at).where(F.col("hour") == F.date_trunc("hour", "hour"))
                .groupBy("location", "hour").agg(newest.alias("reading"))
                .withColumn("source", F.struct("hour", "reading")))
    ends = [F.lit(h).cast("timestamp_ntz") for h in (first_hour, last_hour)]
    hours = readings.select("location").distinct().select(
        "location", F.explode(F.sequence(*ends, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    by_hour = Window.partitionBy("location").orderBy("hour")
    earlier = F.last("source", ignorenulls=True).over(by_hour)
    later = F.first("source", ignorenulls=True).over(by_hour.rowsBetween(0, Window.unboundedFollowing))
    near = (hours.join(readings, ["location", "hour"], "full").withColumns({"earlier": earlier, "later": later})
            .where(F.col("hour").between(*ends)))
    gap = [F.abs(F.timestamp_diff("HOUR", F.col("hour"), F.col(f"{side}.hour"))) for side in ("earlier", "later")]
    source = F.when(gap[0] <= F.coalesce(gap[1], gap[0]), F.col("earlier")).otherwise(F.col("later"))
    return near.withColumn("source", source).select(
        "location", F.col("hour").alias("reading_hour"), (F.col("source.hour") != F.col("hour")).alias("filled"),
        F.col("source.hour").alias("source_hour"), "source.reading.*")


def top_bike_routes(bike: DataFrame, stations: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most used routes per city and month, ties by object ids."""
    keys = _station_keys(stations)
    s = keys.select(F.col("station_id").alias("start_station_id"),
                    F.col("source_system_id").alias("start_source"),
                    F.col("source_system_object_id").alias("start_object_id"))
    e = keys.select(F.col("station_id").alias("end_station_id"),
                    F.col("source_system_id").alias("end_source"),
                    F.col("source_system_object_id").alias("end_object_id"))
    counted = (bike.groupBy("city_id", F.month("date_id").alias("month"), "start_station_id", "end_station_id")
               .agg(F.count(F.lit(1)).alias("trips")))
    routes = (counted.join(s, "start_station_id").join(e, "end_station_id")
              .groupBy("city_id", "month", "start_source", "start_object_id", "end_source", "end_object_id")
              .agg(F.sum("trips").alias("trips")))
    w = Window.partitionBy("city_id", "month").orderBy(
        F.col("trips").desc(), F.col("start_object_id").asc(), F.col("end_object_id").asc())
    return (routes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("city_id", "month", F.col("rank").cast("int"), "start_object_id",
                    "end_object_id", "trips"))


def open_places(stations: DataFrame) -> DataFrame:
    """The open versions whose place is known."""
    return stations.where("record_end_date IS NULL").dropna(subset=["latitude", "longitude"])


def nearby_station_pairs(stations: DataFrame, max_km: float = 0.5) -> DataFrame:
    """Unordered pairs of open versions of one system at most ``max_km`` apart.

    Exact without comparing all pairs: points become 3-D positions on the
    formula's sphere and fall in cubes of edge ``max_km``.  A chord is never
    longer than its arc, so every pair within ``max_km`` lies in the same or
    an adjacent cube; one side is copied to its 27 neighbouring cubes and the
    sides meet on an equi-join of (system, cube), then the exact distance
    filters.
    """
    open_ = open_places(stations).select(
        "source_system_id", F.col("source_system_object_id").alias("oid"), "latitude", "longitude",
        *cube_of(F.col("latitude"), F.col("longitude"), max_km))
    a, b = (points.withColumnsRenamed({"oid": f"object_id_{side}", "latitude": f"lat_{side}", "longitude": f"lon_{side}"})
            for side, points in (("a", in_neighbouring_cubes(open_)), ("b", open_)))
    km = great_circle(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return (a.join(b, ["source_system_id", *CUBE])
            .where(F.col("object_id_a") < F.col("object_id_b"))
            .select("source_system_id", "object_id_a", "object_id_b", km.alias("km"))
            .where(F.col("km") <= F.lit(max_km)))


def station_change_log(stations: DataFrame) -> DataFrame:
    """Renames and moves between consecutive versions of each station."""
    w = Window.partitionBy("source_system_id", "source_system_object_id").orderBy(
        "record_start_date")
    prev = {c: F.lag(c).over(w) for c in ("name", "latitude", "longitude", "record_start_date")}
    v = stations.select("source_system_id", "source_system_object_id", "record_start_date",
                        "name", "latitude", "longitude",
                        *[p.alias(f"prev_{c}") for c, p in prev.items()])
    return (v.where(F.col("prev_record_start_date").isNotNull())
            .select("source_system_id", "source_system_object_id",
                    F.col("record_start_date").alias("change_date"),
                    (~F.col("name").eqNullSafe(F.col("prev_name"))).alias("renamed"),
                    (~(F.col("latitude").eqNullSafe(F.col("prev_latitude"))
                       & F.col("longitude").eqNullSafe(F.col("prev_longitude")))).alias("moved"),
                    great_circle(F.col("prev_latitude"), F.col("prev_longitude"),
                                 F.col("latitude"), F.col("longitude")).alias("moved_km")))


def weather_demand_by_condition(hourly: DataFrame) -> DataFrame:
    """Average bike trips per hour in wet and dry hours, per city and hour of day."""
    cond = (F.when(F.col("precipmm") > 0, "wet").when(F.col("precipmm") == 0, "dry"))
    return (hourly.select("city_id", "hour_id", "bike_trips", cond.alias("condition"))
            .where(F.col("condition").isNotNull())
            .groupBy("city_id", "condition", "hour_id")
            .agg(F.count(F.lit(1)).alias("hours"), F.sum("bike_trips").cast("bigint").alias("bike_trips"))
            .withColumn("trips_per_hour", F.col("bike_trips").cast("double") / F.col("hours")))


def trip_distance_histogram(taxi: DataFrame, bike: DataFrame) -> DataFrame:
    """Trips per whole-kilometre band, city and mode."""
    both = (taxi.select("city_id", "trip_distance", F.lit("taxi").alias("mode"))
            .unionByName(bike.select("city_id", "trip_distance", F.lit("bike").alias("mode"))))
    return (both.groupBy("city_id", "mode",
                         F.floor("trip_distance").try_cast("int").alias("bucket_km"))
            .agg(F.count(F.lit(1)).alias("trips")))


# ----- entry points over staged feeds -----------------------------------
def hourly_trips_with_weather_report(spark: SparkSession, source_dir: str) -> DataFrame:
    q = quarter_facts(spark, source_dir)
    return hourly_trips_with_weather(q.taxi, q.bike, q.weather, q.first, q.last)


def daily_trips_by_mode_report(spark: SparkSession, source_dir: str) -> DataFrame:
    q = quarter_facts(spark, source_dir)
    return daily_trips_by_mode(q.taxi, q.bike, q.first, q.last)


def taxi_daily_revenue_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return taxi_daily_revenue(quarter_facts(spark, source_dir).taxi)


def station_daily_flows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    q = quarter_facts(spark, source_dir)
    return station_daily_flows(q.bike, q.stations)


def station_hourly_net_flow_report(spark: SparkSession, source_dir: str) -> DataFrame:
    q = quarter_facts(spark, source_dir)
    return station_hourly_net_flow(q.bike, q.stations)


def top_bike_routes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    q = quarter_facts(spark, source_dir)
    return top_bike_routes(q.bike, q.stations)


def nearby_station_pairs_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return nearby_station_pairs(station_history(Feeds.from_folder(spark, source_dir)))


def station_change_log_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_change_log(station_history(Feeds.from_folder(spark, source_dir)))


def weather_demand_by_condition_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_demand_by_condition(hourly_trips_with_weather_report(spark, source_dir))


def trip_distance_histogram_report(spark: SparkSession, source_dir: str) -> DataFrame:
    q = quarter_facts(spark, source_dir)
    return trip_distance_histogram(q.taxi, q.bike)


def station_rebalancing_needs_report(spark: SparkSession, source_dir: str) -> DataFrame:
    q = quarter_facts(spark, source_dir)
    return station_rebalancing_needs(station_hourly_net_flow(q.bike, q.stations), q.first, q.last)


def taxi_zone_heatmap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return taxi_zone_heatmap(quarter_facts(spark, source_dir).taxi)


def weather_gap_fill_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarter's hours of every location that has a reading."""
    return weather_gap_fill(Feeds.from_folder(spark, source_dir)["weather_hist"],
                            f"{QUARTER_FIRST} 00:00:00", f"{QUARTER_LAST} 23:00:00")
