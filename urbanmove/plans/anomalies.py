"""Trips and hours that stand out: fares that don't fit the trip, stations gone silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanmove.plans.reports import CITY_IDS, quarter_facts, station_hourly_net_flow
from urbanmove.workspace import materialize

# Fitted trips take from a second to four hours.
LONGEST_FITTED_SECONDS = 14_400
# Errors are counted by tenths of a cent, so that their median needs few counters.
ERROR_STEP = 3
ROUNDING = 1e-6


def fare_formula(trips: DataFrame) -> DataFrame:
    """Least squares of ``fare`` = a + b * ``distance`` + c * ``duration`` for each city.

    Means and covariances suffice, so a city's trips are never brought together.
    A city whose trips don't determine the formula has no row.
    """
    pairs = {"xx": ("distance", "distance"), "yy": ("duration", "duration"), "xy": ("distance", "duration"),
             "xf": ("distance", "fare"), "yf": ("duration", "fare")}
    sums = trips.groupBy("city_id").agg(
        *(F.avg(c).alias(c) for c in ("distance", "duration", "fare")),
        *(F.covar_pop(a, b).alias(name) for name, (a, b) in pairs.items()))
    solved = sums.withColumn("det", F.expr("xx * yy - xy * xy")).where(F.expr("det > 1e-9 * xx * yy"))
    return (solved.withColumns({"b": F.expr("(xf * yy - yf * xy) / det"), "c": F.expr("(yf * xx - xf * xy) / det")})
            .select("city_id", F.expr("fare - b * distance - c * duration").alias("a"), "b", "c"))


def fare_outliers(taxi: DataFrame, least_error: float = 1.0, times_median: float = 5.0) -> DataFrame:
    """Trips whose fare is far from what their distance and duration predict.

    The prediction is fitted per city to trips with a distance and a plausible
    duration.  An outlier is off by more than ``least_error`` and more than
    ``times_median`` times its city's median error.  Refunds and trips without a
    fare, distance or duration are not judged.
    """
    judged = materialize(
        taxi.where(F.col("city_id").isin(*CITY_IDS) & (F.col("trip_cost_fare") >= 0))
        .dropna(subset=["trip_distance", "trip_duration"])
        .select("city_id", "staging_record_id", F.col("trip_cost_fare").alias("paid"),
                *(F.col(f"trip_{c}").cast("double").alias(name) for c, name in (
                    ("cost_fare", "fare"), ("distance", "distance"), ("duration", "duration")))), "judged-trips")
    formula = fare_formula(judged.where((F.col("distance") > 0) & F.col("duration").between(1, LONGEST_FITTED_SECONDS)))
    trips = (judged.join(F.broadcast(formula), "city_id")
             .withColumn("expected_fare", F.expr("a + b * distance + c * duration"))
             .withColumn("error", F.abs(F.col("fare") - F.col("expected_fare"))))
    usual = trips.groupBy("city_id").agg(F.median(F.round("error", ERROR_STEP)).alias("usual_error"))
    return (trips.join(F.broadcast(usual), "city_id")
            .where((F.col("error") > least_error) & (F.col("error") > times_median * F.col("usual_error")))
            .select("city_id", "staging_record_id", F.col("paid").alias("fare"), "expected_fare"))


def _weekend(day: Column) -> Column:
    return F.weekday(day) >= 5


def station_outage_hours(hourly: DataFrame, busy_from: float = 5.0) -> DataFrame:
    """Hours of gaps in which a station has no departure although ``busy_from`` are usual.

    ``hourly`` has ``departures`` per station natural key, date and hour.  What
    is usual is the mean of the same hour over all weekdays or weekends from the
    station's first to its last day with a departure.  A gap lies between two hours
    with a departure and may cross midnight; the usual departures of its hours are
    added up.
    """
    station = ["source_system_id", "source_system_object_id"]
    active = materialize(hourly.where("departures > 0").select(*station, "date_id", "hour_id", "departures"),
                         "hours-with-departures")
    days = F.sequence("first", "last")
    span = (active.groupBy(*station).agg(F.min("date_id").alias("first"), F.max("date_id").alias("last"))
            .select(*station, F.explode(F.array(F.lit(False), F.lit(True))).alias("weekend"), days.alias("days"))
            .select(*station, "weekend", F.size(F.filter("days", lambda d: _weekend(d) == F.col("weekend"))).alias("days")))
    usual = (active.groupBy(*station, _weekend(F.col("date_id")).alias("weekend"), "hour_id")
             .agg(F.sum("departures").alias("departures")).join(span, [*station, "weekend"])
             .select(*station, "weekend", "hour_id", (F.col("departures") / F.col("days")).alias("usual_departures")))

    # Hours are numbered from 1970 on, so that gaps can cross midnight.
    number = F.unix_date("date_id") * 24 + F.col("hour_id")
    following = F.lead("hour").over(Window.partitionBy(*station).orderBy("hour"))
    gaps = (active.select(*station, number.alias("hour")).withColumn("next", following)
            .where("next > hour + 1")
            .select(*station, F.col("hour").alias("gap"), F.explode(F.expr("sequence(hour + 1, next - 1)")).alias("hour"))
            .select(*station, "gap", F.date_from_unix_date(F.expr("int(hour div 24)")).alias("date_id"),
                    F.expr("int(hour % 24)").alias("hour_id"))
            .withColumn("weekend", _weekend(F.col("date_id"))))
    hours = (gaps.join(usual, [*station, "weekend", "hour_id"], "left")
             .withColumn("usual_departures", F.coalesce("usual_departures", F.lit(0.0))))
    missed = F.sum("usual_departures").over(Window.partitionBy(*station, "gap"))
    return (hours.withColumn("missed", missed).where(F.col("missed") >= busy_from - ROUNDING)
            .select(*station, "date_id", "hour_id", "usual_departures"))


# ----- entry points over staged feeds -----------------------------------
def fare_outliers_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_outliers(quarter_facts(spark, source_dir).taxi)


def station_outage_hours_report(spark: SparkSession, source_dir: str) -> DataFrame:
    q = quarter_facts(spark, source_dir)
    return station_outage_hours(station_hourly_net_flow(q.bike, q.stations))
