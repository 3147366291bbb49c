"""Entry points of the warehouse loads, each taking ``(spark, source_dir)``.

``source_dir`` is the folder of staged feed tables.  Conform jobs return
their rows without writing; load jobs write into a fresh warehouse under the
session's shared checkpoint folder and return the rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.operators import stations as st
from urbanmove.plans import conform as cf
from urbanmove.plans import dimensions as dims
from urbanmove.plans import facts
from urbanmove.plans.jobs import (DEFAULT_DAY, QUARTER_FIRST, QUARTER_LAST, Feeds,
                                  audit_counts, day_counts, load_days, load_days_resumable,
                                  load_dimensions, new_warehouse, station_history)
from urbanmove.plans.warehouse import Warehouse
from urbanmove.workspace import materialize, new_run_folder


def conform_dc_taxi_day(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """One day of DC taxi trips, conformed."""
    return cf.conform_dc_taxi(Feeds.from_folder(spark, source_dir)["dc_taxi"], day, day)


def conform_ny_taxi_day(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """One day of NY taxi trips, conformed."""
    return cf.conform_ny_taxi(Feeds.from_folder(spark, source_dir)["ny_taxi"], day, day)


def conform_dc_bike_day(spark: SparkSession, source_dir: str, day=DEFAULT_DAY,
                        first=QUARTER_FIRST, last=QUARTER_LAST) -> DataFrame:
    """One day of DC bike trips matched by name to the quarter's station history."""
    feeds = Feeds.from_folder(spark, source_dir)
    stations = materialize(st.apply_candidates(
        st.empty_dimension(spark), st.dc_candidates(feeds["dc_bike_stations"], first, last)))
    return cf.conform_dc_bike(feeds["dc_bike"], stations, day, day).drop("ended_at")


def conform_ny_bike_day(spark: SparkSession, source_dir: str, day=DEFAULT_DAY,
                        first=QUARTER_FIRST, last=QUARTER_LAST) -> DataFrame:
    """One day of NY bike trips matched by id to the quarter's station history."""
    feeds = Feeds.from_folder(spark, source_dir)
    stations = materialize(st.apply_candidates(
        st.empty_dimension(spark), st.ny_candidates(feeds["ny_bike"], first, last)))
    return cf.conform_ny_bike(feeds["ny_bike"], stations, day, day).drop("ended_at")


def _day_rows(wh: Warehouse, table: str, day) -> DataFrame:
    return wh.read(table).where(F.col("date_id") == F.lit(cf.as_date(day)))


def load_fact_taxi_trips_day(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Replace day ``day`` of the taxi fact table; return that day's rows."""
    feeds = Feeds.from_folder(spark, source_dir)
    wh = new_warehouse(spark)
    facts.load_taxi_days(wh, feeds["dc_taxi"], feeds["ny_taxi"], day, day)
    return _day_rows(wh, "fact_taxi_trips", day)


def load_fact_taxi_trip_locations_day(spark: SparkSession, source_dir: str,
                                      day=DEFAULT_DAY) -> DataFrame:
    """Load day ``day``'s taxi facts and locations; return that day's locations."""
    feeds = Feeds.from_folder(spark, source_dir)
    wh = new_warehouse(spark)
    facts.load_taxi_days(wh, feeds["dc_taxi"], feeds["ny_taxi"], day, day)
    return _day_rows(wh, "fact_taxi_trip_locations", day)


def load_fact_bike_trips_day(spark: SparkSession, source_dir: str, day=DEFAULT_DAY,
                             first=QUARTER_FIRST, last=QUARTER_LAST) -> DataFrame:
    """Store the quarter's station history, then replace day ``day`` of the
    bike facts; return that day's rows."""
    feeds = Feeds.from_folder(spark, source_dir)
    wh = new_warehouse(spark)
    wh.write_snapshot("dim_bike_station", station_history(feeds, first, last))
    facts.load_bike_days(wh, feeds["dc_bike"], feeds["ny_bike"], wh.read("dim_bike_station"),
                         day, day, first_covers_earlier=True)
    return _day_rows(wh, "fact_bike_trips", day)


def load_fact_weather_day(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Replace day ``day`` of the weather facts; return that day's rows."""
    feeds = Feeds.from_folder(spark, source_dir)
    wh = new_warehouse(spark)
    facts.load_weather_days(wh, feeds["weather_hist"], day, day)
    return _day_rows(wh, "fact_weather", day)


def load_dim_bike_station_day(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Load ``day``'s station candidates into an empty station dimension."""
    feeds = Feeds.from_folder(spark, source_dir)
    wh = new_warehouse(spark)
    wh.write_snapshot("dim_bike_station",
                      dims.load_station_day(feeds["dc_bike_stations"], feeds["ny_bike"], day))
    return wh.read("dim_bike_station")


def create_warehouse(spark: SparkSession, source_dir: str, reset: bool = False) -> DataFrame:
    """Create the warehouse's empty typed tables; return its column catalog."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    wh.create(reset=reset)
    return wh.catalog()


def seed_source_systems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the five-row source-system lookup; return it as stored."""
    wh = new_warehouse(spark)
    wh.write_snapshot("source_systems", dims.source_systems(spark))
    return wh.read("source_systems")


def load_dim_date(spark: SparkSession, source_dir: str, first=dims.CALENDAR_FIRST,
                  last=dims.CALENDAR_LAST) -> DataFrame:
    """Add the range's missing days to an empty date dimension; return it."""
    wh = new_warehouse(spark)
    wh.write_snapshot("dim_date", dims.add_missing_days(wh.read("dim_date"), first, last))
    return wh.read("dim_date")


def load_dim_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add hours 0-23 to an empty hour dimension; return it."""
    wh = new_warehouse(spark)
    wh.write_snapshot("dim_hour", dims.add_missing_hours(wh.read("dim_hour")))
    return wh.read("dim_hour")


def load_dim_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the two-row city dimension; return it."""
    wh = new_warehouse(spark)
    wh.write_snapshot("dim_city", dims.city_dimension(spark))
    return wh.read("dim_city")


def run_daily_warehouse_load(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Seed and build the dimensions, load ``day``'s stations, then its taxi
    trips, locations, bike trips and weather; return the 11 row counts."""
    feeds = Feeds.from_folder(spark, source_dir)
    wh = new_warehouse(spark)
    load_dimensions(wh)
    load_days(wh, feeds, day, day)
    return audit_counts(wh, feeds)


def backfill_facts_range(spark: SparkSession, source_dir: str, first=QUARTER_FIRST,
                         last=QUARTER_LAST) -> DataFrame:
    """Reload ``first``..``last`` (stations, then facts) as one batch; return
    rows per fact table and day."""
    feeds = Feeds.from_folder(spark, source_dir)
    wh = new_warehouse(spark)
    load_days(wh, feeds, first, last)
    return day_counts(wh, first, last)


def load_month_with_restart(spark: SparkSession, source_dir: str, year: int = 2017,
                            month: int = 1, batch_days: int = 7) -> DataFrame:
    """Load every day of a month in resumable batches; return rows per fact
    table and day of the month."""
    from urbanmove.functions.times import month_range
    import datetime as dt
    lo, hi = month_range(year, month)
    first = dt.date.fromisoformat(lo)
    last = dt.date.fromisoformat(hi) - dt.timedelta(days=1)
    feeds = Feeds.from_folder(spark, source_dir)
    wh = new_warehouse(spark)
    load_days_resumable(wh, feeds, first, last, job=f"month-{year:04d}-{month:02d}",
                        batch_days=batch_days)
    return day_counts(wh, first, last)


def audit_row_counts(spark: SparkSession, source_dir: str, first=QUARTER_FIRST,
                     last=QUARTER_LAST) -> DataFrame:
    """Backfill the quarter into a fresh warehouse, then count its tables."""
    feeds = Feeds.from_folder(spark, source_dir)
    wh = new_warehouse(spark)
    load_days(wh, feeds, first, last)
    return audit_counts(wh, feeds)


def warehouse_sql(spark: SparkSession, source_dir: str, query: str | None = None,
                  args: dict | None = None) -> DataFrame:
    """Run a SQL query over the staged feeds and the quarter's warehouse tables
    registered as views under their own names; statements that write are refused."""
    feeds = Feeds.from_folder(spark, source_dir)
    wh = new_warehouse(spark)
    load_dimensions(wh)
    load_days(wh, feeds, QUARTER_FIRST, QUARTER_LAST)
    wh.register_views()
    for name, df in feeds.frames.items():
        df.createOrReplaceTempView(name)
    return run_query(spark, query or DEFAULT_WAREHOUSE_QUERY, args)


# Trips and kilometres per city and month across both modes.
DEFAULT_WAREHOUSE_QUERY = """
SELECT c.abbreviation AS city, d.month, t.mode, count(*) AS trips,
       sum(t.trip_distance) AS km
FROM (SELECT city_id, date_id, trip_distance, 'taxi' AS mode FROM fact_taxi_trips
      UNION ALL
      SELECT city_id, date_id, trip_distance, 'bike' AS mode FROM fact_bike_trips) t
JOIN dim_city c ON c.id = t.city_id
JOIN dim_date d ON d.id = t.date_id
GROUP BY c.abbreviation, d.month, t.mode
"""


def run_query(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Rows of a query, which runs as a subquery, so a statement that writes does not parse."""
    return spark.sql(f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)", args=args)


def query_warehouse(wh: Warehouse, query: str) -> DataFrame:
    """Rows of a query over the tables of a stored warehouse, under their names."""
    wh.register_views()
    return run_query(wh.spark, query)


# Straight-line length of every taxi trip in both units.
TRIP_LENGTHS = """
SELECT city_id, staging_record_id,
       calculate_distance(pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, 'K') AS km,
       calculate_distance(pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, 'M') AS miles
FROM fact_taxi_trip_locations
"""


def sql_distance_function(spark: SparkSession, source_dir: str, query: str = TRIP_LENGTHS) -> DataFrame:
    """Load the quarter's taxi trips and run a query that calls the distance function."""
    feeds = Feeds.from_folder(spark, source_dir)
    wh = new_warehouse(spark)
    load_dimensions(wh)
    facts.load_taxi_days(wh, feeds["dc_taxi"], feeds["ny_taxi"], QUARTER_FIRST, QUARTER_LAST)
    return query_warehouse(wh, query)


# Taxi trips and fares per city and weekday.
WEEKDAY_FARES = """
SELECT c.name AS city, d.day_of_week, count(*) AS taxi_trips,
       CAST(sum(t.trip_cost_fare) AS decimal(38,4)) AS fare
FROM fact_taxi_trips t JOIN dim_city c ON c.id = t.city_id JOIN dim_date d ON d.id = t.date_id
GROUP BY c.name, d.day_of_week
"""


def query_saved_warehouse(spark: SparkSession, source_dir: str, query: str = WEEKDAY_FARES) -> DataFrame:
    """Load January 2017, then open the stored warehouse by its location and query it."""
    feeds = Feeds.from_folder(spark, source_dir)
    written = new_warehouse(spark)
    load_dimensions(written)
    load_days_resumable(written, feeds, "2017-01-01", "2017-01-31", job="month-2017-01", batch_days=31)
    return query_warehouse(Warehouse(spark, written.root), query)


# ----- station dimension reports ------------------------------------------
def rebuild_station_history(spark: SparkSession, source_dir: str, first=QUARTER_FIRST,
                            last=QUARTER_LAST) -> DataFrame:
    """Every station version after replaying ``first``..``last`` in order."""
    return station_history(Feeds.from_folder(spark, source_dir), first, last)


def station_version_as_of(spark: SparkSession, source_dir: str, day="2017-02-15") -> DataFrame:
    """Per station, the version of the quarter's history valid on ``day``."""
    return st.version_as_of(rebuild_station_history(spark, source_dir), day)


def classify_station_changes(spark: SparkSession, source_dir: str, day="2017-02-01",
                             first=QUARTER_FIRST) -> DataFrame:
    """``day``'s candidates classified against the history through the day before."""
    import datetime as dt
    feeds = Feeds.from_folder(spark, source_dir)
    d = cf.as_date(day)
    prev = d - dt.timedelta(days=1)
    dim = (station_history(feeds, first, prev) if prev >= cf.as_date(first)
           else st.empty_dimension(spark))
    cands = st.station_candidates(feeds["dc_bike_stations"], feeds["ny_bike"], d, d)
    return st.classify_changes(dim, cands)


def latest_station_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per exact objectid text, the most recently staged snapshot row."""
    rows = Feeds.from_folder(spark, source_dir)["dc_bike_stations"]
    from urbanmove.operators.dedup import latest_per_key
    return latest_per_key(rows, ["objectid"]).select(
        "objectid", "latitude", "longitude", "name", "record_id")


def ny_station_routes(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Distinct NY station pairs of trips starting on ``day``, exact text."""
    from urbanmove.sources.feeds import NY_BIKE
    trips = cf.rows_in_days(Feeds.from_folder(spark, source_dir)["ny_bike"], NY_BIKE, day, day)
    cols = ["start_station_id", "start_station_name", "start_station_latitude",
            "start_station_longitude", "end_station_id", "end_station_name",
            "end_station_latitude", "end_station_longitude", "source_system"]
    return trips.groupBy(*cols).agg(F.max("record_id").alias("latest_record_id"))


def stack_station_roles(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """DC snapshot stations staged by the end of ``day`` and the start and end
    stations of ``day``'s NY trips, stacked in one candidate shape."""
    from urbanmove.functions.times import utc_date
    from urbanmove.operators.dedup import latest_per_key
    feeds = Feeds.from_folder(spark, source_dir)
    d = cf.as_date(day)
    dc = latest_per_key(
        feeds["dc_bike_stations"].where(utc_date(F.col("ingested_at")) <= F.lit(d)),
        ["objectid"])
    dc_rows = dc.select(F.lit("dc").alias("role"), "source_system",
                        F.col("objectid").alias("object_id"), "name", "latitude",
                        "longitude", "record_id")
    roles = st.trip_station_roles(feeds["ny_bike"], d, d)
    ny_rows = (roles.groupBy("role_order", "object_id", "name", "latitude", "longitude")
               .agg(F.max_by("source_system", "record_id").alias("source_system"),
                    F.max("record_id").alias("record_id"))
               .select(F.when(F.col("role_order") == 0, "start").otherwise("end").alias("role"),
                       "source_system", "object_id", "name", "latitude", "longitude",
                       "record_id"))
    return dc_rows.unionByName(ny_rows)


def bike_trips_without_station(spark: SparkSession, source_dir: str, first=QUARTER_FIRST,
                               last=QUARTER_LAST) -> DataFrame:
    """Deduplicated bike trips of the range that match no station version at
    one or both ends."""
    feeds = Feeds.from_folder(spark, source_dir)
    dim = station_history(feeds, first, last)
    return cf.unmatched_bike_trips(feeds["dc_bike"], feeds["ny_bike"], dim, first, last)


def latest_weather_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest staged reading per exact (location, date_time)."""
    from urbanmove.sources.feeds import WEATHER_MEASURES
    rows = Feeds.from_folder(spark, source_dir)["weather_hist"]
    return cf.latest_weather(rows).select("location", "date_time", "record_id",
                                          *WEATHER_MEASURES)
