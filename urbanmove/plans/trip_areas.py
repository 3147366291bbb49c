"""Taxi fares by pickup area, from trips and locations stored side by side.

Both fact tables are copied into tables bucketed and sorted by trip id.  Every
later join of trips to their locations then reads matching buckets together and
shuffles neither side, however many jobs join them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.functions.geo import grid_corner
from urbanmove.plans import facts
from urbanmove.plans.jobs import QUARTER_FIRST, QUARTER_LAST, Feeds, new_warehouse
from urbanmove.plans.warehouse import Warehouse

TRIPS_PER_BUCKET = 2_000_000
LEAST_BUCKETS = 8


class TripTables(NamedTuple):
    """Catalog names of the bucketed tables."""

    trips: str
    locations: str


def store_by_trip(wh: Warehouse, trips_per_bucket: int = TRIPS_PER_BUCKET) -> TripTables:
    """Copy the taxi trips and their locations into tables bucketed by trip id.

    The files lie in the warehouse's folder; the session's catalog names them
    after that folder, so copies of several warehouses stay apart.  A repeated
    call replaces the copies.  Each task writes whole buckets, one file for each.
    """
    trips, locations = wh.read("fact_taxi_trips"), wh.read("fact_taxi_trip_locations")
    buckets = max(LEAST_BUCKETS, -(-trips.count() // trips_per_bucket))
    suffix = "".join(c if c.isalnum() else "_" for c in wh.root.rsplit("/", 1)[-1].lower())
    tables = TripTables(f"taxi_trips_{suffix}", f"taxi_locations_{suffix}")
    for name, rows, key in ((tables.trips, trips, "id"), (tables.locations, locations, "taxi_trip_id")):
        (rows.repartition(buckets, key).write.mode("overwrite").format("parquet")
         .bucketBy(buckets, key).sortBy(key).option("path", wh.path(f"by_trip/{name}")).saveAsTable(name))
    return tables


def trips_with_locations(spark: SparkSession, tables: TripTables) -> DataFrame:
    """Every location row with its parent trip's columns; a location without a trip is left out."""
    places = spark.table(tables.locations).select(
        "taxi_trip_id", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
    trips = spark.table(tables.trips)
    # Buckets make a merge join free of shuffles, so neither side needs to be broadcast.
    return trips.join(places.hint("merge"), trips["id"] == places["taxi_trip_id"]).drop("taxi_trip_id")


def fares_by_pickup_area(trips: DataFrame) -> DataFrame:
    """Trips, fares, tips and kilometres per city and cell of 0.01 degrees.

    Cells are named by their south-west corner; trips without a pickup place form
    a cell with NULL corners, so that the counts add up to all trips.
    """
    return trips.groupBy("city_id", grid_corner(F.col("pickup_latitude")).alias("cell_latitude"),
                         grid_corner(F.col("pickup_longitude")).alias("cell_longitude")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_cost_fare").alias("fare"),
        F.sum("trip_cost_tip").alias("tip"), F.sum("trip_distance").alias("km"))


def taxi_fares_by_area_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the quarter's taxi trips, store them by trip and report fares by pickup area."""
    feeds, wh = Feeds.from_folder(spark, source_dir), new_warehouse(spark)
    facts.load_taxi_days(wh, feeds["dc_taxi"], feeds["ny_taxi"], QUARTER_FIRST, QUARTER_LAST)
    return fares_by_pickup_area(trips_with_locations(spark, store_by_trip(wh)))
