"""Sites for new bike stations, where short taxi trips start just beyond the network's reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.functions.geo import CUBE, cube_of, great_circle, grid_corner, in_neighbouring_cubes
from urbanmove.functions.numbers import COORDINATE
from urbanmove.operators.sizing import broadcast_if_small
from urbanmove.plans.reports import open_places, quarter_facts
from urbanmove.workspace import materialize

PICKUP = ["pickup_latitude", "pickup_longitude"]


def new_station_sites(trips: DataFrame, stations: DataFrame, longest_km: float = 5, reach_km: float = 0.5,
                      farthest_km: float = 2) -> DataFrame:
    """Short taxi trips per grid cell whose pickup no open station serves, though one is not far.

    A trip of 0 to ``longest_km`` counts when the station nearest to its pickup is
    more than ``reach_km`` and at most ``farthest_km`` away.  Trips without a
    distance or a pickup place don't count.  ``trips`` are taxi facts with the pickup
    columns of their locations.

    Equal pickups are counted together first.  Each then meets the stations of its own
    cube and the cubes around it, never all stations, and a later count by pickup
    needs no further shuffle while the stations are few enough to be broadcast.
    """
    pickups = (trips.where(F.col("trip_distance").between(0, longest_km)).dropna(subset=PICKUP)
               .groupBy(*PICKUP).agg(F.count(F.lit(1)).alias("trips")))
    around = materialize(in_neighbouring_cubes(open_places(stations).select(
        "latitude", "longitude", *cube_of(F.col("latitude"), F.col("longitude"), farthest_km))), "station-cubes")
    km = great_circle(*map(F.col, PICKUP), F.col("latitude"), F.col("longitude"))
    nearest = (pickups.select("*", *cube_of(*map(F.col, PICKUP), farthest_km))
               .join(broadcast_if_small(around), list(CUBE))
               .groupBy(*PICKUP).agg(F.min(km).alias("km"), F.first("trips").alias("trips")))
    return (nearest.where((F.col("km") > reach_km) & (F.col("km") <= farthest_km))
            .groupBy(*[grid_corner(F.col(c)).alias(c.replace("pickup", "cell")) for c in PICKUP])
            .agg(F.sum("trips").alias("taxi_trips")))


def new_station_sites_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sites by the quarter's taxi trips and the stations open at its end."""
    quarter = quarter_facts(spark, source_dir)
    trips = quarter.taxi.select("trip_distance", *[F.col(c).try_cast(COORDINATE).alias(c) for c in PICKUP])
    return new_station_sites(trips, quarter.stations)
