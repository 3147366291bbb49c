"""Grouping stations by the hours at which people take bikes there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.operators.sizing import broadcast_if_small
from urbanmove.plans.reports import quarter_facts
from urbanmove.workspace import materialize

STATION = ["source_system_id", "source_system_object_id"]
HOURS = range(24)
# Means are rounded, so that the order in which Spark adds numbers cannot change a result.
DIGITS = 12
SAME_PLACE = 1e-18


def departure_profiles(bike: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station natural key, the share of its departures in each hour of the day."""
    hourly = bike.groupBy(F.col("start_station_id").alias("id"), "hour_id").agg(F.count(F.lit(1)).alias("trips"))
    share = [F.round(F.sum(F.when(F.col("hour_id") == h, F.col("trips")).otherwise(0)) / F.sum("trips"), DIGITS)
             for h in HOURS]
    return (hourly.join(broadcast_if_small(stations.select("id", *STATION)), "id")
            .groupBy(*STATION).agg(F.array(*share).alias("profile")))


def _nearest(centres: list[list[float]]) -> Column:
    """Squared distance to the nearest centre, and its number from 1."""
    def apart(centre: list[float]) -> Column:
        gaps = F.zip_with("profile", F.lit(centre), lambda a, b: (a - b) * (a - b))
        return F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x)

    return F.array_min(F.array(*[F.struct(apart(c).alias("apart"), F.lit(n).alias("cluster"))
                                 for n, c in enumerate(centres, start=1)]))


def _draw(profiles: DataFrame, centres: list[list[float]]) -> list[float] | None:
    """A profile away from all centres, more likely the farther it is."""
    apart = _nearest(centres)["apart"] if centres else F.lit(1.0)
    chance = (F.pmod(F.xxhash64(*STATION, F.lit(len(centres))), F.lit(1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
    drawn = (profiles.withColumn("apart", apart).where(F.col("apart") > SAME_PLACE)
             .agg(F.min_by("profile", F.struct(-F.log(chance) / F.col("apart"), *STATION)).alias("profile")).first())
    return drawn["profile"]


def usage_clusters(profiles: DataFrame, k: int = 4) -> DataFrame:
    """k-means groups of ``profiles``, numbered from 1, in which no station is
    nearer to another group's mean.

    Draws depend on the stations' keys alone, so the same stations give the same
    groups.  A group that runs empty is drawn anew: all ``k`` are used unless
    there are fewer distinct profiles.
    """
    centres: list[list[float]] = []
    before = None
    mean = F.array(*[F.round(F.avg(F.col("profile")[h]), DIGITS) for h in HOURS])
    while centres != before:
        before = centres
        while len(centres) < k and (drawn := _draw(profiles, centres)):
            centres = [*centres, drawn]
        if centres:
            groups = profiles.groupBy(_nearest(centres)["cluster"].alias("cluster")).agg(mean.alias("mean"))
            centres = [row["mean"] for row in sorted(groups.collect())]
    cluster = _nearest(centres)["cluster"] if centres else F.lit(1)
    return profiles.select(*STATION, cluster.alias("cluster"))


def station_usage_clusters_report(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    q = quarter_facts(spark, source_dir)
    return usage_clusters(materialize(departure_profiles(q.bike, q.stations), "departure-profiles"), k)
