"""Approximate statistics and reproducible samples of the trip feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.functions.times import event_time
from urbanmove.operators.dedup import dedup_full_payload
from urbanmove.plans.jobs import Feeds
from urbanmove.plans.reports import quarter_facts
from urbanmove.sources import feeds as fd

QUANTILE_ACCURACY = 10_000


def daily_active_bikes(feeds: Feeds, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct bike ids per city and start date.

    Repeated rows carry the same bike id, so no deduplication pass is needed
    before counting distinct ids.
    """
    parts = []
    for feed, bike_col in ((fd.DC_BIKE, "bike_number"), (fd.NY_BIKE, "bikeid")):
        ts = event_time(feed)
        parts.append(feeds[feed.name].where(ts.isNotNull()).select(
            F.lit(feed.city_id).alias("city_id"), ts.cast("date").alias("date_id"),
            F.col(bike_col).alias("bike")))
    rows = parts[0].unionByName(parts[1])
    return (rows.groupBy("city_id", "date_id")
            .agg(F.approx_count_distinct("bike", rsd).alias("active_bikes")))


def duration_quantiles(taxi: DataFrame, bike: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip duration per city and mode."""
    both = (taxi.select("city_id", "trip_duration", F.lit("taxi").alias("mode"))
            .unionByName(bike.select("city_id", "trip_duration", F.lit("bike").alias("mode"))))
    q = F.percentile_approx(F.col("trip_duration").cast("double"),
                            [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (both.where(F.col("city_id").isin(1, 2) & F.col("trip_duration").isNotNull())
            .groupBy("city_id", "mode").agg(q.alias("q"))
            .select("city_id", "mode", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def frequent_start_stations(ny_bike: DataFrame, share: float = 0.01) -> DataFrame:
    """NY start stations holding at least ``share`` of all distinct trips.

    Counts are exact (a partial aggregation per station, so a station with a
    large share of trips never gathers in one task), which keeps every
    estimate inside any error bound.  The total is one scalar.
    """
    trips = (ny_bike.where(F.col("start_station_id").isNotNull())
             .select(*fd.NY_BIKE.columns).distinct())
    per_station = trips.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("approx_trips"))
    n = per_station.agg(F.sum("approx_trips")).first()[0] or 0
    return per_station.where(F.col("approx_trips") >= F.lit(share * n))


def sample_trips(feeds: Feeds, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of deduplicated trips with readable start times.

    Each trip is kept when a hash of (feed, record_id, seed) mapped to [0, 1)
    falls below ``fraction``: independent per trip, and the same rows for the
    same seed whatever the partitioning.
    """
    parts = []
    for feed in fd.TRIP_FEEDS:
        ts = event_time(feed)
        rows = dedup_full_payload(feeds[feed.name].where(ts.isNotNull()), feed.columns)
        parts.append(rows.select(F.lit(feed.name).alias("feed"), "record_id",
                                 F.lit(feed.city_id).alias("city_id"),
                                 event_time(feed).cast("date").alias("date_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    u = (F.xxhash64(F.col("feed"), F.col("record_id"), F.lit(seed)).bitwiseAND(
        F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53)))
    return out.where(u < F.lit(fraction))


# ----- entry points -------------------------------------------------------
def approx_daily_active_bikes(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_active_bikes(Feeds.from_folder(spark, source_dir))


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    q = quarter_facts(spark, source_dir)
    return duration_quantiles(q.taxi, q.bike)


def approx_top_start_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_start_stations(Feeds.from_folder(spark, source_dir)["ny_bike"])


def sample_trips_by_city_day(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                             seed: int = 17) -> DataFrame:
    return sample_trips(Feeds.from_folder(spark, source_dir), fraction, seed)
