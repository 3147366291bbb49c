"""Warehouse jobs over a folder of staged feed tables.

Each job takes a Spark session and the folder holding the six staged feeds
(``dc_taxi``, ``ny_taxi``, ``dc_bike``, ``ny_bike``, ``dc_bike_stations``,
``weather_hist`` as Parquet tables).  Jobs that write create a fresh
warehouse under the session's shared checkpoint folder and return what they
wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from urbanmove.operators import stations as st
from urbanmove.plans import conform as cf
from urbanmove.plans import dimensions as dims
from urbanmove.plans import facts
from urbanmove.plans.warehouse import FACT_TABLES, Warehouse, days_between, path_missing
from urbanmove.sources.feeds import FEEDS
from urbanmove.sources.tables import read_table
from urbanmove.workspace import materialize, new_run_folder, written_once

QUARTER_FIRST = dt.date(2017, 1, 1)
QUARTER_LAST = dt.date(2017, 3, 31)
DEFAULT_DAY = dt.date(2017, 1, 15)
AUDIT_LABELS = (
    "dc_taxi", "ny_taxi", "dc_bike", "ny_bike", "dc_bike_stations", "weather_hist",
    "dim_bike_station", "fact_taxi_trips", "fact_taxi_trip_locations", "fact_bike_trips",
    "fact_weather",
)


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


class Feeds:
    """The six staged feeds as DataFrames, read lazily from a folder or a warehouse."""

    def __init__(self, frames: dict[str, DataFrame]):
        self.frames = frames

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls({name: read_table(spark, folder, name) for name in FEEDS})

    @classmethod
    def from_warehouse(cls, wh: Warehouse) -> "Feeds":
        return cls({name: wh.read(name) for name in FEEDS})

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]


def station_history(feeds: Feeds, first=QUARTER_FIRST, last=QUARTER_LAST,
                    dim: DataFrame | None = None) -> DataFrame:
    """Station versions after replaying ``first``..``last``, written to the
    shared checkpoint folder so later joins read a small, sized table.

    Candidates are written first: the history reads them several times, and the
    trips that they come from only once.
    """
    stations = feeds["dc_bike_stations"]
    base = dim if dim is not None else st.empty_dimension(stations.sparkSession)
    with written_once(st.station_candidates(stations, feeds["ny_bike"], first, last), "candidates") as candidates:
        return materialize(st.apply_candidates(base, candidates))


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, label))


# ----- loads ---------------------------------------------------------------
def load_dimensions(wh: Warehouse, first=dims.CALENDAR_FIRST, last=dims.CALENDAR_LAST) -> None:
    """Seed the lookup and add missing dates, hours and cities."""
    spark = wh.spark
    wh.write_snapshot("source_systems", dims.source_systems(spark))
    wh.write_snapshot("dim_date", dims.add_missing_days(wh.read("dim_date"), first, last))
    wh.write_snapshot("dim_hour", dims.add_missing_hours(wh.read("dim_hour")))
    wh.write_snapshot("dim_city", dims.city_dimension(spark))


def load_stations(wh: Warehouse, feeds: Feeds, first, last) -> DataFrame:
    """Apply the candidates of ``first``..``last`` to the stored station
    dimension, store the result as a new snapshot and return it."""
    dim = station_history(feeds, first, last, wh.read("dim_bike_station"))
    wh.write_snapshot("dim_bike_station", dim)
    return wh.read("dim_bike_station")


def load_facts(wh: Warehouse, feeds: Feeds, dim: DataFrame, first, last) -> None:
    """Replace the fact partitions of ``first``..``last``: taxi trips and
    their locations, bike trips against ``dim``, and weather."""
    facts.load_taxi_days(wh, feeds["dc_taxi"], feeds["ny_taxi"], first, last)
    facts.load_bike_days(wh, feeds["dc_bike"], feeds["ny_bike"], dim, first, last)
    facts.load_weather_days(wh, feeds["weather_hist"], first, last)


def load_days(wh: Warehouse, feeds: Feeds, first, last) -> None:
    """Load stations, then facts, for the days ``first``..``last`` as one batch."""
    dim = load_stations(wh, feeds, first, last)
    load_facts(wh, feeds, dim, first, last)


LOAD_LOG_SCHEMA = "job string, day date, completed_at timestamp"


def completed_days(wh: Warehouse, job: str) -> set[dt.date]:
    """Days recorded complete for ``job`` in the warehouse's load log."""
    try:
        log = wh.spark.read.schema(LOAD_LOG_SCHEMA).parquet(wh.path("_load_log"))
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return set()
    return {r["day"] for r in log.where(F.col("job") == job).select("day").distinct().collect()}


def _record_days(wh: Warehouse, job: str, days: list[dt.date]) -> None:
    (wh.spark.createDataFrame([(job, d) for d in days], "job string, day date")
     .withColumn("completed_at", F.current_timestamp())
     .write.mode("append").parquet(wh.path("_load_log")))


def load_days_resumable(wh: Warehouse, feeds: Feeds, first, last, job: str,
                        batch_days: int = 7, on_batch_done=None) -> None:
    """Load ``first``..``last`` in date order in batches, surviving stops.

    Each batch applies its days' stations, replaces its days' fact partitions
    and then records its days in the load log.  A restart skips recorded days
    and starts at the first unrecorded one; a batch stopped part way is
    redone whole, which is safe because both steps replace rather than add:
    replaying applied station days changes nothing and fact days are
    overwritten.
    """
    done = completed_days(wh, job)
    todo = [d for d in days_between(first, last) if d not in done]
    for i in range(0, len(todo), batch_days):
        batch = todo[i:i + batch_days]
        load_days(wh, feeds, batch[0], batch[-1])
        _record_days(wh, job, batch)
        if on_batch_done is not None:
            on_batch_done(batch)


def audit_counts(wh: Warehouse, feeds: Feeds) -> DataFrame:
    """Row counts of the six staged feeds, the station dimension and the four facts."""
    spark = wh.spark
    parts = []
    for label in AUDIT_LABELS:
        src = feeds[label] if label in FEEDS else wh.read(label)
        parts.append(src.select(F.lit(label).alias("label"), F.lit(1).alias("one")))
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    labels = spark.createDataFrame([(lbl,) for lbl in AUDIT_LABELS], "label string")
    agg = counted.groupBy("label").agg(F.count("one").alias("rows"))
    return (labels.join(agg, "label", "left")
            .select("label", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def day_counts(wh: Warehouse, first, last) -> DataFrame:
    """Rows per fact table and day of ``first``..``last``, 0 for empty days."""
    spark = wh.spark
    grid = (spark.range(1)
            .select(F.explode(F.array(*[F.lit(t) for t in FACT_TABLES])).alias("table_name"))
            .select("table_name", F.explode(F.sequence(F.lit(_date(first)),
                                                       F.lit(_date(last)))).alias("date_id")))
    counted = None
    for t in FACT_TABLES:
        c = (wh.read(t).where(F.col("date_id").between(F.lit(_date(first)), F.lit(_date(last))))
             .groupBy("date_id").count().select(F.lit(t).alias("table_name"), "date_id",
                                                 "count"))
        counted = c if counted is None else counted.unionByName(c)
    return (grid.join(counted, ["table_name", "date_id"], "left")
            .select("table_name", "date_id",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("rows")))
