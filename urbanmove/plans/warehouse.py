"""The warehouse on storage: typed tables under one root folder.

Layout
    ``{root}/{table}`` holds one Parquet table.  Fact tables are partitioned
    by ``date_id`` and staging tables by ``event_date``, so a day's reload
    and a day's read touch only that day's files.  Small tables (lookup,
    dimensions) are written as immutable snapshots ``{root}/{table}/v={n}``
    and committed by appending a row to ``{root}/_commits``; readers take the
    newest committed snapshot, so a failed write is never visible and a table
    can be rebuilt from itself.

Replacing days
    ``replace_days`` overwrites exactly the ``date_id`` partitions of a date
    range: days with rows through dynamic partition overwrite, days without
    rows through a static overwrite with no rows, so an empty reload clears
    its day and other days stay untouched.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from urbanmove.functions.geo import register_distance
from urbanmove.operators.stations import DIM_SCHEMA
from urbanmove.sources.feeds import FEEDS

DIM_DATE_SCHEMA = ("id date, day_of_week int, day_of_month int, week int, month int, "
                   "quarter int, year int")
DIM_HOUR_SCHEMA = "id int"
DIM_CITY_SCHEMA = "id int, abbreviation string, name string"
SOURCE_SYSTEMS_SCHEMA = "id int, name string, city_id int"
FACT_TAXI_SCHEMA = (
    "id bigint, date_id date, hour_id int, city_id int, trip_passengers int, "
    "trip_distance decimal(18,4), trip_duration decimal(18,4), trip_cost_fare decimal(18,4), "
    "trip_cost_tip decimal(18,4), trip_cost_total decimal(18,4), staging_record_id bigint")
FACT_LOCATIONS_SCHEMA = (
    "id bigint, taxi_trip_id bigint, city_id int, staging_record_id bigint, date_id date, "
    "pickup_longitude decimal(9,6), pickup_latitude decimal(9,6), "
    "dropoff_longitude decimal(9,6), dropoff_latitude decimal(9,6)")
FACT_BIKE_SCHEMA = (
    "id bigint, date_id date, hour_id int, city_id int, start_station_id bigint, "
    "end_station_id bigint, trip_distance decimal(18,4), trip_duration decimal(18,4), "
    "staging_record_id bigint")
FACT_WEATHER_SCHEMA = (
    "id bigint, date_id date, hour_id int, city_id int, totalsnow_cm decimal(18,4), "
    "feelslikec decimal(18,4), humidity decimal(18,4), precipmm decimal(18,4), "
    "tempc decimal(18,4), visibility decimal(18,4), windspeedkmph decimal(18,4)")

SNAPSHOT_TABLES = {
    "source_systems": SOURCE_SYSTEMS_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "dim_hour": DIM_HOUR_SCHEMA,
    "dim_city": DIM_CITY_SCHEMA,
    "dim_bike_station": DIM_SCHEMA,
}
FACT_TABLES = {
    "fact_weather": FACT_WEATHER_SCHEMA,
    "fact_bike_trips": FACT_BIKE_SCHEMA,
    "fact_taxi_trips": FACT_TAXI_SCHEMA,
    "fact_taxi_trip_locations": FACT_LOCATIONS_SCHEMA,
}
STAGING_TABLES = tuple(FEEDS)
RESERVED_SCHEMA = "table_name string, last_id bigint"
# Days marked in one number.
DAYS_PER_MARK = 62
COMMITS_SCHEMA = "table_name string, version bigint, committed_at timestamp"


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def _struct(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def days_between(first, last) -> list[dt.date]:
    a = first if isinstance(first, dt.date) else dt.date.fromisoformat(str(first))
    b = last if isinstance(last, dt.date) else dt.date.fromisoformat(str(last))
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def _day_marks(first: dt.date, last: dt.date) -> list[Column]:
    """Aggregates that mark each ``date_id`` of the range that occurs by a bit."""
    day = f"datediff(date_id, DATE'{first}')"
    return [F.expr(f"bit_or(CASE WHEN {day} DIV {DAYS_PER_MARK} = {n} THEN shiftleft(1L, {day} % {DAYS_PER_MARK}) END)")
            .alias(f"days{n}") for n in range((last - first).days // DAYS_PER_MARK + 1)]


class Warehouse:
    """Typed staging, dimension and fact tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schema_of(self, table: str) -> T.StructType:
        if table in SNAPSHOT_TABLES:
            return _struct(SNAPSHOT_TABLES[table])
        if table in FACT_TABLES:
            return _struct(FACT_TABLES[table])
        return FEEDS[table].staging_schema()

    def partition_column(self, table: str) -> str | None:
        if table in FACT_TABLES:
            return "date_id"
        if table in FEEDS and FEEDS[table].event_column is not None:
            return "event_date"
        return None

    # ----- commits of snapshot tables -------------------------------------
    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMITS_SCHEMA).parquet(self.path("_commits"))
        except AnalysisException as error:
            if not path_missing(error):
                raise
            return self.spark.createDataFrame([], COMMITS_SCHEMA)

    def _latest_version(self, table: str) -> int | None:
        row = (self._commits().where(F.col("table_name") == table)
               .agg(F.max("version").alias("v")).first())
        return None if row is None else row["v"]

    def _commit(self, table: str, version: int) -> None:
        (self.spark.createDataFrame([(table, version)], "table_name string, version bigint")
         .withColumn("committed_at", F.current_timestamp())
         .write.mode("append").parquet(self.path("_commits")))

    # ----- reading ----------------------------------------------------------
    def exists(self, table: str) -> bool:
        if table in SNAPSHOT_TABLES:
            return self._latest_version(table) is not None
        try:
            self.spark.read.schema(self.schema_of(table)).parquet(self.path(table))
            return True
        except AnalysisException as error:
            if not path_missing(error):
                raise
            return False

    def read(self, table: str) -> DataFrame:
        """The table's rows; a missing table reads as empty with its schema."""
        schema = self.schema_of(table)
        if table in SNAPSHOT_TABLES:
            v = self._latest_version(table)
            if v is None:
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(f"{self.path(table)}/v={v}")
        try:
            return (self.spark.read.schema(schema).parquet(self.path(table))
                    .select(*schema.fieldNames()))
        except AnalysisException as error:
            if not path_missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    # ----- writing ----------------------------------------------------------
    def write_snapshot(self, table: str, df: DataFrame) -> None:
        """Write a complete new snapshot of a small table and commit it."""
        v = time.time_ns()
        df.select(*self.schema_of(table).fieldNames()).write.mode("errorifexists").parquet(
            f"{self.path(table)}/v={v}")
        self._commit(table, v)

    def create(self, reset: bool = False) -> None:
        """Create missing tables as empty typed tables; with ``reset``, empty all."""
        for table in list(SNAPSHOT_TABLES) + list(FACT_TABLES) + list(STAGING_TABLES):
            if not reset and self.exists(table):
                continue
            empty = self.spark.createDataFrame([], self.schema_of(table))
            if table in SNAPSHOT_TABLES:
                self.write_snapshot(table, empty)
            else:
                w = empty.write.mode("overwrite")
                part = self.partition_column(table)
                if part:
                    w = w.partitionBy(part)
                w.parquet(self.path(table))

    def replace_days(self, table: str, df: DataFrame, first, last,
                     only: Collection[dt.date] | None = None) -> None:
        """Make the ``date_id`` days ``first``..``last`` of ``table``, or those of
        them in ``only``, hold exactly ``df``'s rows; other days are untouched.
        ``df`` must only hold such days.  It is read once: which days it has is
        observed while they are written, and only other days are looked up in
        the table, to empty those that still hold rows."""
        every = days_between(first, last)
        written = Observation()
        rows = df.select(*self.schema_of(table).fieldNames())
        if len(every) > 1:
            # A task writes files for a few days instead of every day, and a
            # large day still spreads over several tasks.
            rows = rows.hint("rebalance", "date_id")
        # Observed last: adaptive execution drops what lies below an empty shuffle.
        rows = rows.observe(written, *_day_marks(every[0], every[-1]))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date_id").parquet(self.path(table)))
        present = {day for n, day in enumerate(every)
                   if (written.get[f"days{n // DAYS_PER_MARK}"] or 0) >> n % DAYS_PER_MARK & 1}
        absent = set(every if only is None else only).intersection(every) - present
        if not absent:
            return
        stored = self.read(table).where(F.col("date_id").isin(*absent)).select("date_id").distinct()
        emptied = [r["date_id"] for r in stored.collect()]
        empty = self.spark.createDataFrame([], self.schema_of(table)).drop("date_id")
        for day in emptied:
            empty.write.mode("overwrite").parquet(f"{self.path(table)}/date_id={day.isoformat()}")

    def reserve_ids(self, table: str, rows: int) -> int:
        """Reserve ids for ``rows`` new rows of a staging table; return the last id before them.

        Reservations are kept as a small table of their own, written before the
        rows, so that a load that fails leaves a gap and no id is given twice.
        """
        path = self.path("_reserved_ids")
        try:
            reserved = self.spark.read.schema(RESERVED_SCHEMA).parquet(path).where(F.col("table_name") == table)
            top = reserved.agg(F.max("last_id")).first()[0]
        except AnalysisException as error:
            if not path_missing(error):
                raise
            top = None
        if top is None:
            top = self.read(table).agg(F.max("record_id")).first()[0] or 0
        if rows:
            self.spark.createDataFrame([(table, top + rows)], RESERVED_SCHEMA).write.mode("append").parquet(path)
        return top

    def append_staged(self, table: str, df: DataFrame) -> None:
        """Append staged rows, partitioned by ``event_date`` where the feed has one."""
        w = df.select(*self.schema_of(table).fieldNames()).write.mode("append")
        part = self.partition_column(table)
        if part:
            w = w.partitionBy(part)
        w.parquet(self.path(table))

    def register_views(self) -> list[str]:
        """Register every table as a temporary view under its own name, and the
        functions that queries may call."""
        register_distance(self.spark)
        names = list(SNAPSHOT_TABLES) + list(FACT_TABLES) + list(STAGING_TABLES)
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names

    def catalog(self) -> DataFrame:
        """One row per column of every table: name, type, position, partition flag."""
        rows = []
        for table in list(STAGING_TABLES) + list(SNAPSHOT_TABLES) + list(FACT_TABLES):
            part = self.partition_column(table)
            for i, f in enumerate(self.schema_of(table).fields, start=1):
                rows.append((table, f.name, f.dataType.simpleString(), i, f.name == part))
        return self.spark.createDataFrame(
            rows, "table_name string, column_name string, data_type string, "
                  "ordinal_position int, is_partition boolean")
