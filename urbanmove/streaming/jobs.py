"""Streaming jobs: upserts, stateful deduplication, windows, lateness alerts
and continuous staging of landed files.

Every job is restartable: Spark's checkpoint records which input was read
and which batches were committed, and each batch's output is written to its
own folder with overwrite (see ``sinks``).  Inputs arrive in ``record_id``
order; results do not depend on batch boundaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from urbanmove.functions.times import event_time
from urbanmove.operators.sizing import broadcast_if_small
from urbanmove.plans import conform as cf
from urbanmove.plans.jobs import Feeds
from urbanmove.sources import feeds as fd
from urbanmove.sources.landing import READ_OPTIONS, land_csv, landing_folder, month_rows
from urbanmove.sources.staging import number_in_file_order
from urbanmove.streaming.sinks import (day_text, days_of, merge_days, read_batches, read_days, run_to_end,
                                       staged_stream, write_batch)
from urbanmove.workspace import new_run_folder

MALFORMED = "__malformed"
ALL_DAYS = (dt.date(1, 1, 1), dt.date(9999, 12, 31))


def _start(stream: DataFrame, handler, checkpoint: str):
    return (stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _payload(feed: fd.Feed):
    return F.struct(*[F.col(c) for c in feed.columns])


# ----- weather upsert -----------------------------------------------------
WEATHER_COLUMNS = ("location", "date_time", "record_id", *fd.WEATHER_MEASURES)
WEATHER_STATE = ", ".join(f"{c} {'bigint' if c == 'record_id' else 'string'}"
                          for c in (*WEATHER_COLUMNS, "day"))


def weather_upsert(stream: DataFrame, table: str, checkpoint: str):
    """Merge streamed readings by (location, date_time): the highest
    ``record_id`` wins."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_days(batch.select(*WEATHER_COLUMNS, day_text(event_time(fd.WEATHER)).alias("day")),
                   table, batch_id, ["day", "location", "date_time"], "record_id")
    return _start(stream, handle, checkpoint)


def current_weather(spark: SparkSession, table: str) -> DataFrame:
    return read_days(spark, table, WEATHER_STATE).select(*WEATHER_COLUMNS)


# ----- taxi facts ---------------------------------------------------------
TAXI_FACT_COLUMNS = [c for c in cf.TAXI_COLUMNS if not c.startswith(("pickup_", "dropoff_"))]


def taxi_fact_upsert(stream: DataFrame, feed: fd.Feed, table: str, checkpoint: str):
    """Conform each batch of a staged taxi stream into facts keyed by payload,
    partitioned by event date; a later copy of a payload replaces the earlier."""
    conform = cf.conform_dc_taxi if feed is fd.DC_TAXI else cf.conform_ny_taxi

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("payload", F.to_json(_payload(feed)))
        facts = conform(keyed, *ALL_DAYS)
        with_key = (keyed.select(F.col("record_id").alias("staging_record_id"), "payload")
                    .join(facts, "staging_record_id"))
        merge_days(with_key.select("payload", *TAXI_FACT_COLUMNS, day_text(F.col("date_id")).alias("day")),
                   f"{table}/{feed.name}", batch_id, ["day", "payload"], "staging_record_id")
    return _start(stream, handle, checkpoint)


TAXI_FACT_SCHEMA = (
    "payload string, hour_id int, city_id int, trip_passengers int, "
    "trip_distance decimal(18,4), trip_duration decimal(18,4), trip_cost_fare decimal(18,4), "
    "trip_cost_tip decimal(18,4), trip_cost_total decimal(18,4), staging_record_id bigint, "
    "date_id date, day string")


def current_taxi_facts(spark: SparkSession, table: str) -> DataFrame:
    dc, ny = (read_days(spark, f"{table}/{feed.name}", TAXI_FACT_SCHEMA).select(*TAXI_FACT_COLUMNS)
              for feed in (fd.DC_TAXI, fd.NY_TAXI))
    return dc.unionByName(ny)


# ----- first-seen trips ---------------------------------------------------
FIRST_SEEN_SCHEMA = ("payload string, record_id bigint, starttime string, start_station_id string, "
                     "day string")


def pass_new_trips(batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Store and return the trips of a batch that no earlier batch had, each
    with its lowest ``record_id``.  Copies start on one day, so only stored trips
    of the batch's own days are searched."""
    spark = batch.sparkSession
    trips = batch.select("record_id", "starttime", "start_station_id",
                         F.to_json(_payload(fd.NY_BIKE)).alias("payload"),
                         day_text(event_time(fd.NY_BIKE)).alias("day"))
    seen = read_batches(spark, table, FIRST_SEEN_SCHEMA).where(
        (F.col("batch_id") < batch_id) & F.col("day").isin(days_of(trips)))
    firsts = trips.groupBy("day", "payload").agg(
        F.min("record_id").alias("record_id"), F.first("starttime").alias("starttime"),
        F.first("start_station_id").alias("start_station_id"))
    write_batch(firsts.join(seen.select("day", "payload"), ["day", "payload"], "left_anti"),
                table, batch_id, partition_by="day")
    return read_batches(spark, table, FIRST_SEEN_SCHEMA).where(F.col("batch_id") == batch_id)


def first_seen_trips(stream: DataFrame, table: str, checkpoint: str):
    """Pass each distinct NY trip once, with the record id of its first copy.
    Passed rows are never retracted."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        pass_new_trips(batch, table, batch_id)
    return _start(stream, handle, checkpoint)


def passed_trips(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, FIRST_SEEN_SCHEMA).select("record_id", "starttime")


# ----- hourly departures --------------------------------------------------
DEPARTURES_SCHEMA = "start_station_id string, window_start timestamp_ntz, departures bigint"


def hourly_departures(stream: DataFrame, table: str, checkpoint: str):
    """Distinct NY trips counted per start station and hour of their start.

    Rows weeks late still count, so no watermark could ever close a window.
    The trips already counted are therefore kept as files by day, not as state
    in memory, and each batch adds the counts of its new trips.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = pass_new_trips(batch, f"{table}/trips", batch_id).withColumn("event_ts", event_time(fd.NY_BIKE))
        counts = (new.where(F.col("event_ts").isNotNull() & F.col("start_station_id").isNotNull())
                  .groupBy("start_station_id", F.window("event_ts", "1 hour"))
                  .agg(F.count(F.lit(1)).alias("departures"))
                  .select("start_station_id", F.col("window.start").alias("window_start"), "departures"))
        write_batch(counts, f"{table}/counts", batch_id)
    return _start(stream, handle, checkpoint)


def current_departures(spark: SparkSession, table: str) -> DataFrame:
    return (read_batches(spark, f"{table}/counts", DEPARTURES_SCHEMA)
            .groupBy("start_station_id", "window_start").agg(F.sum("departures").alias("departures")))


# ----- late-row alerts ----------------------------------------------------
FIRSTS_SCHEMA = "feed string, event_date date, first_ingested_at timestamp"
ALERT_SCHEMA = "feed string, record_id bigint, event_date date, ingested_at timestamp"


def late_row_alerts(stream: DataFrame, feed: fd.Feed, table: str, checkpoint: str):
    """Flag rows staged over 24 hours after the first row of their feed and
    event date.  The first staging time per date is kept as state in a small
    table (one row per feed, date and batch), joined by broadcast."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.select(F.lit(feed.name).alias("feed"), "record_id", "ingested_at",
                             event_time(feed).cast("date").alias("event_date"))
                .where(F.col("event_date").isNotNull()))
        earlier = (read_batches(spark, f"{table}/{feed.name}/firsts", FIRSTS_SCHEMA)
                   .where(F.col("batch_id") < batch_id).drop("batch_id"))
        here = rows.groupBy("feed", "event_date").agg(
            F.min("ingested_at").alias("first_ingested_at"))
        firsts = (here.unionByName(earlier).groupBy("feed", "event_date")
                  .agg(F.min("first_ingested_at").alias("first_ingested_at")))
        late = (rows.join(broadcast_if_small(firsts), ["feed", "event_date"])
                .where(F.col("ingested_at")
                       > F.col("first_ingested_at") + F.expr("INTERVAL 24 HOURS"))
                .select("feed", "record_id", "event_date", "ingested_at"))
        write_batch(here, f"{table}/{feed.name}/firsts", batch_id)
        write_batch(late, f"{table}/{feed.name}/alerts", batch_id)
    return _start(stream, handle, checkpoint)


def raised_alerts(spark: SparkSession, table: str) -> DataFrame:
    parts = [read_batches(spark, f"{table}/{feed.name}/alerts", ALERT_SCHEMA).drop("batch_id")
             for feed in fd.TIMED_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----- staging landed files ----------------------------------------------
def stage_landing_stream(spark: SparkSession, feed: fd.Feed, watch: str, table: str,
                         checkpoint: str, files_per_batch: int | None = None):
    """Stage every new CSV file under ``watch`` once, with lineage.

    Record ids continue above those of earlier batches and follow arrival and
    line order within a batch.  Of a file with a malformed line nothing is
    staged; ``rejected_files`` lists it, and the stream goes on.
    """
    reader = (spark.readStream.schema(feed.payload_schema().add(MALFORMED, "string")).options(**READ_OPTIONS)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", MALFORMED)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.csv(watch).select(
        "*", F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("__file"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        malformed = F.col(MALFORMED).isNotNull()
        write_batch(batch.where(malformed).select("__file.file_path").distinct(), f"{table}/rejected", batch_id)
        last = read_batches(spark, f"{table}/last-ids", "record_id bigint").where(F.col("batch_id") < batch_id)
        top = last.agg(F.max("record_id")).first()[0] or 0
        rows = number_in_file_order(batch, top, malformed).withColumns({
            "ingested_at": F.current_timestamp(),
            "source_system": F.lit(feed.source_system),
            "event_date": event_time(feed).cast("date")})
        write_batch(rows.select(*feed.staging_schema().fieldNames()), f"{table}/rows", batch_id)
        write_batch(staged_by_stream(spark, feed, table, batch_id).agg(F.max("record_id").alias("record_id")),
                    f"{table}/last-ids", batch_id)
    return _start(stream, handle, checkpoint)


def staged_by_stream(spark: SparkSession, feed: fd.Feed, table: str, batch_id: int | None = None) -> DataFrame:
    """All staged rows, or those of one batch."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in feed.staging_schema().fields)
    rows = read_batches(spark, f"{table}/rows", schema)
    return (rows if batch_id is None else rows.where(F.col("batch_id") == batch_id)).drop("batch_id")


def rejected_files(spark: SparkSession, table: str) -> DataFrame:
    """Paths of the landed files that were set aside for a malformed line."""
    return read_batches(spark, f"{table}/rejected", "file_path string").select("file_path")


# ----- entry points over staged feeds ------------------------------------
def stream_weather_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream-weather")
    src = staged_stream(spark, source_dir, "weather_hist", _staged_schema(fd.WEATHER))
    run_to_end(weather_upsert(src, f"{run}/table", f"{run}/checkpoint"))
    return current_weather(spark, f"{run}/table")


def _staged_schema(feed: fd.Feed) -> StructType:
    """Lineage and payload columns of a staged feed, as the given tables hold them."""
    return StructType([f for f in feed.staging_schema().fields if f.name != "event_date"])


def stream_taxi_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream-taxi")
    for feed in (fd.DC_TAXI, fd.NY_TAXI):
        src = staged_stream(spark, source_dir, feed.name, _staged_schema(feed))
        run_to_end(taxi_fact_upsert(src, feed, f"{run}/table", f"{run}/checkpoint-{feed.name}"))
    return current_taxi_facts(spark, f"{run}/table")


def stream_station_hourly_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream-departures")
    src = staged_stream(spark, source_dir, "ny_bike", _staged_schema(fd.NY_BIKE))
    run_to_end(hourly_departures(src, f"{run}/table", f"{run}/checkpoint"))
    return current_departures(spark, f"{run}/table")


def stream_first_seen_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream-first-seen")
    src = staged_stream(spark, source_dir, "ny_bike", _staged_schema(fd.NY_BIKE))
    run_to_end(first_seen_trips(src, f"{run}/table", f"{run}/checkpoint"))
    return passed_trips(spark, f"{run}/table")


def stream_late_row_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream-late")
    for feed in fd.TIMED_FEEDS:
        src = staged_stream(spark, source_dir, feed.name, _staged_schema(feed))
        run_to_end(late_row_alerts(src, feed, f"{run}/table", f"{run}/checkpoint-{feed.name}"))
    return raised_alerts(spark, f"{run}/table")


def stream_stage_landing_files(spark: SparkSession, source_dir: str, year: int = 2017,
                               months=(1, 2, 3)) -> DataFrame:
    """Land NY taxi months one after another into a watched root, staging
    what has arrived after each landing (a stop and restart between files)."""
    run = new_run_folder(spark, "stream-stage")
    watch = f"{run}/landing"
    staged = Feeds.from_folder(spark, source_dir)["ny_taxi"]
    for m in months:
        land_csv(month_rows(staged, fd.NY_TAXI, year, m), fd.NY_TAXI,
                 landing_folder(watch, fd.NY_TAXI, year, m))
        run_to_end(stage_landing_stream(spark, fd.NY_TAXI, watch, f"{run}/table",
                                        f"{run}/checkpoint"))
    return staged_by_stream(spark, fd.NY_TAXI, f"{run}/table")
