"""Staging landed CSV folders with lineage.

A load reads the folder by position with the feed's fixed all-text schema
(headers are skipped and give no names) and fails whole on a line with the
wrong number of fields; the append only commits when every line was read.

Record ids follow file order without a global sort: rows are counted per
landed file (a small aggregate, one row per file), running offsets over the
files in name order give each file its first id, and a row's id is its
file's offset plus its position in the file.  Files are read whole, one task
per file, so positions follow line order.  They are parsed once; the parsed
lines are kept as Parquet until the load has ended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from urbanmove.functions.times import event_time
from urbanmove.operators.sizing import broadcast_if_small
from urbanmove.sources import feeds as fd
from urbanmove.sources.landing import read_landed
from urbanmove.workspace import written_once


def number_in_file_order(rows: DataFrame, start_after: int = 0, malformed: Column | None = None) -> DataFrame:
    """Add ``record_id``: 1-based line order across files sorted by path,
    continuing above ``start_after``.  ``__file`` decides the order of files, and
    ``__pos``, if given, that of lines; else lines are in the order in which they
    are read.  Files with any ``malformed`` row are left out."""
    tagged = rows if "__pos" in rows.columns else rows.select("*", F.monotonically_increasing_id().alias("__pos"))
    per_file = tagged.groupBy("__file").agg(F.min("__pos").alias("__base"),
                                            F.count(F.lit(1)).alias("__n"),
                                            F.bool_or(F.lit(False) if malformed is None else malformed)
                                            .alias("__bad")).where("NOT __bad")
    w = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("__file", "__base",
                              F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"))
    rid = (F.lit(start_after) + F.col("__offset") + (F.col("__pos") - F.col("__base")) + 1)
    return (tagged.join(broadcast_if_small(offsets), "__file")
            .withColumn("record_id", rid.cast("bigint"))
            .drop("__file", "__pos", "__base", "__offset"))


@dataclass(frozen=True)
class StagedLoad:
    """What one load appended to a staging table."""

    table: str
    first_id: int
    rows: int
    # Rows without a readable event time; None for a feed without event times.
    unreadable: int | None


def parsed_lines(spark, feed: fd.Feed, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """Landed lines of ``folder`` with their file and their place in it."""
    landed = read_landed(spark, feed, folder, encoding=encoding, strict=True)
    return landed.select("*", F.col("_metadata.file_path").alias("__file"),
                         F.monotonically_increasing_id().alias("__pos"))


def staged_rows(lines: DataFrame, feed: fd.Feed, start_after: int = 0) -> DataFrame:
    """Parsed lines as staged rows of ``feed`` with lineage."""
    rows = number_in_file_order(lines, start_after).withColumns({
        "ingested_at": F.current_timestamp(),
        "source_system": F.lit(feed.source_system),
    })
    if feed.event_column is not None:
        rows = rows.withColumn("event_date", event_time(feed).cast("date"))
    return rows.select(*feed.staging_schema().fieldNames())


def stage_folder(wh, feed: fd.Feed, folder: str, encoding: str = "UTF-8") -> StagedLoad:
    """Append a landed folder to the feed's staging table in the warehouse.

    The load's rows and unreadable event times are counted while they are written.
    """
    with written_once(parsed_lines(wh.spark, feed, folder, encoding), "parsed-lines") as lines:
        found = lines.count()
        top = wh.reserve_ids(feed.name, found)
        if not found:
            return StagedLoad(feed.name, top + 1, 0, 0 if feed.event_column else None)
        written = Observation()
        unreadable = F.count_if(F.col("event_date").isNull()) if feed.event_column else F.lit(None).cast("long")
        wh.append_staged(feed.name, staged_rows(lines, feed, top).observe(
            written, F.count(F.lit(1)).alias("rows"), unreadable.alias("unreadable")))
        return StagedLoad(feed.name, top + 1, written.get["rows"], written.get["unreadable"])
