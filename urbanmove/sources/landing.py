"""Extracting a month of a feed and landing it as a headered CSV folder.

Landed text must read back byte for byte: leading and trailing spaces are
kept, NULL is written as a bare empty field and empty text as ``""``, and
quotes are escaped by doubling.  Each landing replaces its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanmove.functions.times import event_time, month_range, text_in_days, utc_date
from urbanmove.sources import feeds as fd

# Options shared by landing writes and landed reads.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Charsets Spark reads without enabling the wider set of Java charsets.
STANDARD_CHARSETS = {"UTF-8", "US-ASCII", "ISO-8859-1", "UTF-16", "UTF-16BE", "UTF-16LE",
                     "UTF-32"}
ROWS_PER_FILE = 500_000
# Stands for NULL while reading; a private character, which landed text must not equal.
NULL_MARK = "\ue000"
READ_OPTIONS = dict(CSV_OPTIONS, nullValue=NULL_MARK, emptyValue="", multiLine="true")


def month_rows(staged: DataFrame, feed: fd.Feed, year: int, month: int) -> DataFrame:
    """Rows of ``feed`` whose event time lies in the month (half-open range).

    The DC bike feed is selected by the text of its start date (characters
    1-4 the year, 6-7 the month), as its quarterly source files are.
    """
    if feed is fd.DC_BIKE:
        c = F.col(feed.event_column)
        return staged.where((F.substring(c, 1, 4) == f"{year:04d}")
                            & (F.substring(c, 6, 2) == f"{month:02d}"))
    lo, hi = month_range(year, month)
    ts = event_time(feed)
    return staged.where(text_in_days(feed, lo, hi) & (ts >= F.lit(lo).cast("timestamp_ntz"))
                        & (ts < F.lit(hi).cast("timestamp_ntz")))


def weather_rows(staged: DataFrame, first: str, last: str,
                 locations=("washington-dc", "new-york")) -> DataFrame:
    """Weather readings of the listed locations dated ``first``..``last``."""
    day = event_time(fd.WEATHER).cast("date")
    return staged.where(F.col("location").isin(list(locations))
                        & day.between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def newest_snapshot_rows(stations: DataFrame, snapshot_date: str | None = None) -> DataFrame:
    """Station rows staged on one UTC date, by default the latest such date."""
    day = utc_date(F.col("ingested_at"))
    if snapshot_date is None:
        snapshot_date = stations.agg(F.max(day)).first()[0]
    return stations.where(day == F.lit(str(snapshot_date)).cast("date"))


def landing_folder(root: str, feed: fd.Feed, year: int | None = None,
                   month: int | None = None) -> str:
    """``{root}/{city}/{type}/{Y}/{MM}``, ``{root}/weather/{Y}/{MM}`` or
    ``{root}/dc/bike_stations`` for the undated snapshot."""
    parts = [root.rstrip("/"), *feed.landing]
    if year is not None:
        parts += [f"{year:04d}", f"{month:02d}"]
    return "/".join(parts)


def land_csv(rows: DataFrame, feed: fd.Feed, folder: str) -> None:
    """Write the feed's payload columns, in order, as a headered CSV folder.

    A landed file is later read whole by one task, so its rows are limited.
    """
    def checked(name: str):
        mark = F.raise_error(F.lit(f"{name} equals the character that marks NULL"))
        return F.when(F.col(name) == NULL_MARK, mark).otherwise(F.col(name)).alias(name)

    (rows.select(*map(checked, feed.columns)).write.mode("overwrite").options(**CSV_OPTIONS)
     .option("maxRecordsPerFile", ROWS_PER_FILE).csv(folder))


def read_landed(spark, feed: fd.Feed, folder: str, encoding: str = "UTF-8",
                strict: bool = False) -> DataFrame:
    """Read a landed folder by position with the feed's all-text schema."""
    if encoding.upper().replace("_", "-") not in STANDARD_CHARSETS:
        # Read when the plan runs, so it stays set for the session.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    reader = spark.read.schema(feed.payload_schema()).options(**READ_OPTIONS)
    reader = reader.option("encoding", encoding)
    if strict:
        reader = reader.option("mode", "FAILFAST")
    return reader.csv(folder)
