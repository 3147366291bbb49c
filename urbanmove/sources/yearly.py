"""Feeds whose source keeps one table per year."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.sources.feeds import Feed
from urbanmove.sources.landing import land_csv, landing_folder, month_rows, read_landed


@dataclass(frozen=True)
class YearlySource:
    """Where the table of a year lies: ``{year}`` in ``location`` stands for the year."""

    location: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def table(self, spark: SparkSession, feed: Feed, year: int) -> DataFrame:
        """The feed's columns, found by name; fails if there is no table for the year."""
        rows = spark.read.format(self.format).options(**self.options).load(self.location.format(year=year))
        return rows.select(*feed.columns)


def months_between(first: str, last: str) -> Iterator[tuple[int, int]]:
    """Year and month of every month from ``first`` to ``last``, such as ``2016-03``."""
    month, end = (dt.date.fromisoformat(f"{m}-01") for m in (first, last))
    while month <= end:
        yield month.year, month.month
        month = (month + dt.timedelta(days=31)).replace(day=1)


def land_months(spark: SparkSession, source: YearlySource, feed: Feed, first: str, last: str, root: str) -> DataFrame:
    """Land the feed's months ``first`` to ``last`` under ``root``, each from its own year's table.

    Only the tables of these years are read, and all of them are opened before
    anything is written.  Returns the landed rows with their ``source_year``.
    """
    months = list(months_between(first, last))
    tables = {year: source.table(spark, feed, year) for year, _ in months}
    landed = []
    for year, month in months:
        folder = landing_folder(root, feed, year, month)
        land_csv(month_rows(tables[year], feed, year, month), feed, folder)
        landed.append(read_landed(spark, feed, folder).select(F.lit(year).alias("source_year"), *feed.columns))
    return reduce(DataFrame.unionByName, landed)
