"""Reading the staged feed tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanmove.sources.feeds import Feed


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a staged feed with its lineage and payload columns."""
    return read_table(spark, folder, feed.name)
