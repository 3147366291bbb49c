"""Gapless numbering inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanmove.llm.columns import unused

ROWS_PER_BUCKET = 50_000
LEAST_BUCKETS = 64


def number_within(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, without gaps.

    A group may hold most of the rows, so it is numbered in buckets: rows are
    dealt to buckets by a hash of ``order``, numbered inside their bucket, and
    moved up by the sizes of the buckets before it.  ``order`` must tell rows
    apart; rows equal in all of it are interchangeable and get successive
    numbers.  ``rows`` is read three times, each time only the columns needed.
    """
    buckets = max(LEAST_BUCKETS, rows.count() // ROWS_PER_BUCKET)
    bucket, size, start, place = (unused(rows, n) for n in ("_bucket", "_size", "_start", "_inside"))
    dealt = rows.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(group, bucket).agg(F.count(F.lit(1)).alias(size))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, bucket, F.coalesce(F.sum(size).over(before), F.lit(0)).alias(start))
    inside = Window.partitionBy(group, bucket).orderBy(*order)
    return (dealt.withColumn(place, F.row_number().over(inside) - 1)
            .join(starts, [group, bucket])
            .withColumn(name, F.col(start) + F.col(place))
            .drop(bucket, place, start))
