"""Joins in which the rows of very frequent keys are dealt over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 64
# A key is frequent if it has more than one in so many rows.
MOST_KEYS = 1000


def most_frequent(keys: DataFrame, times: str) -> DataFrame:
    """Those ``keys`` with more than a thousandth of all ``times``, so fewer than a thousand."""
    total = keys.agg(F.sum(times)).first()[0] or 0
    return keys.where(F.col(times) > total / MOST_KEYS)


def join_spread(rows: DataFrame, side: DataFrame, on: list[str], frequent: DataFrame,
                how: str = "inner") -> DataFrame:
    """Join ``rows``, a written table, with ``side``; keys in the small table
    ``frequent`` are joined in ``PARTS`` parts, each with all of the key's ``side``."""
    frequent = F.broadcast(frequent.select(*on, F.lit(True).alias("is_frequent")))
    parts = F.when(F.col("is_frequent"), F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))
    dealt = rows.withColumn("part", F.monotonically_increasing_id() % PARTS).join(frequent, on, "left")
    dealt = dealt.withColumn("part", F.when(F.col("is_frequent"), F.col("part")).otherwise(0)).drop("is_frequent")
    repeated = side.join(frequent, on, "left").withColumn(
        "part", F.explode(F.coalesce(parts, F.array(F.lit(0).cast("long"))))).drop("is_frequent")
    return dealt.join(repeated, [*on, "part"], how).drop("part")
