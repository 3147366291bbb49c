"""Keeping the latest of repeated staged records.

Both operators partition by the business key and keep the row with the
highest ``record_id`` (top-1 per group), so Spark plans one hash exchange on
the key and a per-partition sort; Catalyst inserts a partial group limit
before the exchange.  NULL keys group together, as ``GROUP BY`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = "record_id") -> DataFrame:
    """Rows with the highest ``order`` per value of ``keys``; one row per key."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def dedup_full_payload(df: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Collapse rows equal in every payload column to the most recently staged one.

    Text compares exactly, so '12.5' and '12.50' stay apart; NULL equals NULL.
    """
    return latest_per_key(df, payload)


def payload_groups(df: DataFrame, payload: Sequence[str]) -> DataFrame:
    """One row per distinct payload: its highest record_id and its row count.

    A hash aggregate with map-side partial aggregation: only the payload, a
    max and a count cross the shuffle.
    """
    return df.groupBy(*payload).agg(F.max("record_id").alias("record_id"),
                                     F.count(F.lit(1)).alias("copies"))


def payload_digest(payload: Sequence[str]) -> Column:
    """A 128-bit digest that is the same for rows equal in every payload column.

    Each text goes in with its length and NULL as a mark of its own, so that
    neither text moved to the next column nor an empty text gives the same digest.
    """
    texts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in payload]
    return F.unhex(F.md5(F.concat(*texts)))
