"""Surrogate keys computed from lineage, with no shuffle and no global window.

A fact row's id packs the staged ``record_id`` with the feed's source id, so
ids are unique across feeds sharing a fact table and stable across reloads.
A station version's id packs its natural key with its start date, which is
the dimension's key, so every version gets its own id and a version updated
in place keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_SLOTS = 1000


def fact_id(record_id: Column, feed_source_id: int) -> Column:
    """``record_id * 1000 + source id`` of the feed the row was staged from."""
    return record_id.cast("bigint") * F.lit(FEED_SLOTS) + F.lit(feed_source_id)


def version_id(source_system_id: Column, object_id: Column, start_date: Column) -> Column:
    """Bits 56-62 source id, 24-55 object id, 0-23 start date as days since 1970."""
    src = F.shiftleft(source_system_id.cast("bigint"), 56)
    obj = F.shiftleft(object_id.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)), 24)
    day = F.unix_date(start_date).cast("bigint").bitwiseAND(F.lit(0xFFFFFF))
    return src.bitwiseOR(obj).bitwiseOR(day)
