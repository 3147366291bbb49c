"""Broadcast only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row bound for broadcasting a dimension-sized side.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a
    large side; beyond the bound the join is left to the planner and to
    adaptive execution (sort-merge with skew splitting).  Callers pass a side
    that is already materialised, so the count does not recompute it.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_within(df: DataFrame, bound_rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when a known upper bound on its rows fits.

    For tables derived from an already counted, materialised table (a
    dimension's versions or name ranges), the bound comes from that count, so
    the derived plan is not run an extra time just to be measured.
    """
    return F.broadcast(df) if bound_rows <= max_rows else df
