"""Feed files as their publishers deliver them: headers of their own, surplus columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.sources.feeds import Feed
from urbanmove.sources.landing import READ_OPTIONS


def read_delivered(spark: SparkSession, path: str, feed: Feed, separator: str = ",") -> DataFrame:
    """The feed's columns of one delivered file or folder, as exact text.

    Columns are found by their header, in any order and case and with spaces for
    underscores; others are left out.  A missing column fails at once, a
    malformed record when it is read.
    """
    rows = (spark.read.options(**READ_OPTIONS).option("sep", separator).option("mode", "FAILFAST")
            .option("columnPruning", "false").csv(path))
    headers = {h.strip().lower().replace(" ", "_"): h for h in rows.columns}
    if missing := [c for c in feed.columns if c not in headers]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return rows.select(*(F.col(f"`{headers[c]}`").alias(c) for c in feed.columns))
