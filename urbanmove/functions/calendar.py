"""Calendar attributes of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(day: Column) -> list[Column]:
    """Weekday (Monday 0), day of month, ISO week, month, quarter, calendar year."""
    return [
        F.weekday(day).alias("day_of_week"),
        F.dayofmonth(day).alias("day_of_month"),
        F.weekofyear(day).alias("week"),
        F.month(day).alias("month"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
    ]
