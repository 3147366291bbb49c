"""Numeric conversions of staged text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE = "decimal(18,4)"
COORDINATE = "decimal(9,6)"

# Statute miles to kilometres as the taxi feed converts reported distance.
MILES_TO_KM = Decimal("1.60934")

_WHOLE_NUMBER = r"^[0-9]+(\.0*)?$"
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def measure(text: Column) -> Column:
    """Text to decimal(18,4), rounding half up; unreadable text gives NULL."""
    return text.try_cast(MEASURE)


def coordinate(text: Column) -> Column:
    """Text to decimal(9,6), rounding half up; unreadable text gives NULL."""
    return text.try_cast(COORDINATE)


def as_double(text: Column) -> Column:
    """Text to double; unreadable text gives NULL."""
    return text.try_cast("double")


def whole_count(text: Column) -> Column:
    """Digits optionally followed by '.' and zeros, as an int; else NULL.

    '1.0' is 1 and '10' is 10; '', '-1' and '1.5' are NULL.
    """
    digits = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(text.rlike(_WHOLE_NUMBER), digits.try_cast("int"))


def integer_id(text: Column) -> Column:
    """Integer text (surrounding spaces allowed) as an int; else NULL."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def miles_to_km(text: Column) -> Column:
    """Reported miles as decimal(18,4), times 1.60934, rounded half up to 4 places."""
    return (measure(text) * F.lit(MILES_TO_KM)).try_cast(MEASURE)
