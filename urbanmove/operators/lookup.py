"""Source-system and city lookups.

The source-system lookup is a five-row literal seeded by the warehouse; the
city of a staged row follows from its ``source_system`` text by an exact name
match.  As the lookup is a literal it is applied as a ``CASE`` expression,
which stays inside whole-stage code generation and needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.sources.feeds import CITIES, SOURCE_SYSTEMS, WEATHER_LOCATION_CITY


def _case(col: Column, pairs, cast: str) -> Column:
    expr = None
    for key, value in pairs:
        if value is None:
            continue
        cond = col == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return (expr if expr is not None else F.lit(None)).cast(cast)


def city_of_source(source_system: Column) -> Column:
    """City id of a source-system name; NULL for names outside the lookup."""
    return _case(source_system, [(n, c) for _, n, c in SOURCE_SYSTEMS], "int")


def source_id_of(source_system: Column) -> Column:
    """Source-system id of a name; NULL for names outside the lookup."""
    return _case(source_system, [(n, i) for i, n, _ in SOURCE_SYSTEMS], "int")


def city_of_location(location: Column) -> Column:
    """City id of a weather location; NULL for other places."""
    return _case(location, WEATHER_LOCATION_CITY, "int")


def source_systems_frame(spark: SparkSession) -> DataFrame:
    """The source-system lookup as a DataFrame (id, name, city_id)."""
    return spark.createDataFrame(list(SOURCE_SYSTEMS), "id int, name string, city_id int")


def cities_frame(spark: SparkSession) -> DataFrame:
    """The city dimension as a DataFrame (id, abbreviation, name)."""
    return spark.createDataFrame(list(CITIES), "id int, abbreviation string, name string")
