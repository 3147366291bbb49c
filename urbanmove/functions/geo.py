"""Great-circle distance by the spherical law of cosines.

With angles in radians, ``c = sin(lat1)sin(lat2) + cos(lat1)cos(lat2)cos(lon1-lon2)``
is clamped to [-1, 1]; miles are ``degrees(acos c) * 60 * 1.1515`` and
kilometres multiply that by 1.609344.  Identical points are exactly 0 and any
NULL coordinate gives NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Nautical-mile based constants of the distance formula.
MINUTES_PER_DEGREE = 60.0
STATUTE_MILES_PER_NAUTICAL = 1.1515
KM_PER_MILE = 1.609344
# Radius of the sphere on which the formula measures.
RADIUS_KM = math.degrees(MINUTES_PER_DEGREE * STATUTE_MILES_PER_NAUTICAL * KM_PER_MILE)
CUBE = ("cx", "cy", "cz")


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 unit: str = "K") -> Column:
    """Distance between two points as a double; unit 'K' km, anything else miles."""
    la1, lo1, la2, lo2 = (c.cast("double") for c in (lat1, lon1, lat2, lon2))
    cos_c = (F.sin(F.radians(la1)) * F.sin(F.radians(la2))
             + F.cos(F.radians(la1)) * F.cos(F.radians(la2)) * F.cos(F.radians(lo1 - lo2)))
    clamped = F.greatest(F.least(cos_c, F.lit(1.0)), F.lit(-1.0))
    miles = F.degrees(F.acos(clamped)) * F.lit(MINUTES_PER_DEGREE * STATUTE_MILES_PER_NAUTICAL)
    dist = miles * F.lit(KM_PER_MILE) if unit.upper() == "K" else miles
    any_null = la1.isNull() | lo1.isNull() | la2.isNull() | lo2.isNull()
    same = (la1 == la2) & (lo1 == lo2)
    return F.when(any_null, F.lit(None).cast("double")).when(same, F.lit(0.0)).otherwise(dist)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in kilometres as decimal(18,4)."""
    return great_circle(lat1, lon1, lat2, lon2, "K").cast("decimal(18,4)")


def cube_of(latitude: Column, longitude: Column, edge_km: float) -> list[Column]:
    """The cube ``CUBE`` of edge ``edge_km`` that holds a point of the formula's sphere.

    A chord is never longer than its arc, so points at most ``edge_km`` apart lie
    in the same cube or in neighbouring ones.
    """
    lat, lon = F.radians(latitude.cast("double")), F.radians(longitude.cast("double"))
    position = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(F.lit(RADIUS_KM) * x / edge_km).alias(name) for name, x in zip(CUBE, position)]


def in_neighbouring_cubes(points: DataFrame) -> DataFrame:
    """Each row 27 times: once for its own cube and once for each cube around it."""
    for name in CUBE:
        points = points.withColumn(name, F.explode(F.array(*[F.col(name) + d for d in (-1, 0, 1)])))
    return points


def grid_corner(coordinate: Column) -> Column:
    """The lower edge of the 0.01 degrees in which a coordinate lies."""
    return (F.floor(coordinate * 100) / 100).cast("decimal(6,2)")


def register_distance(spark: SparkSession) -> None:
    """Let the session's SQL call ``calculate_distance(lat1, lon1, lat2, lon2, units)``.

    Units 'K' give kilometres; any other text and NULL give statute miles.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION calculate_distance(
            lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE, units STRING)
        RETURNS DOUBLE
        RETURN CASE
            WHEN lat1 IS NULL OR lon1 IS NULL OR lat2 IS NULL OR lon2 IS NULL THEN NULL
            WHEN lat1 = lat2 AND lon1 = lon2 THEN 0D
            ELSE degrees(acos(greatest(-1D, least(1D,
                     sin(radians(lat1)) * sin(radians(lat2))
                     + cos(radians(lat1)) * cos(radians(lat2)) * cos(radians(lon1 - lon2))))))
                 * {MINUTES_PER_DEGREE * STATUTE_MILES_PER_NAUTICAL}D
                 * CASE WHEN units = 'K' THEN {KM_PER_MILE}D ELSE 1D END
        END""")
