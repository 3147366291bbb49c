"""Sites for new stations, compared with distances to every station."""

from __future__ import annotations

import math
import random
from collections import Counter

from urbanmove.plans.sites import new_station_sites


def _km(a, b, c, d) -> float:
    if (a, b) == (c, d):
        return 0.0
    a, b, c, d = map(math.radians, (a, b, c, d))
    cosine = math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d)
    return math.degrees(math.acos(max(-1, min(1, cosine)))) * 60 * 1.1515 * 1.609344


def _table(spark, rows: list[tuple], **types: str):
    text = [tuple(None if x is None else str(x) for x in row) for row in rows]
    return spark.createDataFrame(text, ", ".join(f"{name} string" for name in types)).selectExpr(
        *[f"CAST({name} AS {kind}) AS {name}" for name, kind in types.items()])


def test_sites_equal_those_by_all_distances(spark):
    rng = random.Random(4)
    stations = [(round(38.9 + rng.random() / 20, 6), round(-77 + rng.random() / 20, 6)) for _ in range(12)]
    pickups = [(round(38.86 + rng.random() / 8, 6), round(-77.04 + rng.random() / 8, 6)) for _ in range(1500)]
    trips = [(rng.choice((0, 1.5, 5, 5.0001, -1, None)), *p) for p in [*pickups, *pickups[:300], *stations, (0, 0)]]
    trips += [(1, None, -77.0), (1, 38.9, None)]
    expected = Counter()
    for distance, *place in trips:
        if distance is not None and 0 <= distance <= 5 and None not in place:
            if 0.5 < min(_km(*place, *s) for s in stations) <= 2:
                expected[tuple(math.floor(x * 100) / 100 for x in place)] += 1

    # Closed versions and those without a place serve nobody.
    versions = [(None, *s) for s in stations] + [("2017-01-31", *p) for p in pickups[:50]] + [(None, 38.9, None)]
    dimension = _table(spark, versions, record_end_date="date", latitude="decimal(9,6)", longitude="decimal(9,6)")
    taxi = _table(spark, trips, trip_distance="decimal(18,4)", pickup_latitude="decimal(9,6)",
                  pickup_longitude="decimal(9,6)")
    found = {(float(r[0]), float(r[1])): r[2] for r in new_station_sites(taxi, dimension).select(
        "cell_latitude", "cell_longitude", "taxi_trips").collect()}
    assert found == expected and len(found) > 20
    assert new_station_sites(taxi, dimension.limit(0)).count() == 0
