"""Station groups by the hours of their departures, from random profiles."""

from __future__ import annotations

import numpy as np
import pytest

from urbanmove.plans.clusters import usage_clusters

SCHEMA = "source_system_id int, source_system_object_id int, profile array<double>"


def _profiles(stations: int, distinct: int) -> list[tuple]:
    shares = np.random.default_rng(3).dirichlet(np.full(24, 0.3), distinct).round(12)
    return [(3, n, shares[n % distinct].tolist()) for n in range(stations)]


@pytest.mark.parametrize("stations, distinct, groups", [(80, 80, 4), (30, 3, 3), (5, 5, 4), (1, 1, 1), (0, 1, 0)])
def test_groups_are_settled_and_all_used(spark, stations, distinct, groups):
    rows = _profiles(stations, distinct)
    found = [{r.source_system_object_id: r.cluster for r in usage_clusters(
        spark.createDataFrame(order, SCHEMA).repartition(parts), 4).collect()}
        for order, parts in ((rows, 1), (rows[::-1], 5))]
    assert found[0] == found[1]
    assert set(found[0].values()) == set(range(1, groups + 1))
    if rows:
        x, cluster = np.array([r[2] for r in rows]), np.array([found[0][r[1]] for r in rows])
        centres = np.array([x[cluster == c].mean(axis=0) for c in range(1, groups + 1)])
        apart = np.linalg.norm(x[:, None] - centres, axis=2)
        assert (apart[np.arange(len(x)), cluster - 1] <= apart.min(axis=1) + 1e-6).all()
