"""Graph, model, SCD and report checks against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanmove.functions.geo import great_circle
from urbanmove.operators import stations as st
from urbanmove.plans import models, network, reports
from urbanmove.plans.jobs import QUARTER_FIRST, QUARTER_LAST, Feeds, station_history


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    return Feeds.from_folder(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def history(feeds):
    return station_history(feeds)


def test_pagerank_matches_power_iteration(spark, feeds):
    edges = network.ny_trip_edges(feeds["ny_bike"])
    got = {r["id"]: r["rank"] for r in network.weighted_pagerank(edges).collect()}
    e = [(r["src"], r["dst"], r["weight"]) for r in edges.collect()]
    ids = sorted({a for a, _, _ in e} | {b for _, b, _ in e})
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for a, b, w in e:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
        r = 0.15 / n + 0.85 * (p @ r + dangling / n)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for v, i in idx.items():
        assert math.isclose(got[v], r[i], rel_tol=1e-6)


def test_components_match_union_find(spark, feeds, history):
    from urbanmove.plans import facts
    bike = facts.bike_trips(feeds["dc_bike"], feeds["ny_bike"], history, QUARTER_FIRST,
                            QUARTER_LAST)
    got = {(r[0], r[1]): r[2] for r in network.station_components(bike, history).collect()}
    keys = {r["id"]: (r["source_system_id"], r["source_system_object_id"])
            for r in history.collect()}
    parent = {k: k for k in keys.values()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in bike.select("start_station_id", "end_station_id").collect():
        a, b = find(keys[r[0]]), find(keys[r[1]])
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    want = {k: min(m[1] for m in members) for members in groups.values() for k in members}
    assert got == want


def test_history_invariants(history):
    rows = history.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r["source_system_id"], r["source_system_object_id"]), []).append(r)
    assert len({r["id"] for r in rows}) == len(rows)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["record_start_date"])
        assert sum(v["record_end_date"] is None for v in versions) == 1
        assert versions[-1]["record_end_date"] is None
        for a, b in zip(versions, versions[1:]):
            assert a["record_end_date"] is not None
            assert (b["record_start_date"] - a["record_end_date"]).days == 1
            assert (a["name"], a["latitude"], a["longitude"]) != (b["name"], b["latitude"],
                                                                   b["longitude"])


def test_replaying_days_changes_nothing(spark, feeds, history):
    again = st.build_history(feeds["dc_bike_stations"], feeds["ny_bike"], "2017-02-01",
                             "2017-02-10", history)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in history.collect())


def test_day_by_day_equals_one_pass(spark, feeds):
    dim = st.empty_dimension(spark)
    for d in ("2017-01-30", "2017-01-31", "2017-02-01", "2017-02-02"):
        dim = st.build_history(feeds["dc_bike_stations"], feeds["ny_bike"], d, d, dim)
        dim = dim.checkpoint()
    once = st.build_history(feeds["dc_bike_stations"], feeds["ny_bike"], "2017-01-30",
                            "2017-02-02")
    assert sorted(tuple(r) for r in dim.collect()) == sorted(tuple(r) for r in once.collect())


def test_nearby_pairs_match_all_pairs(spark, history):
    got = {(r[0], r[1], r[2]) for r in reports.nearby_station_pairs(history, 2.0).collect()}
    open_ = history.where("record_end_date IS NULL AND latitude IS NOT NULL "
                          "AND longitude IS NOT NULL")
    a = open_.select(F.col("source_system_id").alias("s"),
                     F.col("source_system_object_id").alias("a"),
                     F.col("latitude").alias("la"), F.col("longitude").alias("lo"))
    b = open_.select(F.col("source_system_id").alias("s"),
                     F.col("source_system_object_id").alias("b"),
                     F.col("latitude").alias("lb"), F.col("longitude").alias("mb"))
    km = great_circle(F.col("la"), F.col("lo"), F.col("lb"), F.col("mb"))
    want = {(r[0], r[1], r[2]) for r in a.join(b, "s").where("a < b")
            .where(km <= 2.0).select("s", "a", "b").collect()}
    assert got == want


def test_hourly_demand_beats_baseline(spark, data_dir):
    q = reports.quarter_facts(spark, f"{data_dir}/sf0.1")
    hourly = reports.hourly_trips_with_weather(q.taxi, q.bike, q.weather, q.first, q.last)
    res = models.hourly_demand(hourly, q.weather)
    assert res.predictions.where("predicted < 0").count() == 0
    assert res.test_mae <= 0.8 * res.baseline_mae


def test_tip_model_beats_baseline(spark, data_dir):
    ny = Feeds.from_folder(spark, f"{data_dir}/sf0.1")["ny_taxi"]
    res = models.taxi_tips(models.card_paid_ny_trips(ny, QUARTER_FIRST, QUARTER_LAST))
    n = res.predictions.count()
    limit = 0.9 if n >= 1000 else 1.0
    assert res.test_mae <= limit * res.baseline_mae


def test_hourly_net_flow_adds_up_to_daily_flows(spark, feeds, history):
    from urbanmove.plans import facts
    bike = facts.bike_trips(feeds["dc_bike"], feeds["ny_bike"], history, QUARTER_FIRST,
                            QUARTER_LAST)
    hourly = reports.station_hourly_net_flow(bike, history)
    assert hourly.where("net_outflow != departures - arrivals").count() == 0
    keys = ["source_system_id", "source_system_object_id", "date_id"]
    summed = hourly.groupBy(*keys).agg(F.sum("departures").alias("d"), F.sum("arrivals").alias("a"))
    daily = reports.station_daily_flows(bike, history)
    # Arrivals may fall on the day after the trip's start.
    joined = daily.where("departures > 0").join(summed.where("d > 0"), keys, "full")
    assert joined.where("d IS NULL OR departures IS NULL OR d != departures").count() == 0
    ended = bike.where("ended_at IS NOT NULL").count()
    assert hourly.agg(F.sum("arrivals")).first()[0] == ended
    total = bike.count()
    assert hourly.agg(F.sum("departures")).first()[0] == total
