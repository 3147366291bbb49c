"""Taxi trips stored by trip id and joined to their locations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.small_city import write_city
from urbanmove.plans.trip_areas import (fares_by_pickup_area, store_by_trip, taxi_fares_by_area_report,
                                        trips_with_locations)
from urbanmove.plans.warehouse import Warehouse


def _warehouse(spark, folder: str, trips: int) -> Warehouse:
    """Trips 0, 1, 2, ...; the odd ones have a pickup place, and one location has no trip."""
    wh = Warehouse(spark, folder)
    ids = spark.range(trips + 1).withColumn("date_id", F.expr("DATE'2017-01-01' + CAST(id % 3 AS INT)"))
    place = F.when(F.col("id") % 2 == 1, F.lit("38.987654").cast("decimal(9,6)"))
    known = {
        "fact_taxi_trips": ids.where(F.col("id") < trips).withColumns(
            {"city_id": F.lit(1), "trip_cost_fare": F.col("id").cast("decimal(18,4)")}),
        "fact_taxi_trip_locations": ids.withColumns(
            {"taxi_trip_id": F.col("id"), "pickup_latitude": place, "pickup_longitude": -place})}
    for table, rows in known.items():
        missing = {f.name: F.lit(None).cast(f.dataType) for f in wh.schema_of(table) if f.name not in rows.columns}
        wh.replace_days(table, rows.withColumns(missing), "2017-01-01", "2017-01-03")
    return wh


def test_joining_stored_trips_moves_no_rows(spark, tmp_path):
    wh = _warehouse(spark, str(tmp_path / "City-1"), 1000)
    for trips_per_bucket in (2_000_000, 90):
        joined = trips_with_locations(spark, store_by_trip(wh, trips_per_bucket))
        assert joined.count() == 1000 and joined.where("(id % 2 = 1) = (pickup_latitude IS NOT NULL)").count() == 1000
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    areas = {r["cell_latitude"]: r for r in fares_by_pickup_area(joined).collect()}
    assert areas.keys() == {None, Decimal("38.98")}
    assert areas[Decimal("38.98")]["cell_longitude"] == Decimal("-38.99")
    assert (areas[None]["trips"], areas[None]["fare"]) == (500, sum(range(0, 1000, 2)))


def test_fares_of_the_small_city(spark, tmp_path):
    write_city(spark, str(tmp_path))
    rows = {(r["city_id"], r["cell_latitude"], r["cell_longitude"], r["trips"], r["fare"])
            for r in taxi_fares_by_area_report(spark, str(tmp_path)).collect()}
    dc = next(r for r in rows if r[1] is not None)
    assert dc[1:] == (Decimal("38.90"), Decimal("-77.00"), 1, Decimal("5.5"))
    assert sum(r[3] for r in rows) == 3
