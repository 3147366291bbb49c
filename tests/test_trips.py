"""Travel times of both modes side by side, and samples of trips."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.small_city import write_city
from urbanmove.plans.estimates import sample_trips
from urbanmove.plans.jobs import QUARTER_FIRST, QUARTER_LAST, Feeds
from urbanmove.plans.reports import QuarterFacts
from urbanmove.plans.trips import bike_or_taxi_faster


def test_bike_beats_the_slower_taxi(spark, tmp_path):
    write_city(spark, str(tmp_path))
    feeds = Feeds.from_folder(spark, str(tmp_path))
    # Taxis now go from station A to station B, in 20 and 30 minutes; the bike took 10.
    ride = feeds["dc_taxi"].where("record_id = 1").withColumn("destination_block_longitude", F.lit("-77.01"))
    feeds.frames["dc_taxi"] = ride.withColumn("destinationdatetime_tr", F.lit("01-01-2017 10:50")).unionByName(
        ride.withColumns({"record_id": F.lit(9).cast("bigint"), "destinationdatetime_tr": F.lit("01-01-2017 11:00")}))
    found = bike_or_taxi_faster(QuarterFacts(feeds, QUARTER_FIRST, QUARTER_LAST)).collect()
    assert [tuple(r) for r in found] == [(1, Decimal("38.90"), Decimal("-77.00"), Decimal("38.90"), Decimal("-77.02"),
                                          2, 1, 1500.0, 600.0, True)]


def test_samples_are_repeatable_and_even(spark, tmp_path, data_dir):
    write_city(spark, str(tmp_path))
    every = sample_trips(Feeds.from_folder(spark, str(tmp_path)), fraction=1)
    assert {(r["feed"], r["record_id"]) for r in every.collect()} == {
        ("dc_taxi", 1), ("ny_taxi", 2), ("ny_taxi", 3), ("dc_bike", 1), ("dc_bike", 2), ("dc_bike", 3),
        ("ny_bike", 2), ("ny_bike", 3)}

    feeds = Feeds.from_folder(spark, f"{data_dir}/sf0.001")
    moved = Feeds({name: rows.repartition(5) for name, rows in feeds.frames.items()})
    whole, first, again, other = ({tuple(r) for r in sample_trips(f, part, seed).collect()} for f, part, seed in (
        (feeds, 1, 17), (feeds, 0.3, 17), (moved, 0.3, 17), (feeds, 0.3, 18)))
    assert first == again != other and first | other <= whole
    for sample in (first, other):
        assert abs(len(sample) - 0.3 * len(whole)) < 4 * (0.3 * 0.7 * len(whole)) ** 0.5
