"""Two days of a made-up city pair, small enough to work out every result by hand.

DC has stations A and B; B is renamed Bee in the snapshot of 1 February.  New
York has stations 10 and 11.  Some trips are staged twice, name no known station
or carry an unreadable time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from urbanmove.sources import feeds as fd


def _utc(month: int, day: int) -> dt.datetime:
    return dt.datetime(2017, month, day, 6, tzinfo=dt.timezone.utc)


def _station(objectid: str, name: str, longitude: str, month: int) -> dict:
    return {"objectid": objectid, "name": name, "latitude": "38.9", "longitude": longitude,
            "ingested_at": _utc(month, 1)}


def _dc_ride(start: str, end: str, a: str, b: str) -> dict:
    return {"start_date": start, "end_date": end, "start_station": a, "end_station": b, "duration": "600",
            "bike_number": "W1", "member_type": "Member"}


def _ny_ride(start: str, stop: str, a: str | None, b: str) -> dict:
    place = {"10": "40.70", "11": "40.71", None: None}
    return {"starttime": start, "stoptime": stop, "tripduration": "1200", "bikeid": "7",
            "start_station_id": a, "start_station_name": a and f"NY {a}", "start_station_latitude": place[a],
            "start_station_longitude": a and "-74.0", "end_station_id": b, "end_station_name": f"NY {b}",
            "end_station_latitude": place[b], "end_station_longitude": "-74.0"}


_NY_TAXI = {"pickup_datetime": "2017-01-01 10:15:00", "dropoff_datetime": "2017-01-01 10:45:00",
            "passenger_count": "1.0", "trip_distance": "1", "fare_amount": "10", "tip_amount": "2",
            "total_amount": "12", "payment_type": "1"}
_DC_TAXI = {"origindatetime_tr": "01-01-2017 10:30", "destinationdatetime_tr": "01-01-2017 10:40",
            "origin_block_latitude": "38.9", "origin_block_longitude": "-77.0",
            "destination_block_latitude": "38.9", "destination_block_longitude": "-77.0",
            "fareamount": "5.5", "gratuityamount": None, "totalamount": "5.5", "paymenttype": "Cash"}

ROWS = {
    "dc_bike_stations": [_station("1", "A", "-77.00", 1), _station("2", "B", "-77.01", 1),
                         _station("1", "A", "-77.00", 2), _station("2", "Bee", "-77.01", 2)],
    "dc_bike": [_dc_ride("2017-01-01 08:50", "2017-01-01 09:00", "A", "B"),
                _dc_ride("2017-01-01 09:00", "2017-01-01 09:10", "A", "Nowhere"),
                _dc_ride("2017-02-02 09:00", "2017-02-02 09:10", "Bee", "A"),
                _dc_ride("junk", "2017-02-02 09:10", "A", "A")],
    "ny_bike": [_ny_ride("2017-01-01T10:05:00", "2017-01-01T10:25:00", "10", "11")] * 2
               + [_ny_ride("2017-01-01T11:05:00", "2017-01-01T11:25:00", None, "10")],
    "dc_taxi": [_DC_TAXI, _DC_TAXI | {"origindatetime_tr": "13-32-2017 25:61"}],
    "ny_taxi": [_NY_TAXI, _NY_TAXI, _NY_TAXI | {"pickup_datetime": "2017-01-01 11:00:00",
                                                "passenger_count": "-1"}],
    "weather_hist": [{"location": place, "date_time": "2017-01-01 10:00:00", "tempc": t, "precipmm": rain,
                      "totalsnow_cm": "0.0"}
                     for place, t, rain in (("washington-dc", "3", "0.0"), ("new-york", "1", "9.9"),
                                            ("new-york", "2", "0.4"))],
}


def write_city(spark: SparkSession, folder: str) -> None:
    """The staged feeds as Parquet tables, rows numbered from 1."""
    for name, rows in ROWS.items():
        feed = fd.FEEDS[name]
        schema = "record_id bigint, ingested_at timestamp, source_system string, " + ", ".join(
            f"{c} string" for c in feed.columns)
        (spark.createDataFrame([(n, r.get("ingested_at", _utc(2, 5)), feed.source_system,
                                 *(r.get(c) for c in feed.columns)) for n, r in enumerate(rows, start=1)], schema)
         .coalesce(1).write.parquet(f"{folder}/{name}.parquet"))
