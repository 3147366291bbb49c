"""Specifications of the six staged feeds and the source-system lookup.

Each feed is described once: its payload columns in load order, the column
holding its event time and how that text is written, and the source system
whose rows it carries.  Loaders, deduplication and conformance are written
against these specs, so the six feeds share one implementation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LINEAGE_COLUMNS = ("record_id", "ingested_at", "source_system")

# Source systems in seed order: (id, name, city id).  City 1 is Washington DC,
# city 2 is New York; the weather service belongs to no city.
SOURCE_SYSTEMS = (
    (1, "dc taxi", 1),
    (2, "ny taxi", 2),
    (3, "dc bike", 1),
    (4, "ny bike", 2),
    (5, "wwo", None),
)

# Cities: (id, abbreviation, name).
CITIES = ((1, "dc", "Washington DC"), (2, "ny", "New York"))

# Weather locations that belong to a city (location text, city id).
WEATHER_LOCATION_CITY = (("washington-dc", 1), ("new-york", 2))

# Event-time text layouts.
MDY_MINUTES = "mdy_minutes"  # MM-dd-yyyy HH:mm, '-' or '/', optional :ss
ISO = "iso"  # yyyy-MM-dd HH:mm:ss, optional fraction
YMD_MINUTES = "ymd_minutes"  # yyyy-MM-dd HH:mm, optional :ss
YMD_SECONDS = "ymd_seconds"  # yyyy-MM-dd HH:mm:ss


@dataclass(frozen=True)
class Feed:
    name: str
    source_system: str
    columns: tuple[str, ...]
    event_column: str | None
    time_layout: str | None
    city_id: int | None
    landing: tuple[str, ...]

    @property
    def source_id(self) -> int:
        return next(i for i, n, _ in SOURCE_SYSTEMS if n == self.source_system)

    def payload_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    def staging_schema(self) -> T.StructType:
        fields = [
            T.StructField("record_id", T.LongType(), False),
            T.StructField("ingested_at", T.TimestampType(), False),
            T.StructField("source_system", T.StringType(), False),
        ] + list(self.payload_schema().fields)
        if self.event_column is not None:
            fields.append(T.StructField("event_date", T.DateType(), True))
        return T.StructType(fields)


DC_TAXI = Feed(
    name="dc_taxi",
    source_system="dc taxi",
    columns=(
        "fareamount", "gratuityamount", "totalamount", "paymenttype", "mileage", "duration",
        "origin_block_latitude", "origin_block_longitude",
        "destination_block_latitude", "destination_block_longitude",
        "origindatetime_tr", "destinationdatetime_tr",
    ),
    event_column="origindatetime_tr",
    time_layout=MDY_MINUTES,
    city_id=1,
    landing=("dc", "taxi"),
)

NY_TAXI = Feed(
    name="ny_taxi",
    source_system="ny taxi",
    columns=(
        "pickup_datetime", "dropoff_datetime", "pickup_longitude", "pickup_latitude",
        "dropoff_longitude", "dropoff_latitude", "passenger_count", "trip_distance",
        "fare_amount", "tip_amount", "total_amount", "payment_type",
    ),
    event_column="pickup_datetime",
    time_layout=ISO,
    city_id=2,
    landing=("ny", "taxi"),
)

DC_BIKE = Feed(
    name="dc_bike",
    source_system="dc bike",
    columns=(
        "duration", "start_date", "end_date", "start_station_number", "start_station",
        "end_station_number", "end_station", "bike_number", "member_type",
    ),
    event_column="start_date",
    time_layout=YMD_MINUTES,
    city_id=1,
    landing=("dc", "bike"),
)

NY_BIKE = Feed(
    name="ny_bike",
    source_system="ny bike",
    columns=(
        "tripduration", "starttime", "stoptime", "start_station_id", "start_station_name",
        "start_station_latitude", "start_station_longitude", "end_station_id",
        "end_station_name", "end_station_latitude", "end_station_longitude", "bikeid",
        "usertype", "birth_year", "gender", "customer_plan",
    ),
    event_column="starttime",
    time_layout=ISO,
    city_id=2,
    landing=("ny", "bike"),
)

DC_STATIONS = Feed(
    name="dc_bike_stations",
    source_system="dc bike",
    columns=("objectid", "latitude", "longitude", "name"),
    event_column=None,
    time_layout=None,
    city_id=1,
    landing=("dc", "bike_stations"),
)

WEATHER = Feed(
    name="weather_hist",
    source_system="wwo",
    columns=(
        "location", "date_time", "totalsnow_cm", "feelslikec", "humidity", "precipmm",
        "tempc", "visibility", "windspeedkmph",
    ),
    event_column="date_time",
    time_layout=YMD_SECONDS,
    city_id=None,
    landing=("weather",),
)

FEEDS = {f.name: f for f in (DC_TAXI, NY_TAXI, DC_BIKE, NY_BIKE, DC_STATIONS, WEATHER)}
TRIP_FEEDS = (DC_TAXI, NY_TAXI, DC_BIKE, NY_BIKE)
TIMED_FEEDS = (DC_TAXI, NY_TAXI, DC_BIKE, NY_BIKE, WEATHER)

# Weather measures, stored as decimal(18,4) in the fact table.
WEATHER_MEASURES = (
    "totalsnow_cm", "feelslikec", "humidity", "precipmm", "tempc", "visibility", "windspeedkmph",
)
