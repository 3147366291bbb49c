"""Type-2 history of bike stations.

Candidates
    One row per station natural key ``(source_system_id,
    source_system_object_id)`` and day: DC stations from the snapshot rows
    staged by the end of that day (the latest row per object id wins), NY
    stations from the start and end roles of that day's trips.

History
    Replaying days in order is equivalent to a gaps-and-islands pass: per
    key, ordered by day, a candidate whose name or 6-decimal coordinates
    differ (NULL-safe) from the previous one opens a version, and the next
    such change closes it on the day before.  One window per key does this
    for any number of days at once, so rebuilding a quarter costs the same
    plan as loading one day.  Candidates are reduced to one row per key and
    day before the window, so a hot station adds at most one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanmove.functions.numbers import coordinate, integer_id
from urbanmove.functions.times import event_time, utc_date
from urbanmove.operators.keys import version_id
from urbanmove.operators.lookup import source_id_of
from urbanmove.sources.feeds import NY_BIKE

KEY = ["source_system_id", "source_system_object_id"]
ATTRS = ["name", "latitude", "longitude"]
DIM_COLUMNS = [
    "id", "source_system_id", "source_system_object_id", "record_start_date",
    "record_end_date", "name", "longitude", "latitude",
]
DIM_SCHEMA = (
    "id bigint, source_system_id int, source_system_object_id int, record_start_date date, "
    "record_end_date date, name string, longitude decimal(9,6), latitude decimal(9,6)"
)
CANDIDATE_COLUMNS = KEY + ["day", "name", "latitude", "longitude"]


def _as_date(d) -> Column:
    day = d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))
    return F.lit(day.isoformat()).cast("date")


def _top1(df: DataFrame, keys: list, order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def dc_candidates(stations: DataFrame, first, last) -> DataFrame:
    """DC candidates for the days ``first``..``last`` at the days they change.

    A snapshot row counts from the UTC date it was staged (rows staged before
    ``first`` count from ``first``).  On each day the candidate of an object id
    is its row with the highest ``record_id`` staged so far, so only the days
    on which that row changes are emitted; repeating an unchanged candidate on
    the days in between would change nothing.
    """
    rows = (stations
            .select(source_id_of(F.col("source_system")).alias("source_system_id"),
                    integer_id(F.col("objectid")).alias("source_system_object_id"),
                    F.greatest(utc_date(F.col("ingested_at")), _as_date(first)).alias("day"),
                    "record_id", "name",
                    coordinate(F.col("latitude")).alias("latitude"),
                    coordinate(F.col("longitude")).alias("longitude"))
            .where(F.col("source_system_id").isNotNull()
                   & F.col("source_system_object_id").isNotNull()
                   & (F.col("day") <= _as_date(last))))
    per_day = _top1(rows, KEY + ["day"], [F.col("record_id").desc()])
    earlier = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.max("record_id").over(earlier)
    return (per_day.withColumn("__prev", prev_max)
            .where(F.col("__prev").isNull() | (F.col("record_id") > F.col("__prev")))
            .select(*CANDIDATE_COLUMNS))


def _role(order: int, prefix: str) -> Column:
    return F.struct(
        F.lit(order).alias("role_order"),
        F.col(f"{prefix}_station_id").alias("object_id"),
        F.col(f"{prefix}_station_name").alias("name"),
        F.col(f"{prefix}_station_latitude").alias("latitude"),
        F.col(f"{prefix}_station_longitude").alias("longitude"))


def trip_station_roles(trips: DataFrame, first, last) -> DataFrame:
    """Start and end station roles of NY trips starting on ``first``..``last``.

    Both roles come from one scan through ``inline`` of a two-element array.
    """
    day = event_time(NY_BIKE).cast("date")
    return (trips
            .select("record_id", "source_system", day.alias("day"),
                    F.inline(F.array(_role(0, "start"), _role(1, "end"))))
            .where(F.col("day").between(_as_date(first), _as_date(last))))


def ny_candidates(trips: DataFrame, first, last) -> DataFrame:
    """One NY candidate per station id and day: the role with the highest
    ``record_id``, the start role before the end role on a tie.

    Trips that describe a station alike on one day are first combined by a hash
    aggregate, so that few rows are parsed, shuffled and sorted.
    """
    latest = F.max(F.col("record_id") * 2 + 1 - F.col("role_order")).alias("latest")
    described = (trip_station_roles(trips, first, last)
                 .groupBy("source_system", "object_id", "day", "name", "latitude", "longitude").agg(latest))
    roles = (described
             .select(source_id_of(F.col("source_system")).alias("source_system_id"),
                     integer_id(F.col("object_id")).alias("source_system_object_id"),
                     "day", "latest", "name",
                     coordinate(F.col("latitude")).alias("latitude"),
                     coordinate(F.col("longitude")).alias("longitude"))
             .where(F.col("source_system_id").isNotNull()
                    & F.col("source_system_object_id").isNotNull()))
    return _top1(roles, KEY + ["day"], [F.col("latest").desc()]).select(*CANDIDATE_COLUMNS)


def station_candidates(stations: DataFrame, trips: DataFrame, first, last) -> DataFrame:
    """DC and NY candidates of the days ``first``..``last``."""
    return dc_candidates(stations, first, last).unionByName(ny_candidates(trips, first, last))


def _same_as_previous(w: Window) -> Column:
    same = None
    for a in ATTRS:
        eq = F.col(a).eqNullSafe(F.lag(a).over(w))
        same = eq if same is None else same & eq
    return F.lag("day").over(w).isNotNull() & same


def apply_candidates(dim: DataFrame, candidates: DataFrame) -> DataFrame:
    """The dimension after applying candidates of one or more days in day order.

    A key with no open version opens one on its first candidate day.  A
    candidate equal to the open version changes nothing; a different one
    closes the open version on the day before and opens a successor, or, on
    the open version's own start day, replaces its values in place.
    Candidates dated before the open version's start are ignored, so
    replaying an applied day changes nothing.  Closed versions are kept.
    """
    closed = dim.where(F.col("record_end_date").isNotNull()).select(*DIM_COLUMNS)
    open_ = dim.where(F.col("record_end_date").isNull())
    starts = open_.select(*KEY, F.col("record_start_date").alias("__open_start"))
    cands = (candidates.join(starts, KEY, "left")
             .where(F.col("__open_start").isNull() | (F.col("day") >= F.col("__open_start"))))
    replaced = cands.where(F.col("day") == F.col("__open_start")).select(*KEY)
    prior = (open_.join(replaced, KEY, "left_anti")
             .select(*KEY, F.col("record_start_date").alias("day"), *ATTRS))
    seq = prior.unionByName(cands.select(*CANDIDATE_COLUMNS))
    w = Window.partitionBy(*KEY).orderBy("day")
    changes = (seq.withColumn("__same", _same_as_previous(w))
               .where(~F.col("__same")).drop("__same"))
    nxt = Window.partitionBy(*KEY).orderBy("day")
    versions = changes.select(
        version_id(F.col("source_system_id"), F.col("source_system_object_id"),
                   F.col("day")).alias("id"),
        *KEY,
        F.col("day").alias("record_start_date"),
        F.date_sub(F.lead("day").over(nxt), 1).alias("record_end_date"),
        "name", "longitude", "latitude")
    return closed.unionByName(versions.select(*DIM_COLUMNS))


def empty_dimension(spark) -> DataFrame:
    return spark.createDataFrame([], DIM_SCHEMA)


def build_history(stations: DataFrame, trips: DataFrame, first, last,
                  dim: DataFrame | None = None) -> DataFrame:
    """Replay the days ``first``..``last`` onto ``dim`` (default empty)."""
    base = dim if dim is not None else empty_dimension(stations.sparkSession)
    return apply_candidates(base, station_candidates(stations, trips, first, last))


def classify_changes(dim: DataFrame, candidates: DataFrame) -> DataFrame:
    """'Insert' for candidates without an open version, 'Update' for changed
    ones; unchanged candidates are left out."""
    open_ = dim.where(F.col("record_end_date").isNull()).select(
        *KEY, *[F.col(a).alias(f"__open_{a}") for a in ATTRS], F.lit(True).alias("__has_open"))
    same = None
    for a in ATTRS:
        eq = F.col(a).eqNullSafe(F.col(f"__open_{a}"))
        same = eq if same is None else same & eq
    action = (F.when(F.col("__has_open").isNull(), F.lit("Insert"))
              .when(~same, F.lit("Update")))
    return (candidates.join(open_, KEY, "left")
            .select(*KEY, action.alias("action"), "name", "latitude", "longitude")
            .where(F.col("action").isNotNull()))


def version_as_of(dim: DataFrame, day) -> DataFrame:
    """Per natural key, the version valid on ``day``; a key whose first
    version starts later takes that first version."""
    q = _as_date(day)
    valid = (F.col("record_start_date") <= q) & (
        F.col("record_end_date").isNull() | (F.col("record_end_date") >= q))
    order = [F.when(valid, 0).otherwise(1), F.col("record_start_date").asc()]
    return _top1(dim, KEY, order).select(*DIM_COLUMNS)


def validity_ranges(dim: DataFrame, first_covers_earlier: bool = True) -> DataFrame:
    """Versions with the day range they answer for; the open one covers every
    later day (``valid_to`` NULL).

    With ``first_covers_earlier`` a key's first version also covers every
    earlier day (``valid_from`` NULL).  Without it a day sees only versions
    that had started by then, as when each day is loaded on its own.
    """
    if not first_covers_earlier:
        return dim.select(*DIM_COLUMNS, F.col("record_start_date").alias("valid_from"),
                          F.col("record_end_date").alias("valid_to"))
    first_start = F.min("record_start_date").over(Window.partitionBy(*KEY))
    return dim.select(
        *DIM_COLUMNS,
        F.when(F.col("record_start_date") == first_start, F.lit(None).cast("date"))
        .otherwise(F.col("record_start_date")).alias("valid_from"),
        F.col("record_end_date").alias("valid_to"))


def name_segments(dim: DataFrame, source_system_id: int,
                  first_covers_earlier: bool = True) -> DataFrame:
    """Resolve station names of one system to one version per day range.

    Among versions with the same exact name valid on a day, the larger object
    id wins.  Computed on the dimension only: per name the day axis is cut at
    every version bound, and each piece takes its winning version, so a trip
    matches at most one row and joins never add rows.
    """
    lo_floor = F.lit("0001-01-01").cast("date")
    hi_ceil = F.lit("9999-12-31").cast("date")
    v = (validity_ranges(dim.where(F.col("source_system_id") == source_system_id),
                         first_covers_earlier)
         .where(F.col("name").isNotNull())
         .select("id", "source_system_object_id", "name", "latitude", "longitude",
                 F.coalesce("valid_from", lo_floor).alias("lo"),
                 F.coalesce("valid_to", hi_ceil).alias("hi")))
    bounds = (v.select("name", F.col("lo").alias("seg_from"))
              .unionByName(v.where(F.col("hi") < hi_ceil)
                           .select("name", F.date_add("hi", 1).alias("seg_from")))
              .distinct())
    w = Window.partitionBy("name").orderBy("seg_from")
    segs = bounds.select("name", "seg_from",
                         F.coalesce(F.date_sub(F.lead("seg_from").over(w), 1),
                                    hi_ceil).alias("seg_to"))
    cover = segs.join(v, (segs["name"] == v["name"]) & (v["lo"] <= segs["seg_from"])
                      & (v["hi"] >= segs["seg_from"])).select(
        segs["name"], "seg_from", "seg_to", "id", "source_system_object_id", "latitude",
        "longitude")
    return _top1(cover, ["name", "seg_from"], [F.col("source_system_object_id").desc()])
