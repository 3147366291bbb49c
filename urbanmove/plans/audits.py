"""Audits of saved warehouses: links that lead nowhere, and what changed between two of them.

Parquet tables have no foreign keys, and a load that fails half way can leave a
day without some of its rows.  ``check_warehouse`` names the days to load again;
``compare_warehouses`` shows which days a new load altered.  Both take
``Warehouse(spark, root)`` for any saved warehouse and write to none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanmove.operators.sizing import broadcast_if_small
from urbanmove.plans.warehouse import FACT_TABLES, Warehouse

DATED = {"no_date": ("date_id", "dim_date"), "no_hour": ("hour_id", "dim_hour"), "no_city": ("city_id", "dim_city")}
STATIONS = {"no_start_station": ("start_station_id", "dim_bike_station"),
            "no_end_station": ("end_station_id", "dim_bike_station")}
# Per fact table, the problem of a broken link, the column that links and the dimension.
LINKS = {"fact_taxi_trips": DATED, "fact_bike_trips": DATED | STATIONS, "fact_weather": DATED}


def _stacked(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _key(column: str) -> Column:
    return (F.unix_date(column) if column == "date_id" else F.col(column)).cast("bigint").alias("key")


def _broken_dimension_links(wh: Warehouse) -> DataFrame:
    """Fact rows by keys missing in a dimension.

    Keys are counted per day before they are looked up, so the join sees a few
    rows per day and key instead of every trip.
    """
    used, known = [], []
    for table, links in LINKS.items():
        keys = F.array(*[F.struct(F.lit(problem).alias("problem"), _key(column)) for problem, (column, _) in links.items()])
        used.append(wh.read(table).select(F.lit(table).alias("table_name"), "date_id", F.inline(keys)))
    for problem, (column, dimension) in (DATED | STATIONS).items():
        known.append(wh.read(dimension).withColumnRenamed("id", column).select(F.lit(problem).alias("problem"), _key(column)))
    counted = (_stacked(used).where("key IS NOT NULL").groupBy("table_name", "date_id", "problem", "key")
               .agg(F.count(F.lit(1)).alias("rows")))
    return (counted.join(broadcast_if_small(_stacked(known)), ["problem", "key"], "left_anti")
            .groupBy("table_name", "date_id", "problem").agg(F.sum("rows").alias("rows")))


def _broken_trip_links(wh: Warehouse) -> DataFrame:
    """Taxi trips without exactly one location, and locations without a trip.

    Both tables are shuffled once, by trip id, and only their ids and days.
    """
    rows = _stacked([wh.read(table).select(F.lit(table).alias("table_name"), F.col(key).alias("trip"), "date_id")
                     for table, key in (("fact_taxi_trips", "id"), ("fact_taxi_trip_locations", "taxi_trip_id"))])
    is_trip, same_trip = F.col("table_name") == "fact_taxi_trips", Window.partitionBy("trip")
    counted = rows.where("trip IS NOT NULL").withColumns(
        {"trips": F.count_if(is_trip).over(same_trip), "places": F.count_if(~is_trip).over(same_trip)})
    problem = (F.when(is_trip & (F.col("places") == 0), "no_location").when(is_trip & (F.col("places") > 1), "many_locations")
               .when(~is_trip & (F.col("trips") == 0), "no_trip"))
    return (counted.select("table_name", "date_id", problem.alias("problem")).where("problem IS NOT NULL")
            .groupBy("table_name", "date_id", "problem").agg(F.count(F.lit(1)).alias("rows")))


def check_warehouse(wh: Warehouse) -> DataFrame:
    """Rows of each fact table and day whose links are broken, by problem.

    ``no_date``, ``no_hour``, ``no_city``, ``no_start_station`` and ``no_end_station``
    name the dimension without a fact's key; ``no_location`` and ``many_locations``
    are taxi trips without one location row of their own, ``no_trip`` locations
    without their trip.  A row counts under each of its problems, a NULL key under
    none.  A sound warehouse gives no rows.
    """
    return _broken_dimension_links(wh).unionByName(_broken_trip_links(wh))


def _sides(old: Warehouse, new: Warehouse, read) -> DataFrame:
    """What ``read`` returns for both warehouses, with the side that each row is from."""
    return _stacked([read(wh).withColumns({"in_old": F.lit(side), "in_new": F.lit(1 - side)})
                     for wh, side in ((old, 1), (new, 0))])


def _translated(rows: DataFrame, column: str) -> DataFrame:
    """``column`` as its ``meaning``, or as itself where it leads nowhere."""
    return (rows.withColumn(column, F.struct("meaning", F.when(F.col("meaning").isNull(), F.col(column)).alias("id")))
            .drop("meaning"))


def _bike_trips(wh: Warehouse) -> DataFrame:
    """Bike trips whose station ids are replaced by the stations' natural keys."""
    rows, versions = wh.read("fact_bike_trips").drop("id"), broadcast_if_small(wh.read("dim_bike_station"))
    for column in ("start_station_id", "end_station_id"):
        # One row per id, so that a damaged table with repeated ids adds no rows.
        meaning = versions.groupBy(F.col("id").alias(column)).agg(
            F.min(F.struct("source_system_id", "source_system_object_id")).alias("meaning"))
        rows = _translated(rows.join(meaning, column, "left"), column)
    return rows


def _trip_locations(old: Warehouse, new: Warehouse) -> DataFrame:
    """Locations of both sides whose trip ids are replaced by the trips' city and staging record.

    One join serves both sides.  It brings the old and the new row of a trip into
    one task, where equal ones are combined before they are shuffled by content.
    """
    trip = F.struct("city_id", "staging_record_id")
    trips = _sides(old, new, lambda wh: wh.read("fact_taxi_trips").select("id", "city_id", "staging_record_id"))
    meanings = trips.groupBy(F.col("id").alias("taxi_trip_id")).agg(
        F.min(F.when(F.col("in_old") == 1, trip)).alias("old_trip"), F.min(F.when(F.col("in_new") == 1, trip)).alias("new_trip"))
    rows = _sides(old, new, lambda wh: wh.read("fact_taxi_trip_locations").drop("id")).join(meanings, "taxi_trip_id", "left")
    meaning = F.when(F.col("in_old") == 1, F.col("old_trip")).otherwise(F.col("new_trip"))
    return _translated(rows.withColumn("meaning", meaning).drop("old_trip", "new_trip"), "taxi_trip_id")


def _by_lineage(old: Warehouse, new: Warehouse, table: str) -> DataFrame:
    """A fact table's rows of both sides without ids that only mean something inside their warehouse.

    The row's own id goes.  A station id becomes the station's natural key and a
    location's trip id the city and staging record of its trip.  An id that leads
    nowhere stands for itself.
    """
    if table == "fact_taxi_trip_locations":
        return _trip_locations(old, new)
    return _sides(old, new, _bike_trips if table == "fact_bike_trips" else lambda wh: wh.read(table).drop("id"))


def compare_warehouses(old: Warehouse, new: Warehouse) -> DataFrame:
    """Rows of each fact table and day that both warehouses hold, and those of only one.

    Rows are the same when all columns are equal, NULL equal to NULL, ids taken as
    what they stand for.  Repeated rows pair one to one.  Both sides of a table
    are stacked and counted by content, so copies shrink before the shuffle and no
    join of old with new rows is needed.
    """
    parts = []
    for table in FACT_TABLES:
        both = _by_lineage(old, new, table)
        content = [c for c in both.columns if c not in ("in_old", "in_new")]
        rows = both.groupBy(*content).agg(F.sum("in_old").alias("old"), F.sum("in_new").alias("new"))
        shared = F.least("old", "new")
        parts.append(rows.groupBy(F.lit(table).alias("table_name"), "date_id").agg(
            F.sum(shared).alias("in_both"), F.sum(F.col("old") - shared).alias("only_old"),
            F.sum(F.col("new") - shared).alias("only_new")))
    return _stacked(parts)
