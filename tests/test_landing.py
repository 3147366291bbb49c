"""Landing round trips, staging lineage and strict loads."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import duck_rows, same_rows
from urbanmove.plans import ingest, loads
from urbanmove.plans.warehouse import Warehouse
from urbanmove.sources import feeds as fd
from urbanmove.sources.staging import stage_folder
from urbanmove.workspace import new_run_folder

SQL_DIR = Path(loads.__file__).parent

LANDINGS = [
    ("landed_dc_taxi_january", ingest.land_dc_taxi_month),
    ("landed_ny_taxi_january", ingest.land_ny_taxi_month),
    ("landed_dc_bike_january", ingest.land_dc_bike_month),
    ("landed_ny_bike_january", ingest.land_ny_bike_month),
    ("landed_weather_first_days", ingest.land_weather_range),
    ("landed_station_snapshot", ingest.land_dc_station_snapshot),
]


@pytest.mark.parametrize("sql_name,query", LANDINGS, ids=[x[0] for x in LANDINGS])
def test_landing_reads_back_exact_text(spark, data_dir, sql_name, query):
    folder = f"{data_dir}/odd"
    cols, expected = duck_rows(folder, (SQL_DIR / f"{sql_name}.sql").read_text())
    got = query(spark, folder)
    assert got.columns == cols
    ok, why = same_rows([tuple(r) for r in got.collect()], expected, tol=0)
    assert ok, why


def test_staging_numbers_lines_in_order_and_continues(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    root = new_run_folder(spark, "landing")
    landed = ingest.land_month(spark, folder, fd.NY_TAXI, root)
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    stage_folder(wh, fd.NY_TAXI, landed)
    first = wh.read("ny_taxi")
    n = first.count()
    ids = sorted(r[0] for r in first.select("record_id").collect())
    assert ids == list(range(1, n + 1))
    assert first.select("ingested_at").distinct().count() == 1
    assert first.where(F.col("source_system") != "ny taxi").count() == 0
    stage_folder(wh, fd.NY_TAXI, landed)
    both = wh.read("ny_taxi")
    ids = sorted(r[0] for r in both.select("record_id").collect())
    assert ids == list(range(1, 2 * n + 1))


def test_quoted_and_empty_text_survive(spark, tmp_path):
    # Made-up station rows exercising quoting, padding, NULL and empty text.
    rows = [("1", "38.9", "-77.0", 'Say "hi", friend'), ("2", None, "-77.1", "  padded  "),
            ("3", "38.8", "", "Ünïcode"), ("4", "38.7", "-77.2", "line\nbreak")]
    df = spark.createDataFrame(rows, fd.DC_STATIONS.payload_schema())
    from urbanmove.sources.landing import land_csv, read_landed
    out = str(tmp_path / "snap")
    land_csv(df, fd.DC_STATIONS, out)
    back = sorted(tuple(r) for r in read_landed(spark, fd.DC_STATIONS, out).collect())
    assert back == sorted(rows)


def test_short_line_fails_the_whole_load(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    # Made-up snapshot file whose second line lacks a field.
    (folder / "part-0.csv").write_text("objectid,latitude,longitude,name\n1,38.9,-77.0,A\n2,38.8\n")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(Exception):
        stage_folder(wh, fd.DC_STATIONS, str(folder))
    assert wh.read("dc_bike_stations").count() == 0


def test_windows_1251_names_survive(spark, tmp_path):
    folder = tmp_path / "cp1251"
    folder.mkdir()
    # Made-up station name in Cyrillic, stored in windows-1251.
    text = "objectid,latitude,longitude,name\n7,38.9,-77.0,Станция\n"
    (folder / "part-0.csv").write_bytes(text.encode("windows-1251"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    stage_folder(wh, fd.DC_STATIONS, str(folder), encoding="windows-1251")
    assert [r["name"] for r in wh.read("dc_bike_stations").collect()] == ["Станция"]
