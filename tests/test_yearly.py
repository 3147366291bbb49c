"""Months landed from a source with one table per year."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from urbanmove.sources.feeds import NY_TAXI
from urbanmove.sources.yearly import YearlySource, land_months, months_between


def _table(spark, path: str, pickups: list[str | None]) -> None:
    """Made-up trips whose other texts test quoting, white space and empty text."""
    rows = [{c: {"pickup_datetime": p, "payment_type": ' "x", y '}.get(c, "") for c in NY_TAXI.columns} for p in pickups]
    schema = ", ".join(f"{c} string" for c in reversed(NY_TAXI.columns))
    spark.createDataFrame([tuple(r[c] for c in reversed(NY_TAXI.columns)) for r in rows], schema).write.json(path)


def test_each_month_comes_from_its_own_years_table(spark, tmp_path):
    _table(spark, f"{tmp_path}/trips-2016", ["2016-12-31 23:59:59", "2016-11-30 00:00:00", "2017-01-05 00:00:00", None])
    _table(spark, f"{tmp_path}/trips-2017", ["2017-01-31 23:59:59", "2017-01-31 23:59:59", "2016-12-01 00:00:00", "junk"])
    source = YearlySource(f"{tmp_path}/trips-{{year}}", "json", {"primitivesAsString": "true"})
    found = land_months(spark, source, NY_TAXI, "2016-12", "2017-01", f"{tmp_path}/landing")
    rows = [(r["source_year"], r["pickup_datetime"], r["payment_type"], r["fare_amount"]) for r in found.collect()]
    assert sorted(rows) == [(2016, "2016-12-31 23:59:59", ' "x", y ', "")] + [(2017, "2017-01-31 23:59:59", ' "x", y ', "")] * 2
    assert (tmp_path / "landing/ny/taxi/2016/12").is_dir() and (tmp_path / "landing/ny/taxi/2017/01").is_dir()


def test_only_tables_of_the_years_asked_for_are_read(spark, tmp_path):
    _table(spark, f"{tmp_path}/trips-2017", ["2017-02-01 00:00:00"])
    source = YearlySource(f"{tmp_path}/trips-{{year}}", "json")
    assert land_months(spark, source, NY_TAXI, "2017-02", "2017-03", f"{tmp_path}/landing").count() == 1
    with pytest.raises(AnalysisException):
        land_months(spark, source, NY_TAXI, "2016-12", "2017-02", f"{tmp_path}/other")
    assert not (tmp_path / "other").exists()


def test_months_cross_years():
    assert list(months_between("2016-11", "2017-02")) == [(2016, 11), (2016, 12), (2017, 1), (2017, 2)]
