"""Inputs that the stored tables don't hold: odd dates, ages, headers and column types."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.functions import parse_export_date
from blotter.plans.conversion import convert_exports, convert_exports_by_year, read_converted
from blotter.plans.months import busiest_months_by_sql
from blotter.plans.profiles import AGE_BANDS, UNKNOWN_AGE
from blotter.functions.timeofday import bucketize


def test_dates_with_a_trailing_line_break_or_year_zero_are_unreadable(spark):
    texts = ["01/01/2015 12:00:00 AM", "01/01/2015 12:00:00 AM\n", "01/01/0000 12:00:00 AM"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_export_date("t").alias("d")).collect()
    assert [str(r.d) for r in rows] == ["2015-01-01", "None", "None"]


def test_the_top_age_band_has_no_end(spark):
    rows = spark.createDataFrame([(1000,), (2147483647,), (0,)], "a int").select(bucketize(F.col("a"), AGE_BANDS, UNKNOWN_AGE).alias("b"))
    assert [r.b for r in rows.collect()] == ["65+", "65+", "unknown"]


def test_sql_text_matches_headers_with_blanks(spark, scratch):
    paths = {}
    for name in ("older", "newer"):
        paths[name] = f"{scratch}/{name}"
        spark.createDataFrame([("02/03/2015 12:00:00 AM",)], "`DATE OCC` string").write.option("header", True).csv(paths[name])
    rows = busiest_months_by_sql(spark, paths, "csv").collect()
    assert [tuple(r) for r in rows] == [(2015, 2, 2, 1)]


def test_exports_that_infer_different_types_convert(spark, scratch):
    paths = {}
    for name, code in (("older", "101"), ("newer", "A7")):
        paths[name] = f"{scratch}/{name}.csv"
        spark.createDataFrame([("02/03/2015 12:00:00 AM", code)], "date_occ string, weapon string").write.option("header", True).csv(paths[name])
    both = read_converted(spark, convert_exports(spark, paths, f"{scratch}/out"))
    assert sorted(r.weapon for r in both.collect()) == ["101", "A7"]
    convert_exports_by_year(spark, list(paths.values()), f"{scratch}/years")
    assert sorted(r.weapon for r in spark.read.parquet(f"{scratch}/years").collect()) == ["101", "A7"]
