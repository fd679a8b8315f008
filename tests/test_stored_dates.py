"""Jobs over reports that are stored by year, with their dates already read."""

from __future__ import annotations

import datetime as dt
import glob
import time

import pyarrow as pa

from blotter.plans import conversion, dayparts, income, months
from blotter.schemas import EXPORTS
from blotter.sources import incidents, table_path
from tests.conftest import canonical


def test_income_extremes_from_stored_dates_scan_one_year_only(spark, sf001, scratch):
    path = f"{scratch}/incidents.parquet"
    conversion.write_by_year(incidents(spark, sf001, with_source=True), path)
    found = income.descent_by_income_extremes_from_stored(spark, sf001, path)
    assert canonical(found.collect()) == canonical(income.descent_by_income_extremes(spark, sf001).collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "date_occ" not in plan


def test_reports_are_stored_while_they_are_still_being_read(spark, scratch):
    path = f"{scratch}/incidents.parquet"

    def reports(batches):
        def batch(rows, files):
            return pa.RecordBatch.from_pydict({"date_occ": ["01/02/2015 12:00:00 AM"] * rows, "files": pa.array([files] * rows, pa.int32())})

        yield from (batch(10_000, 0) for _ in batches for _ in range(20))
        until = time.time() + 20
        while not (begun := glob.glob(f"{path}/_temporary/**/*.parquet", recursive=True)) and time.time() < until:
            time.sleep(0.1)
        yield batch(1, len(begun))

    conversion.write_by_year(spark.range(0, 1, 1, 1).mapInArrow(reports, "date_occ string, files int"), path)
    assert spark.read.parquet(path).where("files > 0 AND year = 2015").count() == 1


def test_more_years_than_are_written_side_by_side(spark, scratch, monkeypatch):
    monkeypatch.setattr(conversion, "YEARS_AT_ONCE", 3)
    monkeypatch.setattr(conversion, "MAX_RECORDS_PER_FILE", 4)
    before = spark.conf.get(conversion.WRITERS_KEY)
    rows = [(i, "junk" if i % 12 == 0 else f"01/02/{2000 + i % 12} 12:00:00 AM") for i in range(240)]
    conversion.write_by_year(spark.createDataFrame(rows, "dr_no int, date_occ string").coalesce(1), f"{scratch}/incidents.parquet")
    stored = spark.read.parquet(f"{scratch}/incidents.parquet").select("dr_no", "year").collect()
    assert canonical(stored) == canonical([(i, 2000 + i % 12 if i % 12 else None) for i in range(240)])
    assert spark.conf.get(conversion.WRITERS_KEY) == before


def test_busiest_months_use_a_stored_date_before_the_text(spark):
    rows = [("01/02/2015 12:00:00 AM", dt.date(2016, 3, 4)), ("junk", dt.date(2016, 3, 5)), ("01/02/2015 12:00:00 AM", None)]
    df = spark.createDataFrame(rows, "date_occ string, occurred_on date")
    assert canonical(months.busiest_months(df).collect()) == canonical([(2016, 3, 2, 1), (None, None, 1, 1)])


def test_street_day_parts_by_sql_equal_the_dataframe_form(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        by_sql = dayparts.street_incidents_by_day_part_sql(spark, folder).collect()
        assert by_sql == dayparts.street_incidents_by_day_part(spark, folder).collect()


def test_street_day_parts_by_sql_over_csv_with_export_headers(spark, scratch):
    times = [(459, "STREET"), (500, "STREET"), (1159, "STREET"), (1200, "STREET"), (1700, "STREET"), (2100, "STREET"), (2400, "STREET"), (900, "Street"), (None, "STREET")]
    df = spark.createDataFrame(times, "time_occ int, premis_desc string").toDF("TIME OCC", "Premis Desc")
    for name in EXPORTS:
        df.write.option("header", True).csv(table_path(scratch, name))
    paths = {name: table_path(scratch, name) for name in EXPORTS}
    rows = dayparts.street_day_parts_by_sql(spark, paths, "csv", header="true", inferSchema="true").collect()
    assert [tuple(r) for r in rows] == [
        ("Night (21:00 - 04:59)", 6),
        ("Morning (05:00 - 11:59)", 4),
        ("Afternoon (12:00 - 16:59)", 2),
        ("Evening (17:00 - 20:59)", 2),
    ]
