from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.plans import dayparts, months, stations
from blotter.schemas import EXPORT_NAMES, EXPORTS
from blotter.sources import read_table
from blotter.streaming import (
    busiest_months_streaming,
    ingest_exports,
    station_distance_streaming,
    street_day_part_streaming,
)
from tests.conftest import canonical


def deliver(spark, tables_dir, folders, slice_no=None, slices=2, files=3):
    """Append (a slice of) each export to its arrival folder as new Parquet files."""
    for name, folder in folders.items():
        df = spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*EXPORT_NAMES)
        if slice_no is not None:
            df = df.where(F.pmod(F.xxhash64(*EXPORT_NAMES, F.monotonically_increasing_id()), F.lit(slices)) == slice_no)
        df.repartition(files).write.mode("append").parquet(folder)


@pytest.fixture()
def folders(scratch):
    return {name: f"{scratch}/arrivals/{name}" for name in EXPORTS}


def test_streamed_busiest_months_equal_the_batch_answer(spark, odd_dir, folders, scratch):
    deliver(spark, odd_dir, folders)
    got = busiest_months_streaming(spark, folders, f"{scratch}/work")
    assert canonical(got.collect()) == canonical(months.busiest_months_per_year(spark, odd_dir).collect())


def test_late_files_re_rank_earlier_years_after_a_restart(spark, odd_dir, folders, scratch):
    deliver(spark, odd_dir, folders, 0)
    busiest_months_streaming(spark, folders, f"{scratch}/work").collect()
    deliver(spark, odd_dir, folders, 1)
    got = busiest_months_streaming(spark, folders, f"{scratch}/work")
    assert canonical(got.collect()) == canonical(months.busiest_months_per_year(spark, odd_dir).collect())


def test_streamed_day_parts_equal_the_batch_answer(spark, odd_dir, folders, scratch):
    deliver(spark, odd_dir, folders)
    got = street_day_part_streaming(spark, folders, f"{scratch}/work")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in dayparts.street_incidents_by_day_part(spark, odd_dir).collect()]


def test_streamed_station_distances_equal_the_batch_answer(spark, odd_dir, folders, scratch):
    deliver(spark, odd_dir, folders)
    got = station_distance_streaming(spark, folders, read_table(spark, odd_dir, "stations"), f"{scratch}/work")
    assert canonical(got.collect(), 6) == canonical(stations.station_distance_by_division(spark, odd_dir).collect(), 6)


def test_ingest_survives_a_restart_without_losing_or_repeating_rows(spark, odd_dir, folders, scratch):
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    deliver(spark, odd_dir, folders, 0)
    first = ingest_exports(spark, folders, table, checkpoint, max_files_per_trigger=1).count()
    again = ingest_exports(spark, folders, table, checkpoint, max_files_per_trigger=1).count()
    assert again == first
    deliver(spark, odd_dir, folders, 1)
    out = ingest_exports(spark, folders, table, checkpoint, max_files_per_trigger=1)
    assert out.columns == ["source", *EXPORT_NAMES]
    expected = None
    for name in EXPORTS:
        df = spark.read.parquet(f"{odd_dir}/{name}.parquet").select(F.lit(name).alias("source"), *EXPORT_NAMES)
        expected = df if expected is None else expected.union(df)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
