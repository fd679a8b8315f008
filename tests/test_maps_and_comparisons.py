"""Map counts, hot areas, comparisons between districts and exports, and late reports, on small made-up tables worked out by hand or in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from blotter.operators import bottom_k
from blotter.plans import comparisons, forecast, maps, quality
from blotter.schemas import EXPORT_NAMES, GEOCODES_SCHEMA, INCOMES_SCHEMA
from tests.test_linked_incidents import made_up, store


def with_incomes(spark, folder: str, zips: list[tuple], amounts: list[tuple]) -> str:
    spark.createDataFrame(zips, GEOCODES_SCHEMA).write.parquet(f"{folder}/geocodes.parquet")
    spark.createDataFrame(amounts, INCOMES_SCHEMA).write.parquet(f"{folder}/incomes.parquet")
    return folder


def test_tiles_of_all_levels_hold_each_row_once(spark, scratch):
    rows = made_up(3, 120, 90) + [{"lat": 85.5, "lon": 10.0}, {"lat": 10.0, "lon": 180.0}, {"lat": -84.9, "lon": -180.0}]
    got = {(r.zoom, r.tile_x, r.tile_y): r.incident_count for r in maps.map_tile_counts(spark, store(spark, scratch, rows)).collect()}
    located = [r for r in rows if r["lat"] and r["lon"]]
    assert {z: sum(n for (zoom, _, _), n in got.items() if zoom == z) for z in range(8, 17)} == dict.fromkeys(range(8, 17), len(located) - 2)
    want = Counter()
    for r in located:
        if abs(r["lat"]) <= 85 and r["lon"] < 180:
            a = math.radians(r["lat"])
            for z in range(8, 17):
                y = (1 - math.log(math.tan(a) + 1 / math.cos(a)) / math.pi) / 2 * 2**z
                want[z, math.floor((r["lon"] + 180) / 360 * 2**z), math.floor(y)] += 1
    assert got == want


def test_least_cleared_districts(spark, scratch):
    def case(number, district, status, offence=1):
        return {"dr_no": number, "rpt_dist_no": district, "crm_cd": offence, "status": status}

    rows = [case(i, 101, "IC") for i in range(4)] + [case(i, 102, "AA") for i in range(10, 14)]
    # A later export of a report clears it; an offence that nobody clears tells nothing about its district.
    rows += [case(20, 103, None), case(20, 103, "JO"), case(21, 103, "IC"), case(30, 104, "IC", offence=2)]
    got = comparisons.least_cleared_districts(spark, store(spark, scratch, rows * 2)).collect()
    assert [(r.ranking, r.rpt_dist_no, r.case_count, r.cleared_count) for r in got] == [(1, 101, 4, 0), (2, 103, 2, 1), (3, 102, 4, 4)]
    assert [r.expected_count for r in got] == [2, 1, 2] and [r.score for r in got] == [-2, 0, 2]


def test_offence_shares_rise_or_fall_with_income(spark, scratch):
    def row(zip_number, offence, date="05/06/2015 12:00:00 AM"):
        return {"crm_cd": offence, "lat": 34.0 + zip_number, "lon": -118.0, "date_occ": date}

    rows = []
    for z in range(4):
        rows += [row(z, 1)] * z + [row(z, 2)] * (4 - z) + [row(z, 3)]
    rows += [row(0, 4, "05/06/2016 12:00:00 AM"), row(9, 5)]
    places = [(34.0 + z, -118.0, str(90000 + z)) for z in range(4)]
    amounts = [(str(90000 + z), "Area", f"${z + 1},000") for z in range(4)]
    tables = with_incomes(spark, store(spark, scratch, rows), places, amounts + amounts[:1])
    got = {r.crm_cd: r for r in comparisons.offence_income_gradient(spark, tables).collect()}
    assert {k: (r.incident_count, r.zip_count, r.income_correlation) for k, r in got.items()} == {1: (6, 4, 1.0), 2: (10, 4, -1.0), 3: (4, 4, None)}


def test_lowest_rows_break_ties_and_leave_missing_values_to_the_end(spark):
    rows = spark.createDataFrame([("c", 2), ("b", 1), ("a", 2), ("d", None)], "name string, n int")
    assert [r.name for r in bottom_k(rows, "n", ["name"], 2).collect()] == ["b", "a"]
    assert [r.name for r in bottom_k(rows, "n", ["name"], 9).collect()] == ["b", "a", "c", "d"]


def delayed(month: int, delay: int, year: int = 2024) -> dict:
    at = year * 12 + month - 1 + delay
    return {"date_occ": f"{month:02d}/10/{year} 12:00:00 AM", "date_rptd": f"{at % 12 + 1:02d}/09/{at // 12} 12:00:00 AM"}


def test_late_reports_are_expected_as_in_earlier_months(spark, tmp_path):
    # In 2023, each month's count grew by half within a month, and then no more.
    rows = [delayed(m, d, 2023) for m in range(1, 12) for d in (0, 0, 1)] + [delayed(12, 0)] * 4 + [delayed(3, -1)]

    def run(name, some):
        tables = tmp_path / name
        tables.mkdir()
        # Only the newer export is read, so every row goes there.
        return forecast.late_report_nowcast(spark, store(spark, str(tables), [x for r in some for x in ({}, r)])).collect()

    got = {r.month: r for r in run("known", rows)}
    assert len(got) == 12 and got[5].known_count == got[5].estimated_count == got[5].final_count == 0
    # March 2024 has one report without delay, so 23 of 34 reports in all came without any.
    assert got[12].estimated_count == pytest.approx(4 * 34 / 23) and got[3].estimated_count == 1
    later = {r.month: r for r in run("later", rows + [delayed(12, 1)] * 5 + [delayed(3, 12)])}
    assert [(r.known_count, r.estimated_count) for r in later.values()] == [(got[m].known_count, got[m].estimated_count) for m in later]
    assert later[12].final_count == 9 and later[3].final_count == 2


def test_column_drift(spark, tmp_path):
    old = [{"area": "7", "status": "IC"}, {"area": "7", "status": "AA"}, {"area": None, "status": "IC"}, {"area": "1", "status": "AA"}]
    new = [{"area": "07", "status": "AA"}, {"area": "1", "status": "IC"}, {"area": "07", "status": "IC"}, {"area": "07", "status": "AA"}]
    tables = store(spark, str(tmp_path), [r for pair in zip(old, new, strict=True) for r in pair])
    got = {r.column_name: tuple(r)[1:] for r in quality.export_column_drift(spark, tables).collect()}
    assert sorted(got) == sorted(EXPORT_NAMES)
    assert got["area"] == (0.25, 0.0, 0.75, 0.75) and got["status"] == (0.0, 0.0, 0.0, 0.0) and got["lat"] == (1.0, 1.0, None, 0.0)


def test_empty_tables(spark, scratch):
    tables = with_incomes(spark, store(spark, scratch, []), [], [])
    for job in (maps.map_tile_counts, maps.incident_hot_areas, comparisons.least_cleared_districts, comparisons.offence_income_gradient):
        assert job(spark, tables).collect() == []
    assert [tuple(r)[1:] for r in forecast.late_report_nowcast(spark, tables).collect()] == [(0, 0.0, 0)] * 12
    assert {tuple(r)[1:] for r in quality.export_column_drift(spark, tables).collect()} == {(None,) * 4}
