"""Jobs on small hand-built tables, checked against plain-Python versions of their rules.

All rows here are made up for the tests; they mix ordinary rows with the
awkward ones the real exports carry (bad dates, padded premises, missing
coordinates, duplicate geocodes, ZIP+4 codes, unlisted descents, a division
without a station).
"""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from blotter.plans import dayparts, income, months, offences, profiles, quality, stations
from blotter.schemas import EXPORT_COLUMNS, EXPORT_NAMES
from tests.conftest import canonical

DESCENTS = ["W", "H", "B", "X", "-", None, "A", "K"]
PREMISES = ["STREET", "STREET", "street", "STREET ", " STREET", "SIDEWALK", None]
DATES = ["junk", "", None, "1/5/2015 12:00:00 AM", "2015-03-04", "02/30/2016 12:00:00 AM", "06/01/2015 08:30:00 PM"]
POINTS = [(34.05, -118.25), (34.06, -118.26), (34.07, -118.27), (34.08, -118.28), (0.0, 0.0), (34.05, 0.0), (None, -118.2)]


def make_rows(seed: int, n: int, years: range):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if rnd.random() < 0.08:
            date = rnd.choice(DATES)
        else:
            d = dt.date(rnd.choice(list(years)), rnd.randint(1, 12), rnd.randint(1, 28))
            date = d.strftime("%m/%d/%Y") + " 12:00:00 AM"
        lat, lon = rnd.choice(POINTS)
        area = rnd.choice(["07", "7", "01", "1", "12", "22"])
        row = {
            "dr_no": 1000 + i,
            "date_rptd": date,
            "date_occ": date,
            "time_occ": rnd.choice([1, 459, 500, 1159, 1200, 1659, 1700, 2059, 2100, 2400, 1275, -1, None]),
            "area": area,
            "area_name": {"07": "North", "7": "North", "01": "Central", "1": "CENTRAL", "12": "Harbor", "22": "Far"}[area],
            "rpt_dist_no": 100,
            "part_1_2": 1,
            "crm_cd": 510,
            "crm_cd_desc": rnd.choice(["THEFT, PETTY", "VANDALISM ($500 & OVER)"]),
            "mocodes": rnd.choice(["0344", "0344  1822", None, " 0416 0344 "]),
            "vict_age": rnd.choice([0, -1, 25, 40]),
            "vict_sex": "M",
            "vict_descent": rnd.choice(DESCENTS),
            "premis_cd": 101,
            "premis_desc": rnd.choice(PREMISES),
            "weapon_used_cd": rnd.choice(["102", "1", "1000", "200", None, "511"]),
            "weapon_desc": None,
            "status": rnd.choice(["IC", "AO"]),
            "status_desc": "x",
            "crm_cd_1": 510,
            "crm_cd_2": None,
            "crm_cd_3": None,
            "crm_cd_4": None,
            "location": "1  MAIN   ST",
            "cross_street": None,
            "lat": lat,
            "lon": lon,
        }
        rows.append(row)
    rows += rows[:5]
    return rows


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("small"))
    older = make_rows(1, 400, range(2014, 2017))
    newer = make_rows(2, 200, range(2018, 2021))
    ddl = ", ".join(f"{n} {t.simpleString()}" for n, t in EXPORT_COLUMNS)
    for name, rows in (("incidents_2010_2019", older), ("incidents_2020_on", newer)):
        spark.createDataFrame([tuple(r[c] for c in EXPORT_NAMES) for r in rows], ddl).write.parquet(f"{root}/{name}.parquet")
    geo = [
        (34.05, -118.25, "90002"),
        (34.05, -118.25, "90001"),
        (34.05, -118.25, None),
        (34.06, -118.26, "90003-1234"),
        (34.07, -118.27, "90004"),
        (34.08, -118.28, None),
    ]
    spark.createDataFrame(geo, "lat double, lon double, zip_code string").write.parquet(f"{root}/geocodes.parquet")
    inc = [
        ("90001", "Alpha ", "$55,362"),
        ("90001", "Alpha ", "$55,362"),
        ("90003", "Gamma", "$99,000"),
        ("90004", "Delta", "n/a"),
        ("90009", "Nowhere", "$200,000"),
    ]
    spark.createDataFrame(inc, "zip_code string, community string, estimated_median_income string").write.parquet(
        f"{root}/incomes.parquet"
    )
    st = [
        (-118.25, 34.05, 1, "NORTH", "a", 7),
        (-118.30, 34.00, 2, "CENTRAL ", "b", 1),
        (-118.20, 34.10, 3, "HARBOR", "c", 12),
    ]
    spark.createDataFrame(st, "x double, y double, fid int, division string, location string, prec int").write.parquet(
        f"{root}/stations.parquet"
    )
    return root, older, newer, geo, inc, st


DATE_RE = re.compile(r"^\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)$")


def read_date(text):
    if text is None or not DATE_RE.match(text):
        return None
    try:
        return dt.datetime.strptime(text[:10], "%m/%d/%Y").date()
    except ValueError:
        return None


def part_of_day(t):
    if 500 <= t < 1200:
        return "Morning (05:00 - 11:59)"
    if 1200 <= t < 1700:
        return "Afternoon (12:00 - 16:59)"
    if 1700 <= t < 2100:
        return "Evening (17:00 - 20:59)"
    return "Night (21:00 - 04:59)"


def label(code):
    names = {"W": "White", "H": "Hispanic/Latin/Mexican", "B": "Black", "X": "Unknown", "A": "Other Asian", "K": "Korean"}
    return f"{names.get(code, 'Unknown')} ({code})"


def test_busiest_months_by_hand(spark, small):
    root, older, newer, *_ = small
    counts = Counter()
    for r in older + newer:
        d = read_date(r["date_occ"])
        counts[(d.year, d.month) if d else (None, None)] += 1
    by_year = defaultdict(list)
    for (y, m), n in counts.items():
        by_year[y].append((m, n))
    want = []
    for y, ms in by_year.items():
        ms.sort(key=lambda mn: (-mn[1], mn[0] if mn[0] is not None else -1))
        want += [(y, m, n, i + 1) for i, (m, n) in enumerate(ms[:3])]
    assert canonical(months.busiest_months_per_year(spark, root).collect()) == canonical(want)


def test_street_day_parts_by_hand(spark, small):
    root, older, newer, *_ = small
    counts = Counter(part_of_day(r["time_occ"]) for r in older + newer if r["premis_desc"] == "STREET" and r["time_occ"] is not None)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [tuple(r) for r in dayparts.street_incidents_by_day_part(spark, root).collect()] == want


def test_income_extremes_by_hand(spark, small):
    root, older, _, geo, inc, _ = small
    zips = {}
    for lat, lon, z in geo:
        if z is not None and ((lat, lon) not in zips or z < zips[(lat, lon)]):
            zips[(lat, lon)] = z
    incomes = {}
    for z, c, text in inc:
        digits = re.sub(r"[^0-9]", "", text)
        incomes[z] = (c, int(digits) if digits else None)
    kept = Counter()
    for r in older:
        d = read_date(r["date_occ"])
        if r["vict_descent"] in (None, "X") or d is None or d.year != 2015:
            continue
        z = zips.get((r["lat"], r["lon"]))
        if z is None or z not in incomes or incomes[z][1] is None:
            continue
        kept[(z, r["vict_descent"])] += 1
    areas = sorted({z for z, _ in kept}, key=lambda z: (incomes[z][1], z))
    high = sorted(areas, key=lambda z: (-incomes[z][1], z))[:3]
    low = areas[:3]
    want = []
    for end, picked in (("highest", high), ("lowest", low)):
        for rank, z in enumerate(picked, 1):
            for (zz, code), n in kept.items():
                if zz == z:
                    want.append((end, rank, z, incomes[z][0], incomes[z][1], label(code), n))
    got = canonical(income.descent_by_income_extremes(spark, root).collect())
    assert got == canonical(want)
    assert "90003" not in {row[2] for row in got}
    for strategy in ("broadcast", "merge", "shuffle_hash", "nested_loop"):
        assert canonical(income.descent_by_income_extremes(spark, root, strategy=strategy).collect()) == got


def test_method_codes_by_hand(spark, small):
    root, older, newer, *_ = small
    rows, times = Counter(), Counter()
    for r in older + newer:
        codes = (r["mocodes"] or "").split()
        times.update(codes)
        rows.update(set(codes))
    want = [(c, rows[c], times[c]) for c in rows]
    assert canonical(offences.method_code_counts(spark, root).collect()) == canonical(want)


def test_division_year_over_year_by_hand(spark, small):
    root, older, newer, *_ = small
    counts = Counter()
    for r in older + newer:
        d = read_date(r["date_occ"])
        if d:
            counts[(int(r["area"]), d.year)] += 1
    want = []
    for (area, year), n in counts.items():
        prev = counts.get((area, year - 1))
        want.append((area, year, n, prev, None if prev is None else n - prev, None if prev is None else (n - prev) / prev))
    got = profiles.division_year_over_year_change(spark, root).collect()
    assert canonical(got) == canonical(want)
    # The exports skip 2017, so no division has a previous count for 2018.
    assert all(r.previous_count is None for r in got if r.year == 2018)


@pytest.mark.parametrize("most", [0, 100])
def test_rows_without_repeats(spark, most):
    zero, nan = [(1, "a", 0.0), (1, "a", -0.0)], [(2, None, math.nan)] * 3
    rows = zero + nan + [(None, "a", 1.0), (None, "A", 1.0), (None, "a ", 1.0), (None, None, None), (None, None, None), (3, "b", 2.0)]
    got = quality.without_repeats(spark.createDataFrame(rows, "i int, s string, x double"), most).collect()
    want = [(1, "a", "0.0"), (2, None, "nan"), (None, "a", "1.0"), (None, "A", "1.0"), (None, "a ", "1.0"), (None, None, "None"), (3, "b", "2.0")]
    assert sorted(((r.i, r.s, str(r.x).lstrip("-")) for r in got), key=repr) == sorted(want, key=repr)
