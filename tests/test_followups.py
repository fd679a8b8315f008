"""Follow-up profiles on small hand-built tables, checked against plain-Python versions.

All rows here are made up for the tests.  Report numbers repeat with
different report dates, statuses and divisions (including exact ties and
unreadable dates), report dates fall before, on and after occurrence dates,
and a few points are hit many times while most are hit once.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from blotter.plans import profiles
from blotter.schemas import EXPORT_COLUMNS, EXPORT_NAMES
from tests.conftest import canonical
from tests.test_small_tables import read_date

OFFENCES = ["THEFT, PETTY", "BURGLARY", "ASSAULT", None]
STATUSES = ["IC", "AO", "AA", None]
PREMISES = ["STREET", "street", "STREET ", " STREET", "SIDEWALK", "Sidewalk", "PARKING LOT", None]
BAD_DATES = ["junk", "", None, "02/30/2016 12:00:00 AM", "2015-03-04"]
HOT_POINTS = [(34.05, -118.25), (34.06, -118.26)]


def export_text(d: dt.date) -> str:
    return d.strftime("%m/%d/%Y") + " 12:00:00 AM"


def make_rows(seed: int, n: int, years: range):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        occurred = dt.date(rnd.choice(list(years)), rnd.randint(1, 12), rnd.randint(1, 28))
        reported = occurred + dt.timedelta(days=rnd.choice([0, 0, 1, 2, 3, 7, 30, 400, -1]))
        date_occ = rnd.choice(BAD_DATES) if rnd.random() < 0.07 else export_text(occurred)
        date_rptd = rnd.choice(BAD_DATES) if rnd.random() < 0.07 else export_text(reported)
        if rnd.random() < 0.4:
            lat, lon = rnd.choice(HOT_POINTS)
        elif rnd.random() < 0.1:
            lat, lon = rnd.choice([(0.0, 0.0), (None, -118.2), (34.1, 0.0)])
        else:
            lat, lon = 34.0 + rnd.randint(0, 40) / 100, -118.0 - rnd.randint(0, 40) / 100
        row = dict.fromkeys(EXPORT_NAMES)
        row.update(
            dr_no=rnd.choice([None] + list(range(5000, 5000 + n // 3))) if rnd.random() < 0.9 else None,
            date_rptd=date_rptd,
            date_occ=date_occ,
            time_occ=1200,
            area=rnd.choice(["07", "7", "01", "12", "x", None]),
            crm_cd_desc=rnd.choice(OFFENCES),
            premis_desc=rnd.choice(PREMISES),
            status=rnd.choice(STATUSES),
            lat=lat,
            lon=lon,
        )
        rows.append(row)
    rows += rows[:7]
    return rows


@pytest.fixture(scope="module")
def followups(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("followups"))
    older = make_rows(11, 500, range(2014, 2017))
    newer = make_rows(12, 300, range(2016, 2021))
    ddl = ", ".join(f"{n} {t.simpleString()}" for n, t in EXPORT_COLUMNS)
    for name, rows in (("incidents_2010_2019", older), ("incidents_2020_on", newer)):
        spark.createDataFrame([tuple(r[c] for c in EXPORT_NAMES) for r in rows], ddl).write.parquet(f"{root}/{name}.parquet")
    return root, older + newer


def area_number(text):
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def test_latest_case_status_by_hand(spark, followups):
    root, rows = followups
    best = {}
    for r in rows:
        if r["dr_no"] is None:
            continue
        d, s, a = read_date(r["date_rptd"]), r["status"], area_number(r["area"])
        # NULLs rank lowest in every part of the ordering.
        key = (d is not None, d or dt.date.min, s is not None, s or "", a is not None, a or 0)
        if r["dr_no"] not in best or key > best[r["dr_no"]][0]:
            best[r["dr_no"]] = (key, a, s)
    want = Counter((a, s) for _, a, s in best.values())
    got = profiles.latest_case_status_by_division(spark, root).collect()
    assert canonical(got) == canonical([(a, s, n) for (a, s), n in want.items()])
    assert sum(r.report_count for r in got) == len({r["dr_no"] for r in rows if r["dr_no"] is not None})


def discrete_percentile(sorted_values, fraction_num, fraction_den):
    total = len(sorted_values)
    for pos, v in enumerate(sorted_values, start=1):
        if pos * fraction_den >= total * fraction_num:
            return v
    raise AssertionError("no value")


def test_reporting_delay_by_offence_by_hand(spark, followups):
    root, rows = followups
    delays = defaultdict(list)
    for r in rows:
        o, p = read_date(r["date_occ"]), read_date(r["date_rptd"])
        if o is not None and p is not None:
            delays[r["crm_cd_desc"]].append((p - o).days)
    want = []
    for offence, ds in delays.items():
        ds.sort()
        want.append((offence, len(ds), discrete_percentile(ds, 1, 2), discrete_percentile(ds, 9, 10), ds[-1]))
    got = profiles.reporting_delay_by_offence(spark, root).collect()
    assert canonical(got) == canonical(want)
    assert any(r.median_delay_days != r.p90_delay_days for r in got)


def test_repeat_locations_by_hand(spark, followups):
    root, rows = followups
    per_point = Counter()
    for r in rows:
        d = read_date(r["date_occ"])
        if d is None or r["lat"] in (None, 0) or r["lon"] in (None, 0):
            continue
        per_point[(d.year, r["lat"], r["lon"])] += 1
    years = defaultdict(lambda: [0, 0, 0, 0])
    for (year, _, _), n in per_point.items():
        y = years[year]
        y[0] += n
        y[1] += 1
        if n >= 5:
            y[2] += 1
            y[3] += n
    want = [(year, a, b, c, d, d / a) for year, (a, b, c, d) in years.items()]
    got = profiles.repeat_locations_by_year(spark, root).collect()
    assert canonical(got) == canonical(want)
    assert any(r.repeat_point_count > 0 for r in got) and any(r.repeat_share < 1 for r in got)


def test_premise_variants_by_hand(spark, followups):
    root, rows = followups
    per_text = Counter(r["premis_desc"] for r in rows if r["premis_desc"] is not None)
    forms = Counter(t.strip(" ").upper() for t in per_text)
    want = [(t, t.strip(" ").upper(), n, forms[t.strip(" ").upper()]) for t, n in per_text.items()]
    got = profiles.premise_variants(spark, root).collect()
    assert canonical(got) == canonical(want)
    assert {r.variant_count for r in got if r.normalised == "STREET"} == {4}


def test_delay_percentiles_never_sort_incidents_per_offence(spark, followups):
    root, _ = followups
    plan = profiles.reporting_delay_by_offence(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    window_at = plan.index("Window")
    assert "Aggregate" in plan[window_at:], "counts per delay must be taken before the window"
