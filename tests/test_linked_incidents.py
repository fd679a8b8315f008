"""Jobs that link, group or place incidents, on small made-up tables, compared with plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from blotter.operators import components, frequent_sets, with_outlines
from blotter.plans import forecast
from blotter.schemas import EXPORT_COLUMNS, EXPORT_NAMES, EXPORTS
from tests.conftest import canonical

DDL = ", ".join(f"{n} {t.simpleString()}" for n, t in EXPORT_COLUMNS)


def store(spark, folder: str, rows: list[dict]) -> str:
    """Write made-up incidents, half of them to each export; columns that aren't given are NULL."""
    for i, name in enumerate(EXPORTS):
        some = [tuple(r.get(c) for c in EXPORT_NAMES) for r in rows[i::2]]
        spark.createDataFrame(some, DDL).write.parquet(f"{folder}/{name}.parquet")
    return folder


def made_up(seed: int, n: int, days: int) -> list[dict]:
    """Incidents of which a third lie on one point; many are close to one another."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        day = dt.date(2019, 12, 1) + dt.timedelta(rng.randrange(days))
        lat, lon = (34.0, -118.0) if rng.random() < 0.3 else (34 + rng.randrange(-9, 9) / 250, -118 + rng.randrange(-9, 9) / 250)
        codes = [f"{c:04d}" for c in rng.choices(range(6), k=rng.randrange(0, 5))]
        row = {"dr_no": rng.randrange(n), "crm_cd": rng.choice([1, 2]), "date_occ": day.strftime("%m/%d/%Y 12:00:00 AM"), "lat": lat, "lon": lon, "mocodes": "  ".join(codes)}
        row |= rng.choice([{}] * 20 + [{"date_occ": "junk"}, {"lat": 0.0}, {"lon": None}, {"mocodes": None}])
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def usable(rows: list[dict]) -> list[tuple]:
    return [
        (r["dr_no"], r["crm_cd"], dt.datetime.strptime(r["date_occ"][:10], "%m/%d/%Y").date(), r["lat"], r["lon"], frozenset((r["mocodes"] or "").split()))
        for r in rows
        if r["date_occ"] != "junk" and r["lat"] and r["lon"]
    ]


def groups_of(links: set[tuple[int, int]]) -> dict[int, int]:
    """Every linked node with the smallest one it can reach."""
    label = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3), (90, 80), (80, 90)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups_of({(a, b) for a, b in links if a != b and a is not None})


def test_outlines(spark):
    """Outlines with a hole-like notch, crossing sides, repeated and missing points, and points on corners."""
    rng = random.Random(5)
    outlines = [
        (1, [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (2.0, 1.0), (0.0, 4.0)]),
        (2, [(1.0, 1.0), (5.0, 5.0), (5.0, 1.0), (1.0, 5.0)]),
        (3, [(rng.uniform(-2, 6), rng.uniform(-2, 6)) for _ in range(40)]),
        (4, [(0.0, 0.0), (None, 1.0), (0.0, 0.0), (3.0, 0.0), (3.0, 3.0)]),
        (5, []),
        (6, None),
        (1, [(10.0, 10.0), (11.0, 10.0), (11.0, 11.0)]),
    ]
    points = [(rng.choice([rng.uniform(-3, 12), float(rng.randrange(12))]), rng.choice([rng.uniform(-3, 12), float(rng.randrange(12))])) for _ in range(3000)]

    def holds(outline, lat, lon):
        p = [q for q in outline or [] if None not in q]
        sides = zip(p, p[1:] + p[:1], strict=True)
        return sum((a[1] > lat) != (b[1] > lat) and lon < a[0] + (lat - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in sides) % 2 == 1

    table = spark.createDataFrame(outlines, "prec long, outline array<struct<lon: double, lat: double>>")
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points)] + [(-1, None, 1.0)], "i long, lat double, lon double")
    got = {r.i: sorted(r.inside) for r in with_outlines(rows, table, "prec").collect()}
    assert got == {-1: []} | {i: sorted(n for n, o in outlines if holds(o, *p)) for i, p in enumerate(points)}
    assert with_outlines(rows, table.limit(0), "prec").where("size(inside) = 0").count() == 3001


def test_frequent_sets(spark):
    rng = random.Random(6)
    rows = [rng.choices("abcdefgh", k=rng.randrange(7)) + ["x", "y", "z"] * (rng.random() < 0.3) + [str(rng.random())] for _ in range(300)] + [[], None, ["a", None, "a"]]
    sets = [frozenset(x for x in r if x) for r in rows if r]
    items = sorted({x for s in sets for x in s if sum(x in t for t in sets) * 20 >= len(sets)})
    want = []
    for k in range(1, len(items) + 1):
        for some in itertools.combinations(items, k):
            n = sum(s.issuperset(some) for s in sets)
            if n * 20 >= len(sets):
                lift = n / len(sets)
                for x in some:
                    lift /= sum(x in t for t in sets) / len(sets)
                want.append((" ".join(some), n, lift))
    table = spark.createDataFrame([(r,) for r in rows], "items array<string>")
    got = [(" ".join(r["items"]), r.row_count, r.lift) for r in frequent_sets(table, "items", 20).collect()]
    assert max(len(w[0].split()) for w in want) > 3 and canonical(got) == canonical(want)
    assert frequent_sets(table.limit(0), "items", 20).count() == 0


def test_forecast_learns_from_earlier_years_only(spark, sf001):
    counts = forecast.monthly_counts(spark, sf001)
    seasonal, last_year = forecast.forecast_errors(counts, 2024)
    assert seasonal <= last_year
    rows = forecast.division_month_forecast(spark, sf001).collect()
    assert sum(abs(r.forecast_count - r.incident_count) for r in rows) == pytest.approx(seasonal)
    assert sum(r.incident_count for r in rows) == counts.where("year = 2024").selectExpr("sum(n)").first()[0]
    before = counts.where("year < 2024")
    assert canonical(forecast.monthly_forecast(before, 2024).collect()) == canonical(forecast.monthly_forecast(counts, 2024).collect())
    one = forecast.monthly_forecast(spark.createDataFrame([(1, 2020, 5, 7)], "area_id int, year int, month int, n long"), 2024).collect()
    assert sorted(r.month for r in one) == [*range(1, 13)] and {r.forecast_count for r in one} == {0.0}
