"""Every job with a reference SQL statement, compared with DuckDB on the stored tables."""

from __future__ import annotations

import os
import shutil

import pytest

from blotter.plans import  dayparts, income, locations, months, quality, stations
from tests.conftest import canonical


def test_sql_text_form_equals_the_dataframe_form(spark, odd_dir):
    by_sql = canonical(months.busiest_months_per_year_sql(spark, odd_dir).collect())
    assert by_sql == canonical(months.busiest_months_per_year(spark, odd_dir).collect())


@pytest.mark.parametrize("strategy", ["broadcast", "merge", "shuffle_hash", "nested_loop"])
def test_join_strategy_never_changes_the_income_extremes(spark, odd_dir, strategy):
    auto = canonical(income.descent_by_income_extremes(spark, odd_dir).collect())
    forced = canonical(income.descent_by_income_extremes(spark, odd_dir, strategy=strategy).collect())
    assert forced == auto


@pytest.mark.parametrize(
    "strategy, node",
    [("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin"), ("nested_loop", "CartesianProduct")],
)
def test_income_extremes_plan_uses_the_forced_strategy(spark, sf001, strategy, node):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = income.descent_by_income_extremes(spark, sf001, strategy=strategy)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count(node) >= 2


def test_income_extremes_is_one_plan_without_python(spark, sf001):
    plan = income.descent_by_income_extremes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_day_parts_come_largest_first(spark, sf001):
    counts = [r.incident_count for r in dayparts.street_incidents_by_day_part(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)


def test_station_distances_come_largest_first(spark, sf001):
    rows = stations.station_distance_by_division(spark, sf001).collect()
    keys = [(-r.incident_count, r.division) for r in rows]
    assert keys == sorted(keys)


def copied_without_stations(source: str, scratch: str) -> str:
    """A writable folder with copies of the tables, which may themselves be read-only."""
    tables = f"{scratch}/tables"
    os.makedirs(tables)
    for name in ("incidents_2010_2019", "incidents_2020_on", "geocodes", "incomes"):
        shutil.copyfile(f"{source}/{name}.parquet", f"{tables}/{name}.parquet")
    return tables


def test_lookup_fails_when_a_division_has_no_station(spark, sf001, scratch):
    tables = copied_without_stations(sf001, scratch)
    st = spark.read.parquet(f"{sf001}/stations.parquet").where("prec <> 12")
    st.write.parquet(f"{tables}/stations.parquet")
    with pytest.raises(Exception, match="no station for division"):
        stations.station_distance_by_division_lookup(spark, tables).collect()
    assert 12 not in {r.area_id for r in stations.incident_station_distances(spark, tables).collect()}


def test_paired_join_counts_every_station_row_of_a_division(spark, sf001, scratch):
    tables = copied_without_stations(sf001, scratch)
    st = spark.read.parquet(f"{sf001}/stations.parquet")
    st.unionByName(st.where("prec = 12")).write.parquet(f"{tables}/stations.parquet")
    paired = {r.division: r.incident_count for r in stations.station_distance_by_division_paired(spark, tables).collect()}
    single = {r.division: r.incident_count for r in stations.station_distance_by_division_lookup(spark, tables).collect()}
    names12 = {r.area_name for r in spark.read.parquet(f"{sf001}/incidents_2010_2019.parquet").where("int(area) = 12").select("area_name").distinct().collect()}
    for name, n in single.items():
        assert paired[name] == (2 * n if name in names12 else n)


def test_quantiles_are_within_the_allowed_rank_error(spark, sf001):
    import math

    approx = {r.area_id: r for r in stations.distance_quantiles_by_division_approx(spark, sf001).collect()}
    exact = {}
    for r in stations.incident_station_distances(spark, sf001).collect():
        exact.setdefault(r.area_id, []).append(r.distance_km)
    assert set(approx) == set(exact)
    for area, values in exact.items():
        values.sort()
        n = len(values)
        row = approx[area]
        assert row.incident_count == n
        for q, got in ((0.5, row.p50_km), (0.9, row.p90_km)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1


def test_approximate_distinct_locations_are_close(spark, sf001):
    approx = {r.area_id: r for r in locations.distinct_locations_per_division_approx(spark, sf001).collect()}
    exact = {r.area_id: r for r in locations.distinct_locations_per_division(spark, sf001).collect()}
    assert set(approx) == set(exact)
    close = sum(abs(approx[a].location_count - exact[a].location_count) <= 0.05 * exact[a].location_count for a in exact)
    assert close >= 0.95 * len(exact)
    assert all(approx[a].incident_count == exact[a].incident_count for a in exact)


def test_written_tables_refuse_an_existing_path(spark, sf001, scratch):
    quality.quarantine_bad_dates(spark, sf001, f"{scratch}/q")
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        quality.quarantine_bad_dates(spark, sf001, f"{scratch}/q")


def test_quarantine_and_readable_rows_make_up_the_input(spark, odd_dir):
    from blotter.sources import incidents

    total = incidents(spark, odd_dir).count()
    bad = quality.quarantine_bad_dates(spark, odd_dir).count()
    readable = months.monthly_incident_counts(spark, odd_dir).where("year IS NOT NULL").groupBy().sum("incident_count").first()[0]
    assert bad + readable == total


@pytest.fixture(scope="module")
def reshuffled_tables(spark, data_root, tmp_path_factory):
    """The odd tables rewritten as many small files in a different row order."""
    out = str(tmp_path_factory.mktemp("reshuffled"))
    for name in ("incidents_2010_2019", "incidents_2020_on", "geocodes", "incomes", "stations"):
        df = spark.read.parquet(f"{data_root}/odd/{name}.parquet")
        df.repartition(7).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize(
    "job",
    [
        months.busiest_months_per_year,
        dayparts.street_incidents_by_day_part,
        income.descent_by_income_extremes,
        income.incidents_by_income_quintile,
        stations.station_distance_by_division,
        stations.nearest_station_per_incident,
        locations.nearest_geocode_zip,
        quality.duplicate_report_numbers,
    ],
)
def test_results_do_not_depend_on_file_layout(spark, odd_dir, reshuffled_tables, job):
    assert canonical(job(spark, reshuffled_tables).collect()) == canonical(job(spark, odd_dir).collect())
