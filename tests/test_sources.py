from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.plans import conversion, dayparts, months, stations
from blotter.schemas import EXPORT_NAMES, normalise_name
from blotter.sources import (
    conform,
    drop_header_rows,
    parse_delimited,
    read_csv,
    read_lines,
    register_views,
    union_all,
    write_parquet,
)
from tests.conftest import canonical, duck


def write_text(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_doubled_quotes_stay_inside_one_value(spark, scratch):
    path = f"{scratch}/q.csv"
    write_text(path, ["a,b,c", '1,"say ""hi"", ok",3'])
    row = read_csv(spark, path, infer=False).first()
    assert (row.a, row.b, row.c) == ("1", 'say "hi", ok', "3")
    line = read_lines(spark, path).where(~F.col("value").startswith("a,")).select(parse_delimited("value", 3).alias("r")).first()
    assert (line.r.f0, line.r.f1, line.r.f2) == ("1", 'say "hi", ok', "3")


def test_text_lines_keep_headers_until_dropped(spark, scratch):
    path = f"{scratch}/h.csv"
    write_text(path, ["dr_no,x", "1,a", "DR_NO,x", "2,b"])
    df = read_lines(spark, path).select(parse_delimited("value", 2).alias("r"))
    assert df.count() == 4
    kept = drop_header_rows(df, F.col("r.f0"), "dr_no")
    assert sorted(r.r.f0 for r in kept.collect()) == ["1", "2"]


def test_inferred_csv_types_drop_leading_zeros_but_text_keeps_them(spark, scratch):
    path = f"{scratch}/z.csv"
    write_text(path, ["area,lat", "07,34.5", "21,0"])
    inferred = read_csv(spark, path, infer=True)
    assert dict(inferred.dtypes) == {"area": "int", "lat": "double"}
    assert sorted(r.area for r in inferred.collect()) == [7, 21]
    assert sorted(r.area for r in read_csv(spark, path, infer=False).collect()) == ["07", "21"]


def test_conform_matches_headers_trimmed_and_without_case(spark):
    df = spark.createDataFrame([(1, "a", 2)], "`AREA ` int, `AREA NAME` string, `Part 1-2` int")
    assert conform(df).columns == ["area", "area_name", "part_1_2"]
    picked = conform(df, {"area_id": "area", "name": "area name", "second": 1})
    assert picked.columns == ["area_id", "name", "second"]
    assert picked.first().second == "a"
    with pytest.raises(KeyError):
        conform(df, {"x": "missing"})


def test_union_is_by_position_with_the_first_names(spark):
    a = spark.createDataFrame([(1, "x")], "`AREA ` int, v string")
    b = spark.createDataFrame([(1, "x")], "AREA int, v string")
    out = union_all([a, b])
    assert out.columns == ["AREA ", "v"] and out.count() == 2


def test_normalised_names():
    assert normalise_name("AREA ") == "area"
    assert normalise_name("Weapon Used Cd") == "weapon_used_cd"
    assert normalise_name("DR_NO") == "dr_no"


def test_parquet_writes_fail_on_an_existing_path(spark, scratch):
    df = spark.range(3)
    write_parquet(df, f"{scratch}/p")
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        write_parquet(df, f"{scratch}/p")
    write_parquet(df, f"{scratch}/p", mode="overwrite")
    assert spark.read.parquet(f"{scratch}/p").count() == 3


def test_views_are_queryable_by_name(spark):
    register_views(tiny_view=spark.range(4))
    assert spark.sql("SELECT count(*) AS n FROM tiny_view").first().n == 4


def export_csv(spark, sf_dir, name, path, files=2):
    """Write one stored export as headered CSV, quotes doubled, NULL as an empty field."""
    df = spark.read.parquet(f"{sf_dir}/{name}.parquet").select(*EXPORT_NAMES)
    (
        df.repartition(files)
        .write.option("header", "true")
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


@pytest.fixture(scope="module")
def csv_exports(spark, tmp_path_factory, data_root):
    root = tmp_path_factory.mktemp("csv")
    sf = f"{data_root}/odd"
    return sf, [export_csv(spark, sf, n, f"{root}/{n}.csv") for n in ("incidents_2010_2019", "incidents_2020_on")]


def test_csv_exports_give_the_parquet_answers(spark, csv_exports):
    sf, paths = csv_exports
    con = duck(sf)
    assert canonical(months.busiest_months_from_csv(spark, paths).collect()) == canonical(
        con.execute(months.BUSIEST_MONTHS_PER_YEAR_SQL).fetchall()
    )
    assert canonical(dayparts.street_incidents_from_lines(spark, paths).collect()) == canonical(
        con.execute(dayparts.STREET_INCIDENTS_BY_DAY_PART_SQL).fetchall()
    )


def test_all_text_csv_gives_the_station_distances(spark, csv_exports, scratch):
    sf, paths = csv_exports
    st_path = f"{scratch}/stations.csv"
    spark.read.parquet(f"{sf}/stations.parquet").write.option("header", "true").csv(st_path)
    got = canonical(stations.station_distance_from_csv(spark, paths, st_path).collect())
    assert got == canonical(duck(sf).execute(stations.STATION_DISTANCE_BY_DIVISION_SQL).fetchall())


def test_sql_views_over_csv_give_the_same_answer(spark, csv_exports):
    sf, paths = csv_exports
    got = months.busiest_months_by_sql(spark, {"old_csv": paths[0], "new_csv": paths[1]}, "csv", inferSchema="true")
    assert canonical(got.collect()) == canonical(months.busiest_months_per_year(spark, sf).collect())


def test_conversion_keeps_rows_and_names(spark, csv_exports, scratch):
    sf, paths = csv_exports
    written = conversion.convert_exports(spark, dict(zip(("incidents_2010_2019", "incidents_2020_on"), paths)), f"{scratch}/pq")
    back = conversion.read_converted(spark, written)
    assert back.columns == ["source", *EXPORT_NAMES]
    assert dict(back.dtypes)["area"] == "int"
    assert back.count() == sum(spark.read.parquet(f"{sf}/{n}.parquet").count() for n in written)
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        conversion.convert_exports(spark, dict(zip(("incidents_2010_2019", "incidents_2020_on"), paths)), f"{scratch}/pq")


def test_year_partitions_are_pruned(spark, csv_exports, scratch):
    sf, paths = csv_exports
    out = f"{scratch}/by_year"
    conversion.convert_exports_by_year(spark, paths, out)
    df = conversion.read_by_year(spark, out)
    total = sum(spark.read.parquet(f"{sf}/{n}.parquet").count() for n in ("incidents_2010_2019", "incidents_2020_on"))
    assert df.count() == total
    assert df.where("year IS NULL").count() == df.where("occurred_on IS NULL").count() > 0
    one = conversion.read_by_year(spark, out, 2015)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan
    files = {r.f for r in one.select(F.input_file_name().alias("f")).distinct().collect()}
    assert files and all("year=2015" in f for f in files)
    assert one.count() == df.where("year = 2015").count()


def test_exports_with_raw_headers_are_conformed(spark, scratch):
    # Made-up rows under headers spelled the way raw city exports spell them.
    raw = [
        "DR_NO,Date Rptd,DATE OCC,TIME OCC,AREA ,AREA NAME,Rpt Dist No,Part 1-2,Crm Cd,Crm Cd Desc,Mocodes,"
        "Vict Age,Vict Sex,Vict Descent,Premis Cd,Premis Desc,Weapon Used Cd,Weapon Desc,Status,Status Desc,"
        "Crm Cd 1,Crm Cd 2,Crm Cd 3,Crm Cd 4,LOCATION,Cross Street,LAT,LON",
        '1,01/02/2015 12:00:00 AM,01/01/2015 12:00:00 AM,1200,07,North,701,1,510,"THEFT, PETTY",0344,30,M,W,101,STREET,102,GUN,IC,Open,510,,,,1 MAIN ST,,34.1,-118.2',
        '2,01/03/2015 12:00:00 AM,01/02/2015 12:00:00 AM,0830,07,North,701,1,510,"THEFT, PETTY",0344,30,F,H,101,STREET,,,IC,Open,510,,,,1 MAIN ST,,34.1,-118.2',
    ]
    path = f"{scratch}/raw.csv"
    write_text(path, raw)
    got = months.busiest_months_from_csv(spark, [path, path]).collect()
    assert sorted((r.year, r.month, r.incident_count) for r in got) == [(2015, 1, 4)]
    tables = f"{scratch}/tables"
    raw_df = read_csv(spark, path, infer=True)
    for name in ("incidents_2010_2019", "incidents_2020_on"):
        raw_df.write.parquet(f"{tables}/{name}.parquet")
    from blotter.plans.quality import conform_incidents

    rows = conform_incidents(spark, tables).collect()
    assert len(rows) == 4 and {r.area_id for r in rows} == {7} and {r.premise for r in rows} == {"STREET"}
