from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from blotter.operators import (
    count_by,
    extremes,
    join_tables,
    lookup,
    nearest_neighbour,
    one_per_key,
    row_bytes,
    sized_broadcast,
    top_n_per_group,
)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def facts(spark):
    rows = [(1, "07", 34.0, -118.0), (2, "7", 34.1, -118.1), (3, "22", 34.2, -118.2), (4, "01", 0.0, 0.0)]
    return spark.createDataFrame(rows, "id int, area string, lat double, lon double")


@pytest.fixture()
def dim(spark):
    return spark.createDataFrame([(7, "seven"), (1, "one")], "prec int, name string")


@pytest.mark.parametrize(
    "strategy, node",
    [
        ("broadcast", "BroadcastHashJoin"),
        ("merge", "SortMergeJoin"),
        ("shuffle_hash", "ShuffledHashJoin"),
        ("nested_loop", "CartesianProduct"),
    ],
)
def test_every_strategy_gives_the_same_rows_and_its_own_plan(spark, facts, dim, strategy, node):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_tables(facts, dim, {"area": "prec"}, "inner", strategy, key_type="int")
        assert node in plan_of(joined)
        assert sorted((r.id, r.name) for r in joined.collect()) == [(1, "seven"), (2, "seven"), (4, "one")]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_nested_loop_is_refused_for_outer_joins(facts, dim):
    with pytest.raises(ValueError):
        join_tables(facts, dim, {"area": "prec"}, "left", "nested_loop")


def test_unknown_strategy_is_an_error(facts, dim):
    with pytest.raises(ValueError):
        join_tables(facts, dim, {"area": "prec"}, "inner", "fastest")


def test_join_on_shared_names_keeps_one_key(spark):
    a = spark.createDataFrame([(1.0, 2.0, "a")], "lat double, lon double, x string")
    b = spark.createDataFrame([(1.0, 2.0, "b")], "lat double, lon double, y string")
    out = join_tables(a, b, ["lat", "lon"], "left", "broadcast")
    assert out.columns == ["lat", "lon", "x", "y"]


def test_sized_broadcast_only_below_the_bound(spark, dim):
    small = sized_broadcast(dim, 10)
    big = sized_broadcast(dim, 1)
    facts = spark.range(5).withColumnRenamed("id", "prec")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" in plan_of(facts.join(small, "prec"))
        assert "BroadcastHashJoin" not in plan_of(facts.join(big, "prec"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_sized_broadcast_measures_text_bytes(spark):
    wide = spark.createDataFrame([(1, "x" * 1000), (2, None)], "k int, note string")
    facts = spark.range(5).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # 1000 text bytes plus 8 per integer: over a 1000-byte bound, under a 2000-byte one.
        assert "BroadcastHashJoin" not in plan_of(facts.join(sized_broadcast(wide, 10, 1000), "k"))
        assert "BroadcastHashJoin" in plan_of(facts.join(sized_broadcast(wide, 10, 2000), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_row_bytes_counts_text_and_fixed_values(spark):
    df = spark.createDataFrame([(1, "abc", ["a", "b"]), (2, None, None)], "k int, s string, a array<string>")
    sizes = [r[0] for r in df.select(row_bytes(df)).orderBy("k").collect()]
    assert sizes == [8 + 3 + len('["a","b"]'), 8]


def test_lookup_drops_keeps_or_fails_on_missing_keys(spark, facts, dim):
    keyed = facts.withColumn("area_id", F.col("area").cast("int"))
    assert lookup(keyed, dim, {"area_id": "prec"}, "drop").count() == 3
    assert lookup(keyed, dim, {"area_id": "prec"}, "keep").count() == 4
    with pytest.raises(Exception, match="no dimension row"):
        lookup(keyed, dim, {"area_id": "prec"}, "error").collect()
    ok = keyed.where(F.col("area_id") != 22)
    assert lookup(ok, dim, {"area_id": "prec"}, "error").count() == 3


def test_one_per_key_skips_nulls_and_orders_whole_rows(spark):
    geo = spark.createDataFrame(
        [(1.0, 1.0, "90012"), (1.0, 1.0, None), (1.0, 1.0, "90011"), (2.0, 2.0, None)], "lat double, lon double, zip string"
    )
    got = {(r.lat, r.zip) for r in one_per_key(geo, ["lat", "lon"], ["zip"]).collect()}
    assert got == {(1.0, "90011"), (2.0, None)}
    st = spark.createDataFrame([(7, 1, 0.5), (7, 3, 0.7), (8, 2, 0.9)], "prec int, fid int, y double")
    got = {(r.prec, r.y) for r in one_per_key(st, ["prec"], ["y"], "fid", "max").collect()}
    assert got == {(7, 0.7), (8, 0.9)}


def test_top_n_breaks_ties_by_the_given_order(spark):
    df = spark.createDataFrame([(2015, m, 10) for m in (9, 2, 7, 5)] + [(2016, 1, 3)], "year int, month int, n int")
    ranked = top_n_per_group(df, ["year"], [F.col("n").desc(), F.col("month").asc()], 3)
    assert sorted((r.year, r.month, r.ranking) for r in ranked.collect()) == [
        (2015, 2, 1),
        (2015, 5, 2),
        (2015, 7, 3),
        (2016, 1, 1),
    ]


def test_extremes_with_few_areas_share_the_middle(spark):
    df = spark.createDataFrame([("a", 10), ("b", 20), ("c", 30), ("d", 40), ("e", None)], "zip string, income int")
    ends = {(r.income_end, r.area_rank, r.zip) for r in extremes(df, "income", ["zip"], 3).collect()}
    assert ends == {
        ("highest", 1, "d"),
        ("highest", 2, "c"),
        ("highest", 3, "b"),
        ("lowest", 1, "a"),
        ("lowest", 2, "b"),
        ("lowest", 3, "c"),
    }


def test_count_by_counts_rows_per_key(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert {(r.k, r.incident_count) for r in count_by(df, "k").collect()} == {("a", 2), (None, 1)}


def test_nearest_neighbour_breaks_distance_ties(spark):
    q = spark.createDataFrame([(0.0, 0.0)], "lat double, lon double")
    c = spark.createDataFrame([(0.0, 1.0, 5), (0.0, -1.0, 3), (1.0, 0.0, 4)], "clat double, clon double, cid int")
    got = nearest_neighbour(q, c, candidate_coords=("clat", "clon"), tie_break=["cid"]).first()
    assert got.cid == 3


def test_nearest_neighbour_without_candidates_is_null(spark):
    q = spark.createDataFrame([(1.0, 1.0)], "lat double, lon double")
    c = spark.createDataFrame([], "clat double, clon double, cid int")
    got = nearest_neighbour(q, c, candidate_coords=("clat", "clon"), tie_break=["cid"]).collect()
    assert [(r.lat, r.distance_km, r.cid) for r in got] == [(1.0, None, None)]


def test_density_start_level_follows_candidate_spacing(spark):
    from blotter.operators.nearest import cell_degrees, dense_start_level

    dense = spark.createDataFrame(
        [(34.0 + i * 0.001, -118.0 + j * 0.001) for i in range(20) for j in range(20)], "lat double, lon double"
    )
    sparse = spark.createDataFrame(
        [(-40.0 + i * 4.0, -80.0 + j * 8.0) for i in range(20) for j in range(20)], "lat double, lon double"
    )
    dense_level = dense_start_level(dense, "lat", "lon")
    sparse_level = dense_start_level(sparse, "lat", "lon")
    assert 0.002 <= cell_degrees(dense_level) < 0.008
    assert cell_degrees(sparse_level) >= 8.0


def test_nearest_neighbour_many_candidates_at_one_point(spark):
    rows = [(34.0, -118.0, cid, f"p{cid % 7}") for cid in range(50, 0, -1)]
    rows += [(34.5, -118.5, 0, "far"), (34.0, -118.0, 1, "a")]
    c = spark.createDataFrame(rows, "clat double, clon double, cid int, tag string")
    q = spark.createDataFrame([(34.01, -118.01), (34.49, -118.49), (34.0, -118.0)], "lat double, lon double")
    got = nearest_neighbour(q, c, candidate_coords=("clat", "clon"), tie_break=["cid"], payload=["tag"])
    got = {(r.lat, r.lon): (r.cid, r.tag) for r in got.collect()}
    # Ties on the tie-break are settled by the smallest payload, as for ties between points.
    assert got == {(34.01, -118.01): (1, "a"), (34.49, -118.49): (0, "far"), (34.0, -118.0): (1, "a")}
