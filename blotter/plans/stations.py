"""Distances from incidents to police stations.

An incident is joined to the station of its own division: the division
number read from ``area`` (so ``07`` is 7) equals the station's ``prec``.
Station ``x`` is longitude and ``y`` latitude.  The station table holds one
row per division, so it is broadcast after a row-count check; the plan is
scan, filter, broadcast hash join, distance, partial aggregate, and one
small shuffle of per-task partial sums, whatever the skew between divisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.functions import chord_km, division_number, has_location, haversine_chord, haversine_km, is_firearm
from blotter.operators import count_by, join_tables, lookup, one_per_key, sized_broadcast, with_reach
from blotter.plans.sqlparts import ALL_INCIDENTS, AREA_ID, FIREARM, LOCATED, haversine
from blotter.session import written
from blotter.sources import conform, geocodes, incidents, read_csv, stations, union_all

STATION_ROWS_BOUND = 100_000
# Stations that may become part of an expression.
STATION_TERMS_BOUND = 1_000


def located_firearm_rows(df: DataFrame) -> DataFrame:
    """Rows with a firearm weapon code and a usable location, with ``area_id``."""
    kept = df.where(is_firearm("weapon_used_cd") & has_location("lat", "lon"))
    return kept.withColumn("area_id", division_number("area"))


def station_points(st: DataFrame) -> DataFrame:
    """Stations as (prec, station_lat, station_lon, fid, division)."""
    return st.select(
        F.col("prec").cast("int").alias("prec"),
        F.col("y").cast("double").alias("station_lat"),
        F.col("x").cast("double").alias("station_lon"),
        "fid",
        "division",
    )


def with_station_distance(rows: DataFrame, st: DataFrame, strategy: str = "sized_broadcast") -> DataFrame:
    """Inner-join rows to every station of their division and add ``distance_km``."""
    points = station_points(st)
    if strategy == "sized_broadcast":
        points = sized_broadcast(points, STATION_ROWS_BOUND)
        strategy = "auto"
    joined = join_tables(rows, points, {"area_id": "prec"}, "inner", strategy)
    return joined.withColumn("distance_km", haversine_km("lat", "lon", "station_lat", "station_lon"))


def distance_by_division_name(joined: DataFrame) -> DataFrame:
    """Mean distance and row count per division name, largest count first."""
    out = joined.groupBy(F.col("area_name").alias("division")).agg(
        F.avg("distance_km").alias("avg_distance_km"), F.count(F.lit(1)).alias("incident_count")
    )
    return out.orderBy(F.col("incident_count").desc(), F.col("division").asc())


def incident_station_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from each located firearm incident row to its division's station."""
    rows = located_firearm_rows(incidents(spark, tables_dir).select("dr_no", "area", "area_name", "weapon_used_cd", "lat", "lon"))
    joined = with_station_distance(rows, stations(spark, tables_dir))
    return joined.select("dr_no", "area_id", "area_name", "distance_km")


def station_distance_by_division(spark: SparkSession, tables_dir: str, strategy: str = "sized_broadcast") -> DataFrame:
    """Mean distance from located firearm incidents to their own station, per division name."""
    rows = located_firearm_rows(incidents(spark, tables_dir).select("area", "area_name", "weapon_used_cd", "lat", "lon"))
    return distance_by_division_name(with_station_distance(rows, stations(spark, tables_dir), strategy))


def station_distance_by_division_paired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station distances where each incident pairs with every station row of its division.

    A division listed twice in the station table gives two pairs per
    incident, and each pair counts in the mean and the count.
    """
    return station_distance_by_division(spark, tables_dir, "sized_broadcast")


def station_distance_by_division_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station distances with exactly one station per incident; a missing station fails the job.

    Stations are first reduced to one row per ``prec`` (the one with the
    largest ``fid``), then looked up for every kept row; a kept row whose
    division has no station raises an error.
    """
    rows = located_firearm_rows(incidents(spark, tables_dir).select("area", "area_name", "weapon_used_cd", "lat", "lon"))
    one = one_per_key(station_points(stations(spark, tables_dir)), ["prec"], ["station_lat", "station_lon"], "fid", "max")
    joined = lookup(rows, one, {"area_id": "prec"}, "error", STATION_ROWS_BOUND, "no station for division")
    joined = joined.withColumn("distance_km", haversine_km("lat", "lon", "station_lat", "station_lon"))
    return distance_by_division_name(joined)


def station_distance_from_csv(spark: SparkSession, export_paths: Sequence[str], stations_path: str) -> DataFrame:
    """Station distances from headered CSV files read with every column as text.

    Numbers are converted after reading; text that is not a number is NULL.
    """
    exports = conform(union_all(read_csv(spark, p, infer=False) for p in export_paths))
    rows = exports.select(
        "area",
        "area_name",
        "weapon_used_cd",
        F.col("lat").try_cast("double").alias("lat"),
        F.col("lon").try_cast("double").alias("lon"),
    )
    st = conform(read_csv(spark, stations_path, infer=False)).select(
        F.col("x").try_cast("double").alias("x"),
        F.col("y").try_cast("double").alias("y"),
        F.col("fid").try_cast("int").alias("fid"),
        "division",
        F.col("prec").try_cast("int").alias("prec"),
    )
    return distance_by_division_name(with_station_distance(located_firearm_rows(rows), st))


def distance_summary_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum distance to the own station, per division number.

    Every located row counts, whatever the weapon.
    """
    df = incidents(spark, tables_dir).select("area", "lat", "lon").where(has_location("lat", "lon"))
    joined = with_station_distance(df.withColumn("area_id", division_number("area")), stations(spark, tables_dir))
    return joined.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.avg("distance_km").alias("avg_distance_km"),
        F.min("distance_km").alias("min_distance_km"),
        F.max("distance_km").alias("max_distance_km"),
    )


def distance_quantiles_by_division_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of firearm distances, per division number.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    merges sketches across tasks; with ``accuracy`` 10,000 the rank error is
    at most 1/10,000 of the group size.
    """
    rows = located_firearm_rows(incidents(spark, tables_dir).select("area", "weapon_used_cd", "lat", "lon"))
    joined = with_station_distance(rows, stations(spark, tables_dir))
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    out = joined.groupBy("area_id").agg(F.count(F.lit(1)).alias("incident_count"), q.alias("q"))
    return out.select("area_id", "incident_count", F.col("q")[0].alias("p50_km"), F.col("q")[1].alias("p90_km"))


def _station_list(spark: SparkSession, tables_dir: str) -> list[Row]:
    """The stations with a number, few enough to become part of an expression."""
    st = station_points(stations(spark, tables_dir)).where("prec IS NOT NULL").limit(STATION_TERMS_BOUND + 1).collect()
    if len(st) > STATION_TERMS_BOUND:
        raise ValueError(f"the station table has more than {STATION_TERMS_BOUND} rows")
    return st


def _with_station_chords(rows: DataFrame, st: list[Row]) -> DataFrame:
    """Add ``chords``: (chord, prec) from a row's lat and lon to every station, as one array.

    The stations are part of the expression, so the incidents are neither joined nor
    shuffled.  What depends on the row alone is worked out once a row, and the nearest
    station has the least chord, so only chosen chords are turned into kilometres.
    """
    rows = rows.withColumns({"_phi": F.radians("lat"), "_lambda": F.radians("lon")}).withColumn("_cos", F.cos("_phi"))
    chords = [
        F.struct(
            haversine_chord("_phi", "_lambda", "_cos", F.lit(r["station_lat"]), F.lit(r["station_lon"])).alias("chord"),
            F.lit(r["prec"]).alias("prec"),
        )
        for r in st
    ]
    return rows.withColumn("chords", F.array(*chords)).drop("_phi", "_lambda", "_cos")


def nearest_station_per_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each located incident row, the nearest station (ties by number) and whether it is the own division's."""
    located = incidents(spark, tables_dir).select("dr_no", "area", "lat", "lon").where(has_location("lat", "lon"))
    out = _with_station_chords(located, _station_list(spark, tables_dir)).withColumn("nearest", F.array_min("chords"))
    return out.select(
        "dr_no",
        division_number("area").alias("area_id"),
        F.col("nearest.prec").alias("nearest_prec"),
        chord_km("nearest.chord").alias("distance_km"),
        F.coalesce(F.col("nearest.prec") == division_number("area"), F.lit(False)).alias("own_division"),
    )


def division_station_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per division, located incidents that lie strictly nearer to another division's station.

    Only rows whose division has a station count.  Both distances come from
    one expression, so a row whose nearest station is its own is never counted.
    """
    st = _station_list(spark, tables_dir)
    unplaced = {r["prec"] for r in st if r["station_lat"] is None or r["station_lon"] is None}
    located = incidents(spark, tables_dir).select(division_number("area").alias("area_id"), "lat", "lon").where(has_location("lat", "lon"))
    far = _with_station_chords(located.where(F.col("area_id").isin([r["prec"] for r in st if r["prec"] not in unplaced])), st)
    own = F.array_min(F.filter("chords", lambda s: s["prec"] == F.col("area_id")))["chord"]
    scored = far.select("area_id", chord_km(own).alias("own_km"), chord_km(F.array_min("chords")["chord"]).alias("nearest_km"))
    return (
        scored.groupBy("area_id")
        .agg(F.count(F.lit(1)).alias("located_count"), F.count(F.when(F.col("nearest_km") < F.col("own_km"), 1)).alias("mismatched_count"))
        .withColumn("mismatched_share", F.col("mismatched_count") / F.col("located_count"))
    )


def additional_station_sites(spark: SparkSession, tables_dir: str, sites: int = 3) -> DataFrame:
    """The ZIP codes where further stations would most shorten the way from firearm incidents, chosen one by one.

    A ZIP code's site is the middle of its geocoded points.  Each choice is one
    aggregate over the distinct incident points: a point counts for the sites that
    are nearer than its nearest station or chosen site, which are found by a grid.
    """
    rows = located_firearm_rows(incidents(spark, tables_dir))
    counted = _with_station_chords(count_by(rows, "lat", "lon", name="n"), _station_list(spark, tables_dir))
    points = written(counted.withColumn("km", chord_km(F.array_min("chords")["chord"])).drop("chords"), "firearm-points")
    middle = geocodes(spark, tables_dir).where("zip_code IS NOT NULL").distinct().groupBy("zip_code").agg(F.avg("lat").alias("site_lat"), F.avg("lon").alias("site_lon"))
    candidates = written(middle, "station-candidates")
    # ZIP codes with the same middle get the same gain.
    spots = candidates.select("site_lat", "site_lon").distinct()

    chosen: list[tuple] = []
    while len(chosen) < sites:
        furthest = points.agg(F.max("km")).first()[0] or 0.0
        nearer = with_reach(points, spots, max(furthest, 1e-3)).where("site_km < km")
        gains = nearer.groupBy("site_lat", "site_lon").agg(F.sum(F.col("n") * (F.col("km") - F.col("site_km"))).alias("gain"))
        left = candidates.where(~F.col("zip_code").isin([c[1] for c in chosen])).join(gains, ["site_lat", "site_lon"], "left")
        best = left.orderBy(F.desc(F.coalesce("gain", F.lit(0.0))), "zip_code").first()
        if best is None:
            break
        points = points.withColumn("km", F.least("km", haversine_km("lat", "lon", F.lit(best["site_lat"]), F.lit(best["site_lon"]))))
        mean = points.agg(F.sum(F.col("n") * F.col("km")) / F.sum("n")).first()[0]
        chosen.append((len(chosen) + 1, best["zip_code"], best["site_lat"], best["site_lon"], mean))
    return spark.createDataFrame(chosen, "site_rank int, zip_code string, lat double, lon double, mean_distance_km double")


def division_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each division number with every name the exports use for it and its station's name."""
    df = incidents(spark, tables_dir).select(division_number("area").alias("area_id"), "area_name")
    counts = df.groupBy("area_id", "area_name").agg(F.count(F.lit(1)).alias("incident_count"))
    st = sized_broadcast(
        stations(spark, tables_dir).select(F.col("prec").alias("area_id"), F.col("division").alias("station_division")),
        STATION_ROWS_BOUND,
    )
    out = counts.join(st, "area_id", "left")
    same = F.lower(F.trim(F.col("area_name"))) == F.lower(F.trim(F.col("station_division")))
    return out.select(
        "area_id", "area_name", "incident_count", "station_division", F.coalesce(same, F.lit(False)).alias("name_matches")
    )


_JOINED = f"""
SELECT i.dr_no, {AREA_ID} AS area_id, i.area_name, i.weapon_used_cd,
       {haversine('i.lat', 'i.lon', 's.y', 's.x')} AS distance_km
FROM ({ALL_INCIDENTS}) i JOIN stations s ON s.prec = TRY_CAST(i.area AS INTEGER)
WHERE {LOCATED.replace('lat', 'i.lat').replace('lon', 'i.lon')}
"""

INCIDENT_STATION_DISTANCES_SQL = f"SELECT dr_no, area_id, area_name, distance_km FROM ({_JOINED}) WHERE {FIREARM}"

STATION_DISTANCE_BY_DIVISION_SQL = f"""
SELECT area_name AS division, avg(distance_km) AS avg_distance_km, count(*) AS incident_count
FROM ({_JOINED}) WHERE {FIREARM} GROUP BY area_name ORDER BY incident_count DESC, division
"""

STATION_DISTANCE_BY_DIVISION_LOOKUP_SQL = STATION_DISTANCE_BY_DIVISION_SQL
STATION_DISTANCE_BY_DIVISION_PAIRED_SQL = STATION_DISTANCE_BY_DIVISION_SQL

DISTANCE_SUMMARY_BY_DIVISION_SQL = f"""
SELECT area_id, count(*) AS incident_count, avg(distance_km) AS avg_distance_km,
       min(distance_km) AS min_distance_km, max(distance_km) AS max_distance_km
FROM ({_JOINED}) GROUP BY area_id
"""

_LOCATED_ROWS = f"SELECT dr_no, {AREA_ID} AS area_id, lat, lon FROM ({ALL_INCIDENTS}) WHERE {LOCATED}"

NEAREST_STATION_PER_INCIDENT_SQL = f"""
WITH best AS (
  SELECT p.lat, p.lon, s.prec AS nearest_prec, {haversine('p.lat', 'p.lon', 's.y', 's.x')} AS distance_km
  FROM (SELECT DISTINCT lat, lon FROM ({_LOCATED_ROWS})) p, stations s
  QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY distance_km, s.prec) = 1
)
SELECT i.dr_no, i.area_id, b.nearest_prec, b.distance_km, coalesce(b.nearest_prec = i.area_id, false) AS own_division
FROM ({_LOCATED_ROWS}) i JOIN best b ON i.lat = b.lat AND i.lon = b.lon
"""

DIVISION_STATION_MISMATCH_SQL = f"""
WITH r AS (
  SELECT i.area_id, i.lat, i.lon,
         (SELECT min({haversine('i.lat', 'i.lon', 's.y', 's.x')}) FROM stations s WHERE s.prec = i.area_id) AS own_km,
         (SELECT min({haversine('i.lat', 'i.lon', 's.y', 's.x')}) FROM stations s) AS best_km
  FROM ({_LOCATED_ROWS}) i WHERE i.area_id IN (SELECT prec FROM stations)
)
SELECT area_id, count(*) AS located_count, sum(CASE WHEN best_km < own_km THEN 1 ELSE 0 END)::BIGINT AS mismatched_count,
       sum(CASE WHEN best_km < own_km THEN 1 ELSE 0 END) / count(*) AS mismatched_share
FROM r GROUP BY area_id
"""

DIVISION_NAME_VARIANTS_SQL = f"""
SELECT c.area_id, c.area_name, c.incident_count, s.division AS station_division,
       coalesce(lower(trim(c.area_name)) = lower(trim(s.division)), false) AS name_matches
FROM (SELECT {AREA_ID} AS area_id, area_name, count(*) AS incident_count FROM ({ALL_INCIDENTS}) GROUP BY 1, 2) c
LEFT JOIN stations s ON s.prec = c.area_id
"""
