"""Incidents on the map: counts for every zoom level of a web map, and areas in which incidents crowd together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import EARTH_RADIUS_KM, has_location
from blotter.operators import close_pairs, components, count_by, in_crowded_cells, with_reach
from blotter.plans.locations import located_points
from blotter.plans.sqlparts import ALL_INCIDENTS, LOCATED, haversine
from blotter.session import written
from blotter.sources import incidents


def map_tile_counts(spark: SparkSession, tables_dir: str, coarsest: int = 8, finest: int = 16) -> DataFrame:
    """Located incidents per web-map tile at the zoom levels from ``coarsest`` to ``finest``.

    Rows are counted once, in the finest tiles.  A tile has four tiles of the next
    level in it, whose numbers are its own with one more binary digit, so the other levels are
    sums over these counts.  Places beyond 85 degrees of latitude are on no tile.
    """
    on_map = has_location("lat", "lon") & F.col("lat").between(-85, 85) & (F.col("lon") >= -180) & (F.col("lon") < 180)
    rows = incidents(spark, tables_dir).where(on_map)
    r = F.radians("lat")
    x = F.floor((F.col("lon") + 180) / 360 * 2**finest).cast("int")
    y = F.floor((1 - F.log(F.tan(r) + 1 / F.cos(r)) / math.pi) / 2 * 2**finest).cast("int")
    tiles = count_by(rows, x.alias("x"), y.alias("y"), name="n")
    levels = tiles.select("*", F.explode(F.sequence(F.lit(coarsest), F.lit(finest))).alias("zoom"))
    up = f"{finest} - zoom"
    return levels.groupBy("zoom", F.expr(f"shiftright(x, {up})").alias("tile_x"), F.expr(f"shiftright(y, {up})").alias("tile_y")).agg(
        F.sum("n").alias("incident_count")
    )


def incident_hot_areas(spark: SparkSession, tables_dir: str, km: float = 0.5, per_thousand: int = 1) -> DataFrame:
    """Points with ``per_thousand`` of all incidents within ``km``, grouped into areas of any shape.

    Such dense points belong to one area if they are at most ``km`` apart or linked
    through other dense points.  An area is named by its point with the smallest latitude,
    then longitude.

    Incidents are counted per point first, and only points in crowded surroundings are
    compared with others.  Dense points are linked by small cells in which all points are
    close to one another, so a crowded place adds few links.
    """
    points = written(located_points(spark, tables_dir), "points")
    least = (points.agg(F.sum("incident_count")).first()[0] or 0) * per_thousand / 1000
    sites = in_crowded_cells(points, km, "incident_count", least).select(
        F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"), F.col("incident_count").alias("own_count")
    )
    near = with_reach(points, sites, km).groupBy("site_lat", "site_lon", "own_count").agg(F.sum("incident_count").alias("nearby_count"))
    side = math.degrees(km / EARTH_RADIUS_KM) / math.sqrt(2) * (1 - 1e-9)
    cell = F.struct(F.floor(F.col("site_lat") / side).alias("i"), F.floor(F.col("site_lon") / side).alias("j"))
    dense = near.where(F.col("nearby_count") >= least).select(
        F.col("site_lat").alias("lat"), F.col("site_lon").alias("lon"), "nearby_count", "own_count", cell.alias("cell")
    )
    dense = written(dense, "dense-points")
    links = close_pairs(dense.select("lat", "lon", "cell"), [], km).select(F.col("a.cell").alias("a"), F.col("b.cell").alias("b"))
    linked = components(links.where("a != b").distinct()).withColumnRenamed("node", "cell")
    placed = dense.join(linked, "cell", "left").withColumn("area", F.coalesce("component", "cell"))
    areas = placed.groupBy("area").agg(F.min(F.struct("lat", "lon")).alias("first"), F.sum("own_count").alias("area_count"))
    return placed.join(areas, "area").select(
        "lat", "lon", "nearby_count", F.col("first.lat").alias("area_lat"), F.col("first.lon").alias("area_lon"), "area_count"
    )


MAP_TILE_COUNTS_SQL = f"""
SELECT CAST(z AS INTEGER) AS zoom, CAST(floor((lon + 180) / 360 * pow(2, z)) AS INTEGER) AS tile_x,
       CAST(floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * pow(2, z)) AS INTEGER) AS tile_y, count(*) AS incident_count
FROM ({ALL_INCIDENTS}), range(8, 17) AS levels(z)
WHERE {LOCATED} AND lat BETWEEN -85 AND 85 AND lon >= -180 AND lon < 180 GROUP BY ALL
"""

INCIDENT_HOT_AREAS_SQL = f"""
WITH RECURSIVE p AS (SELECT lat, lon, count(*) AS n FROM ({ALL_INCIDENTS}) WHERE {LOCATED} GROUP BY ALL),
d AS (
  SELECT row_number() OVER (ORDER BY a.lat, a.lon) AS id, a.lat, a.lon, a.n, CAST(sum(b.n) AS BIGINT) AS nearby
  FROM p a JOIN p b ON {haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 0.5
  GROUP BY a.lat, a.lon, a.n HAVING sum(b.n) * 1000 >= (SELECT sum(n) FROM p)
),
l AS (SELECT a.id AS a, b.id AS b FROM d a JOIN d b ON {haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 0.5),
r AS (SELECT id AS a, id AS b FROM d UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
g AS (SELECT a AS id, min(b) AS area FROM r GROUP BY a)
SELECT d.lat, d.lon, d.nearby AS nearby_count, f.lat AS area_lat, f.lon AS area_lon, CAST(sum(d.n) OVER (PARTITION BY g.area) AS BIGINT) AS area_count
FROM d JOIN g ON d.id = g.id JOIN d f ON f.id = g.area
"""
