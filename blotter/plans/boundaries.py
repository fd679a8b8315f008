"""Incidents and the outlines of the divisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import division_number, has_location
from blotter.operators import with_outlines
from blotter.plans.sqlparts import ALL_INCIDENTS, AREA_ID, LOCATED
from blotter.sources import incidents, read_table


def incident_inside_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each located incident row, the division in which it lies and whether that is its own.

    Where outlines overlap, the smallest division number is reported.
    """
    located = incidents(spark, tables_dir).select("dr_no", "area", "lat", "lon").where(has_location("lat", "lon"))
    placed = with_outlines(located.withColumn("area_id", division_number("area")), read_table(spark, tables_dir, "division_boundaries"), "prec")
    own = F.coalesce(F.array_contains("inside", F.col("area_id").cast("long")), F.lit(False))
    return placed.select("dr_no", "area_id", F.array_min("inside").alias("found_division"), own.alias("inside_own"))


INCIDENT_INSIDE_DIVISION_SQL = f"""
WITH points AS (SELECT prec, list_filter(outline, lambda p: p.lon IS NOT NULL AND p.lat IS NOT NULL) AS p FROM division_boundaries),
sides AS (
  SELECT prec, p[i].lon AS x1, p[i].lat AS y1, p[i % len(p) + 1].lon AS x2, p[i % len(p) + 1].lat AS y2
  FROM (SELECT prec, p, unnest(range(1, len(p) + 1)) AS i FROM points)
),
places AS (SELECT DISTINCT lat, lon FROM ({ALL_INCIDENTS}) WHERE {LOCATED}),
inside AS (
  SELECT lat, lon, prec FROM places, sides WHERE (y1 > lat) <> (y2 > lat) AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
  GROUP BY ALL HAVING count(*) % 2 = 1
),
found AS (SELECT lat, lon, min(prec) AS found_division, list(prec) AS all_found FROM inside GROUP BY lat, lon)
SELECT i.dr_no, {AREA_ID} AS area_id, f.found_division, coalesce(list_contains(f.all_found, {AREA_ID}), false) AS inside_own
FROM ({ALL_INCIDENTS}) i LEFT JOIN found f ON i.lat = f.lat AND i.lon = f.lon
WHERE {LOCATED.replace('lat', 'i.lat').replace('lon', 'i.lon')}
"""
