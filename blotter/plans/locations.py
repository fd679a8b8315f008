"""Where incidents happen: coordinates, addresses and their geocoding.

A row is located when both coordinates are present and neither is 0.
Per-point work is done once per distinct point: rows are first counted per
exact (lat, lon) with map-side partial counts, so a single point holding a
large share of all rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import division_number, has_location, squeeze_spaces
from blotter.operators import count_by, nearest_neighbour, sized_broadcast, top_n_per_group
from blotter.plans.common import with_occurrence
from blotter.plans.income import zip_per_point
from blotter.plans.sqlparts import ALL_INCIDENTS, AREA_ID, DATE_OCC, LOCATED, ZIP_PER_POINT, haversine
from blotter.session import shared_dir, written
from blotter.sources import incidents


def located_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located rows counted per exact (lat, lon)."""
    df = incidents(spark, tables_dir).select("lat", "lon").where(has_location("lat", "lon"))
    return count_by(df, "lat", "lon")


def busiest_locations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` coordinate pairs with the most incidents (ties by lat, then lon)."""
    order = [F.col("incident_count").desc(), F.col("lat").asc(), F.col("lon").asc()]
    top = located_points(spark, tables_dir).orderBy(*order).limit(k)
    ranked = top_n_per_group(top.withColumn("_all", F.lit(1)), ["_all"], order, k, "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "lat", "lon", "incident_count")


def distinct_locations_per_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct exact locations and rows per division number.

    Rows are first reduced to (division, point) counts; the distinct count is
    then a plain count over that table, with no global distinct state.
    """
    df = incidents(spark, tables_dir).select("area", "lat", "lon").where(has_location("lat", "lon"))
    per_point = count_by(df, division_number("area").alias("area_id"), "lat", "lon", name="n")
    return per_point.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("location_count"), F.sum("n").alias("incident_count")
    )


def distinct_locations_per_division_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct locations per division number (HyperLogLog++).

    Each task keeps a fixed-size sketch per division, so the shuffle carries
    sketches, not points; ``rsd`` is the relative standard deviation.
    """
    df = incidents(spark, tables_dir).select("area", "lat", "lon").where(has_location("lat", "lon"))
    return df.groupBy(division_number("area").alias("area_id")).agg(
        F.approx_count_distinct(F.struct("lat", "lon"), rsd).alias("location_count"),
        F.count(F.lit(1)).alias("incident_count"),
    )


def ungeocoded_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located incident points with no ZIP code in the reverse-geocoding table."""
    placed = zip_per_point(spark, tables_dir).where(F.col("zip_code").isNotNull()).select("lat", "lon")
    return located_points(spark, tables_dir).join(placed, ["lat", "lon"], "left_anti")


def nearest_geocode_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each ungeocoded located point, the ZIP code of the nearest geocoded point.

    Ties in distance go to the smaller latitude, then longitude.  The search
    is the exact grid search of ``blotter.operators.nearest``, over points
    that have a ZIP code.
    """
    shared_dir(spark)  # sets a checkpoint folder in a local session without one
    missing = ungeocoded_points(spark, tables_dir).checkpoint()
    candidates = zip_per_point(spark, tables_dir).where(F.col("zip_code").isNotNull()).select(
        F.col("lat").alias("nearest_lat"), F.col("lon").alias("nearest_lon"), "zip_code"
    )
    nearest = nearest_neighbour(
        missing.select("lat", "lon"),
        candidates,
        candidate_coords=("nearest_lat", "nearest_lon"),
        tie_break=["nearest_lat", "nearest_lon"],
        payload=["zip_code"],
    )
    out = missing.join(sized_broadcast(nearest), ["lat", "lon"], "inner")
    return out.select("lat", "lon", "nearest_lat", "nearest_lon", "zip_code", "distance_km", "incident_count")


def top_addresses_per_division(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent addresses per division, padding ignored, case kept."""
    df = incidents(spark, tables_dir).select("area", "location")
    counts = count_by(df, division_number("area").alias("area_id"), squeeze_spaces("location").alias("address"))
    ranked = top_n_per_group(counts, ["area_id"], [F.col("incident_count").desc(), F.col("address").asc()], n)
    return ranked.select("area_id", "address", "incident_count", F.col("ranking").cast("int").alias("ranking"))


def missing_location_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per division number, the rows that lack a usable location and their share."""
    df = incidents(spark, tables_dir).select("area", "lat", "lon")
    out = df.groupBy(division_number("area").alias("area_id")).agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.sum(F.when(has_location("lat", "lon"), 0).otherwise(1)).cast("bigint").alias("missing_count"),
    )
    return out.withColumn("missing_share", F.col("missing_count") / F.col("incident_count"))


_POINTS = f"SELECT lat, lon, count(*) AS incident_count FROM ({ALL_INCIDENTS}) WHERE {LOCATED} GROUP BY lat, lon"

def emerging_hotspots(spark: SparkSession, tables_dir: str, least: int = 5, times: int = 2) -> DataFrame:
    """Cells of a hundredth of a degree and months with ``times`` the incidents that the cell had per month in the year before.

    Months without incidents count as 0 without being filled in: the window spans the
    twelve months before by their number.  The first twelve months of the data lack a
    full year before them and are left out.
    """
    rows = with_occurrence(incidents(spark, tables_dir).where(has_location("lat", "lon"))).where("occurred_on IS NOT NULL")
    cell = [F.floor(F.col("lat") * 100).cast("int").alias("lat_cell"), F.floor(F.col("lon") * 100).cast("int").alias("lon_cell")]
    months = written(count_by(rows, *cell, (F.col("year") * 12 + F.col("month") - 1).alias("at")), "cell-months")
    first = months.agg(F.min("at")).first()[0]
    year_before = Window.partitionBy("lat_cell", "lon_cell").orderBy("at").rangeBetween(-12, -1)
    counted = months.withColumn("prior_count", F.coalesce(F.sum("incident_count").over(year_before), F.lit(0)))
    rising = counted.where((F.col("at") >= (first or 0) + 12) & (F.col("incident_count") >= least) & (F.col("incident_count") * 12 >= F.col("prior_count") * times))
    year, month = F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int")
    return rising.select("lat_cell", "lon_cell", year.alias("year"), month.alias("month"), "incident_count", "prior_count")


def recover_missing_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without coordinates, with the point that most located rows at the same address have.

    Located rows are counted per address and point first, so the join meets one row per
    address.  Ties go to the smallest latitude, then longitude; without a located row at
    the address, or without an address, the coordinates stay NULL.
    """
    rows = incidents(spark, tables_dir).select("dr_no", squeeze_spaces("location").alias("address"), "lat", "lon")
    points = count_by(rows.where(has_location("lat", "lon") & (F.col("address") != "")), "address", "lat", "lon", name="n")
    best = points.groupBy("address").agg(F.min(F.struct((-F.col("n")).alias("less"), "lat", "lon")).alias("best"))
    missing = rows.where(~has_location("lat", "lon")).select("dr_no", "address")
    support = F.coalesce(-F.col("best.less"), F.lit(0)).alias("support_count")
    return missing.join(best, "address", "left").select("dr_no", "address", "best.lat", "best.lon", support)


BUSIEST_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY incident_count DESC, lat, lon) AS INTEGER) AS rank, lat, lon, incident_count
FROM ({_POINTS}) QUALIFY rank <= 10
"""

DISTINCT_LOCATIONS_PER_DIVISION_SQL = f"""
SELECT {AREA_ID} AS area_id, count(DISTINCT (lat, lon)) AS location_count, count(*) AS incident_count
FROM ({ALL_INCIDENTS}) WHERE {LOCATED} GROUP BY 1
"""

UNGEOCODED_POINTS_SQL = f"""
SELECT p.lat, p.lon, p.incident_count FROM ({_POINTS}) p
WHERE NOT EXISTS (SELECT 1 FROM ({ZIP_PER_POINT}) z WHERE z.zip_code IS NOT NULL AND z.lat = p.lat AND z.lon = p.lon)
"""

NEAREST_GEOCODE_ZIP_SQL = f"""
SELECT u.lat, u.lon, z.lat AS nearest_lat, z.lon AS nearest_lon, z.zip_code,
       {haversine('u.lat', 'u.lon', 'z.lat', 'z.lon')} AS distance_km, u.incident_count
FROM ({UNGEOCODED_POINTS_SQL}) u, ({ZIP_PER_POINT}) z
WHERE z.zip_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY u.lat, u.lon ORDER BY distance_km, z.lat, z.lon) = 1
"""

TOP_ADDRESSES_PER_DIVISION_SQL = f"""
SELECT area_id, address, incident_count,
       CAST(row_number() OVER (PARTITION BY area_id ORDER BY incident_count DESC, address) AS INTEGER) AS ranking
FROM (SELECT {AREA_ID} AS area_id, regexp_replace(trim(location), ' {{2,}}', ' ', 'g') AS address, count(*) AS incident_count
      FROM ({ALL_INCIDENTS}) GROUP BY 1, 2)
QUALIFY ranking <= 5
"""

MISSING_LOCATION_BY_DIVISION_SQL = f"""
SELECT {AREA_ID} AS area_id, count(*) AS incident_count,
       CAST(sum(CASE WHEN {LOCATED} THEN 0 ELSE 1 END) AS BIGINT) AS missing_count,
       sum(CASE WHEN {LOCATED} THEN 0 ELSE 1 END) / count(*) AS missing_share
FROM ({ALL_INCIDENTS}) GROUP BY 1
"""

EMERGING_HOTSPOTS_SQL = f"""
WITH m AS (
  SELECT CAST(floor(lat * 100) AS INTEGER) AS lat_cell, CAST(floor(lon * 100) AS INTEGER) AS lon_cell, year(d) * 12 + month(d) - 1 AS k, count(*) AS n
  FROM (SELECT *, {DATE_OCC} AS d FROM ({ALL_INCIDENTS})) WHERE {LOCATED} AND d IS NOT NULL GROUP BY ALL
),
p AS (
  SELECT a.lat_cell, a.lon_cell, a.k, a.n, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS prior
  FROM m a LEFT JOIN m b ON a.lat_cell = b.lat_cell AND a.lon_cell = b.lon_cell AND b.k BETWEEN a.k - 12 AND a.k - 1 GROUP BY ALL
)
SELECT lat_cell, lon_cell, k // 12 AS year, k % 12 + 1 AS month, n AS incident_count, prior AS prior_count
FROM p WHERE n >= 5 AND n * 12 >= 2 * prior AND k >= (SELECT min(k) + 12 FROM m)
"""

RECOVER_MISSING_LOCATIONS_SQL = f"""
WITH r AS (SELECT dr_no, regexp_replace(trim(location, ' '), ' +', ' ', 'g') AS address, lat, lon, {LOCATED} AS located FROM ({ALL_INCIDENTS})),
p AS (SELECT address, lat, lon, count(*) AS n FROM r WHERE located AND address <> '' GROUP BY ALL),
best AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY address ORDER BY n DESC, lat, lon) = 1)
SELECT r.dr_no, r.address, b.lat, b.lon, coalesce(b.n, 0) AS support_count FROM r LEFT JOIN best b ON r.address = b.address
WHERE r.located IS NOT TRUE
"""
