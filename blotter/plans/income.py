"""Incidents placed in ZIP codes and income bands.

An incident point gets the smallest non-NULL ZIP code geocoded at exactly
its coordinates; a ZIP code gets the digits of its income text as a whole
number.  Identical repeated income rows count once.

Incident rows are pre-aggregated to (point, descent) counts before they meet
the geocodes, so the point-to-ZIP join carries one row per distinct point
and code, not one per incident, however hot a point is.  The ZIP-to-income
join then runs on a table bounded by the number of points.  Both ends of the
income ranking are top-k operators over the per-ZIP table, so the whole job
is one plan: no ``collect``, no driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import descent_label, is_known, parse_amount, year_range
from blotter.operators import count_by, extremes_per_group, join_tables, one_per_key, since_join, sized_broadcast
from blotter.plans.common import with_occurrence
from blotter.plans.conversion import read_by_year
from blotter.plans.sqlparts import (
    ALL_INCIDENTS,
    DATE_OCC,
    DESCENT_LABEL,
    KEPT_2015,
    PARSED_INCOMES,
    ZIP_PER_POINT,
)
from blotter.schemas import OLDER_EXPORT
from blotter.sources import geocodes, incidents, incomes, older_incidents, read_table


def zip_per_point_of(geo: DataFrame) -> DataFrame:
    """One row per exact (lat, lon): the smallest non-NULL ZIP code, else NULL."""
    return one_per_key(geo, ["lat", "lon"], ["zip_code"])


def parsed_incomes_of(inc: DataFrame) -> DataFrame:
    """One row per ZIP code with its community and whole-number income."""
    parsed = inc.select("zip_code", "community", parse_amount("estimated_median_income").alias("median_income"))
    return one_per_key(parsed, ["zip_code"], ["community", "median_income"])


def dimension(df: DataFrame, strategy: str, stored: DataFrame) -> DataFrame:
    """A dimension side made from ``stored``: broadcast if that table is small and the strategy is ``auto``."""
    return sized_broadcast(df, within=stored) if strategy == "auto" else df


def zip_per_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reverse-geocoding table reduced to one ZIP code per coordinate pair."""
    return zip_per_point_of(geocodes(spark, tables_dir))


def parsed_incomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The income table as one whole-number median income per ZIP code."""
    return parsed_incomes_of(incomes(spark, tables_dir))


def zips_without_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded ZIP codes that the income table does not list, with their point counts."""
    geo = geocodes(spark, tables_dir).where(F.col("zip_code").isNotNull())
    listed = incomes(spark, tables_dir).select("zip_code").distinct()
    missing = geo.join(listed, "zip_code", "left_anti")
    return missing.groupBy("zip_code").agg(F.count_distinct("lat", "lon").alias("point_count"))


def incident_zip_income(spark: SparkSession, tables_dir: str, strategy: str = "auto") -> DataFrame:
    """Every incident row with its ZIP code, community and income where known.

    A left join at both steps: no row is dropped or repeated, because both
    dimensions hold one row per key.
    """
    inc = incidents(spark, tables_dir).select("dr_no", "lat", "lon")
    zips = dimension(zip_per_point(spark, tables_dir), strategy, geocodes(spark, tables_dir))
    incs = dimension(parsed_incomes(spark, tables_dir), strategy, incomes(spark, tables_dir))
    with_zip = join_tables(inc, zips, ["lat", "lon"], "left", strategy)
    out = join_tables(with_zip, incs, ["zip_code"], "left", strategy)
    return out.select("dr_no", "lat", "lon", "zip_code", "community", "median_income")


def descent_rows(spark: SparkSession, tables_dir: str, year: int | None = 2015, reports: DataFrame | None = None) -> DataFrame:
    """Older-export rows with a known victim descent (not NULL, not ``X``).

    With ``year`` only that calendar year is kept; without it every row with
    a readable date, with its ``year``.  Zero coordinates are kept (they
    simply find no ZIP code).  ``reports`` takes the place of the older
    export; if they have an ``occurred_on``, their date text is not read.
    """
    df = with_occurrence(older_incidents(spark, tables_dir) if reports is None else reports)
    df = df.where(is_known("vict_descent", ("X",)))
    if year is not None:
        df = df.where(year_range("occurred_on", year))
    else:
        df = df.where(F.col("occurred_on").isNotNull())
    return df.select(F.col("year").cast("int").alias("year"), "vict_descent", "lat", "lon")


def descent_counts_by_zip(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = 2015,
    strategy: str = "auto",
    reports: DataFrame | None = None,
) -> DataFrame:
    """Victims per (year, ZIP code, descent code) for ZIP codes with an income.

    Rows are counted per (year, point, code) first, then joined to the
    point's ZIP code and the ZIP code's income (inner joins: rows without
    either are dropped) and summed per ZIP code.
    """
    points = count_by(descent_rows(spark, tables_dir, year, reports), "year", "lat", "lon", "vict_descent", name="n")
    zips = dimension(zip_per_point(spark, tables_dir).where(F.col("zip_code").isNotNull()), strategy, geocodes(spark, tables_dir))
    incs = dimension(parsed_incomes(spark, tables_dir).where(F.col("median_income").isNotNull()), strategy, incomes(spark, tables_dir))
    placed = join_tables(points, zips, ["lat", "lon"], "inner", strategy)
    priced = join_tables(placed, incs, ["zip_code"], "inner", strategy)
    return priced.groupBy("year", "zip_code", "community", "median_income", "vict_descent").agg(
        F.sum("n").alias("victim_count")
    )


def zip_incident_counts_2015(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    """Per ZIP code with an income, its incidents of the year with a known descent."""
    per_code = descent_counts_by_zip(spark, tables_dir, year)
    return per_code.groupBy("zip_code", "community", "median_income").agg(
        F.sum("victim_count").alias("incident_count")
    )


def descent_by_zip_2015(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    """Victims by descent of one year for every ZIP code with a known income."""
    per_code = descent_counts_by_zip(spark, tables_dir, year)
    return per_code.select("zip_code", "median_income", descent_label("vict_descent").alias("descent"), "victim_count")


def income_extreme_areas(spark: SparkSession, tables_dir: str, year: int = 2015, k: int = 3) -> DataFrame:
    """The ``k`` highest- and lowest-income ZIP codes with incidents of the year."""
    totals = zip_incident_counts_2015(spark, tables_dir, year)
    ends = extremes_per_group(totals, [], "median_income", ["zip_code"], k)
    return ends.select("income_end", "area_rank", "zip_code", "community", "median_income", "incident_count")


def descent_by_income_extremes(
    spark: SparkSession,
    tables_dir: str,
    year: int = 2015,
    k: int = 3,
    strategy: str = "auto",
    reports: DataFrame | None = None,
) -> DataFrame:
    """Victims by descent in the ``k`` richest and ``k`` poorest ZIP codes with incidents.

    Areas are ranked by income after the join, so an area without a
    qualifying incident is never picked.  Counts are kept per picked area,
    not pooled per end.  ``strategy`` selects the physical strategy of both
    the point-to-ZIP and the ZIP-to-income join; it never changes the rows.

    The ranking runs over the per-(ZIP code, descent) counts, which hold at
    most one row per listed ZIP code and descent code whatever the number of
    incidents, so the whole job is one pass: one scan of each table, no
    re-computation for the two ends.
    """
    per_code = descent_counts_by_zip(spark, tables_dir, year, strategy, reports)
    picked = extremes_per_group(per_code, [], "median_income", ["zip_code"], k)
    return picked.select(
        "income_end",
        "area_rank",
        "zip_code",
        "community",
        "median_income",
        descent_label("vict_descent").alias("descent"),
        "victim_count",
    )


def descent_by_income_extremes_from_stored(spark: SparkSession, tables_dir: str, stored_path: str, year: int = 2015) -> DataFrame:
    """``descent_by_income_extremes`` over reports stored by year: one year's folder is read, with its stored dates."""
    stored = read_by_year(spark, stored_path, year).where(F.col("source") == OLDER_EXPORT)
    return descent_by_income_extremes(spark, tables_dir, year, reports=stored)


def descent_by_income_extremes_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``descent_by_income_extremes`` with both joins as broadcast hash joins."""
    return descent_by_income_extremes(spark, tables_dir, strategy="broadcast")


def descent_by_income_extremes_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``descent_by_income_extremes`` with both joins as sort-merge joins."""
    return descent_by_income_extremes(spark, tables_dir, strategy="merge")


def descent_by_income_extremes_shuffle_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``descent_by_income_extremes`` with both joins as shuffled hash joins."""
    return descent_by_income_extremes(spark, tables_dir, strategy="shuffle_hash")


def descent_by_income_extremes_nested_loop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``descent_by_income_extremes`` with both joins as nested-loop joins.

    Every pair of (pre-aggregated) incident points and geocoded points is
    compared, so the cost is the product of the two sizes; use it to compare
    strategies, not in production.
    """
    return descent_by_income_extremes(spark, tables_dir, strategy="nested_loop")


def descent_by_income_extremes_by_year(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """``descent_by_income_extremes`` for every year with readable dates in the older export."""
    per_code = descent_counts_by_zip(spark, tables_dir, None)
    picked = extremes_per_group(per_code, ["year"], "median_income", ["zip_code"], k)
    return picked.select(
        "year",
        "income_end",
        "area_rank",
        "zip_code",
        "median_income",
        descent_label("vict_descent").alias("descent"),
        "victim_count",
    )


def incidents_by_income_quintile(spark: SparkSession, tables_dir: str, year: int = 2015, bands: int = 5) -> DataFrame:
    """Incidents of the year grouped into ``bands`` equal-count bands of ZIP-code income.

    ZIP codes are numbered by income (ties by ZIP code); the i-th of n falls
    in band ``floor(bands * (i - 1) / n) + 1``.  The numbering runs over one
    row per ZIP code, a table bounded by the income table.
    """
    totals = zip_incident_counts_2015(spark, tables_dir, year)
    return income_bands(totals, [], bands)


def income_bands(totals: DataFrame, within: list[str], bands: int) -> DataFrame:
    """Number the ZIP codes of each ``within`` group by income and sum up ``bands`` equal-count bands."""
    w = Window.partitionBy(*within)
    numbered = totals.select(
        "*",
        F.row_number().over(w.orderBy(F.col("median_income").asc(), F.col("zip_code").asc())).alias("_i"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    banded = numbered.withColumn("quintile", (F.floor(F.lit(bands) * (F.col("_i") - 1) / F.col("_n")) + 1).cast("int"))
    return banded.groupBy(*within, "quintile").agg(
        F.count(F.lit(1)).alias("zip_count"),
        F.min("median_income").alias("min_income"),
        F.max("median_income").alias("max_income"),
        F.sum("incident_count").alias("incident_count"),
    )


def incidents_by_income_quintile_by_year(spark: SparkSession, tables_dir: str, bands: int = 5) -> DataFrame:
    """Incidents of every year in bands of ZIP-code income, by the latest income estimate up to that year.

    Incidents are counted per year and point before they meet a ZIP code.
    """
    rows = with_occurrence(incidents(spark, tables_dir)).where("occurred_on IS NOT NULL")
    points = count_by(rows, F.col("year").cast("int").alias("year"), "lat", "lon", name="n")
    zips = sized_broadcast(zip_per_point(spark, tables_dir).where("zip_code IS NOT NULL"), within=geocodes(spark, tables_dir))
    counts = points.join(zips, ["lat", "lon"]).groupBy("year", "zip_code").agg(F.sum("n").alias("incident_count"))
    amounts = read_table(spark, tables_dir, "incomes_by_year").select("zip_code", F.col("year").alias("since"), parse_amount("estimated_median_income").alias("median_income"))
    history = one_per_key(amounts.where("median_income IS NOT NULL"), ["zip_code", "since"], ["median_income"], pick="max")
    return income_bands(since_join(counts, history, "zip_code", "year", "since"), ["year"], bands)


ZIP_PER_POINT_SQL = ZIP_PER_POINT

PARSED_INCOMES_SQL = PARSED_INCOMES

ZIPS_WITHOUT_INCOME_SQL = """
SELECT zip_code, count(DISTINCT (lat, lon)) AS point_count FROM geocodes
WHERE zip_code IS NOT NULL AND zip_code NOT IN (SELECT zip_code FROM incomes WHERE zip_code IS NOT NULL)
GROUP BY zip_code
"""

INCIDENT_ZIP_INCOME_SQL = f"""
SELECT i.dr_no, i.lat, i.lon, z.zip_code, p.community, p.median_income
FROM ({ALL_INCIDENTS}) i
LEFT JOIN ({ZIP_PER_POINT}) z ON i.lat = z.lat AND i.lon = z.lon
LEFT JOIN ({PARSED_INCOMES}) p ON z.zip_code = p.zip_code
"""

ZIP_INCIDENT_COUNTS_2015_SQL = f"""
SELECT zip_code, community, median_income, count(*) AS incident_count FROM ({KEPT_2015}) GROUP BY 1, 2, 3
"""

DESCENT_BY_ZIP_2015_SQL = f"""
SELECT zip_code, median_income, {DESCENT_LABEL} AS descent, count(*) AS victim_count
FROM ({KEPT_2015}) GROUP BY zip_code, median_income, vict_descent
"""

_ENDS = f"""
SELECT 'highest' AS income_end, CAST(row_number() OVER (ORDER BY median_income DESC, zip_code) AS INTEGER) AS area_rank,
       zip_code, community, median_income, incident_count FROM ({ZIP_INCIDENT_COUNTS_2015_SQL})
QUALIFY area_rank <= 3
UNION ALL
SELECT 'lowest', CAST(row_number() OVER (ORDER BY median_income ASC, zip_code) AS INTEGER),
       zip_code, community, median_income, incident_count FROM ({ZIP_INCIDENT_COUNTS_2015_SQL})
QUALIFY row_number() OVER (ORDER BY median_income ASC, zip_code) <= 3
"""

INCOME_EXTREME_AREAS_SQL = _ENDS

DESCENT_BY_INCOME_EXTREMES_SQL = f"""
SELECT e.income_end, e.area_rank, e.zip_code, e.community, e.median_income, d.descent, d.victim_count
FROM ({_ENDS}) e JOIN ({DESCENT_BY_ZIP_2015_SQL}) d ON e.zip_code = d.zip_code
"""

_KEPT_BY_YEAR = f"""
SELECT CAST(year(i.d) AS INTEGER) AS year, i.vict_descent, z.zip_code, p.median_income
FROM (SELECT *, {DATE_OCC} AS d FROM incidents_2010_2019) i
JOIN ({ZIP_PER_POINT}) z ON i.lat = z.lat AND i.lon = z.lon
JOIN ({PARSED_INCOMES}) p ON z.zip_code = p.zip_code
WHERE i.vict_descent IS NOT NULL AND i.vict_descent <> 'X' AND i.d IS NOT NULL AND p.median_income IS NOT NULL
"""

DESCENT_BY_INCOME_EXTREMES_BY_YEAR_SQL = f"""
WITH kept AS ({_KEPT_BY_YEAR}),
totals AS (SELECT year, zip_code, median_income FROM kept GROUP BY 1, 2, 3),
ends AS (
  SELECT year, 'highest' AS income_end, CAST(row_number() OVER (PARTITION BY year ORDER BY median_income DESC, zip_code) AS INTEGER) AS area_rank, zip_code, median_income FROM totals
  QUALIFY area_rank <= 3
  UNION ALL
  SELECT year, 'lowest', CAST(row_number() OVER (PARTITION BY year ORDER BY median_income ASC, zip_code) AS INTEGER), zip_code, median_income FROM totals
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY median_income ASC, zip_code) <= 3
)
SELECT e.year, e.income_end, e.area_rank, e.zip_code, e.median_income, {DESCENT_LABEL} AS descent, count(*) AS victim_count
FROM ends e JOIN kept k ON e.year = k.year AND e.zip_code = k.zip_code
GROUP BY e.year, e.income_end, e.area_rank, e.zip_code, e.median_income, k.vict_descent
"""

INCIDENTS_BY_INCOME_QUINTILE_SQL = f"""
WITH z AS (SELECT *, row_number() OVER (ORDER BY median_income, zip_code) AS i, count(*) OVER () AS n
           FROM ({ZIP_INCIDENT_COUNTS_2015_SQL}))
SELECT CAST(floor(5 * (i - 1) / n) + 1 AS INTEGER) AS quintile, count(*) AS zip_count,
       min(median_income) AS min_income, max(median_income) AS max_income,
       CAST(sum(incident_count) AS BIGINT) AS incident_count
FROM z GROUP BY 1
"""

INCIDENTS_BY_INCOME_QUINTILE_BY_YEAR_SQL = f"""
WITH amounts AS (
  SELECT zip_code, year, TRY_CAST(nullif(regexp_replace(estimated_median_income, '[^0-9]', '', 'g'), '') AS BIGINT) AS amount FROM incomes_by_year
),
placed AS (
  SELECT CAST(year(i.d) AS INTEGER) AS year, z.zip_code FROM (SELECT *, {DATE_OCC} AS d FROM ({ALL_INCIDENTS})) i
  JOIN ({ZIP_PER_POINT}) z ON i.lat = z.lat AND i.lon = z.lon WHERE i.d IS NOT NULL AND z.zip_code IS NOT NULL
),
totals AS (SELECT year, zip_code, count(*) AS n FROM placed GROUP BY ALL),
priced AS (
  SELECT t.*, (SELECT max(a.amount) FROM amounts a WHERE a.zip_code = t.zip_code AND a.year = (
    SELECT max(b.year) FROM amounts b WHERE b.zip_code = t.zip_code AND b.year <= t.year AND b.amount IS NOT NULL)) AS income
  FROM totals t
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY income, zip_code) AS i, count(*) OVER (PARTITION BY year) AS of FROM priced WHERE income IS NOT NULL
)
SELECT year, CAST(floor(5 * (i - 1) / of) + 1 AS INTEGER) AS quintile, count(*) AS zip_count, min(income) AS min_income,
       max(income) AS max_income, CAST(sum(n) AS BIGINT) AS incident_count
FROM numbered GROUP BY ALL
"""
