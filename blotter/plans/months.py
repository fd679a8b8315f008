"""Incident counts per calendar month, and the busiest months of each year.

Every row of both exports counts.  A row whose occurrence date cannot be
read keeps a group of its own with year and month NULL, so bad rows stay
visible in the totals.  Counting is one aggregation with map-side partial
counts; ranking runs over the small (year, month) result with a per-group
limit, so at most ``n`` rows per year survive each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import count_by, number_rows, top_n_per_group
from blotter.plans.common import with_area_id, with_occurrence
from blotter.plans.sqlparts import AREA_ID, DATE_OCC
from blotter.sources import conform, incidents, read_csv, register_conformed_views, table_path, union_all
from blotter.schemas import EXPORTS


def month_order() -> list:
    """Months ranked by incident count, largest first, ties by month number."""
    return [F.col("incident_count").desc(), F.col("month").asc()]


def monthly_counts(df: DataFrame) -> DataFrame:
    """Rows per (year, month) of the occurrence date; NULL date is one group."""
    dated = with_occurrence(df)
    return count_by(dated, F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))


def busiest_months(df: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` months with the most rows in each year (ties by month)."""
    ranked = top_n_per_group(monthly_counts(df), ["year"], month_order(), n)
    return ranked.select("year", "month", "incident_count", F.col("ranking").cast("int").alias("ranking"))


def monthly_incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per calendar year and month, with a NULL group for unreadable dates."""
    return monthly_counts(incidents(spark, tables_dir))


def busiest_months_per_year(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The three busiest months of each year over both exports."""
    return busiest_months(incidents(spark, tables_dir), n)


def month_ranks_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month of every year, numbered by incident count within its year."""
    ranked = number_rows(monthly_counts(incidents(spark, tables_dir)), ["year"], month_order())
    return ranked.select("year", "month", "incident_count", F.col("ranking").cast("int").alias("ranking"))


def busiest_months_per_division(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """For each division and year, the three months with the most incidents."""
    df = with_area_id(with_occurrence(incidents(spark, tables_dir).select("date_occ", "area")))
    counts = count_by(
        df.where(F.col("occurred_on").isNotNull()),
        "area_id",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
    )
    ranked = top_n_per_group(counts, ["area_id", "year"], month_order(), n)
    return ranked.select("area_id", "year", "month", "incident_count", F.col("ranking").cast("int").alias("ranking"))


def busiest_months_from_csv(spark: SparkSession, csv_paths: Sequence[str], n: int = 3) -> DataFrame:
    """Busiest months read from headered CSV exports with inferred types.

    Each export is read by header with inferred column types and the exports
    are appended by column position, as the period files share one layout;
    headers are then matched trimmed and case-insensitively.
    """
    frames = [read_csv(spark, path, infer=True) for path in csv_paths]
    return busiest_months(conform(union_all(frames)), n)


# The busiest-months answer as one Spark SQL statement over the export views.
BUSIEST_MONTHS_SPARK_SQL = """
WITH dated AS (
  SELECT CASE WHEN date_occ RLIKE '^\\\\d{2}/\\\\d{2}/(?!0000)\\\\d{4} (0[1-9]|1[0-2]):[0-5]\\\\d:[0-5]\\\\d (AM|PM)\\\\z'
              THEN try_to_date(substr(date_occ, 1, 10), 'MM/dd/yyyy') END AS occurred_on
  FROM (SELECT date_occ FROM IDENTIFIER(:older) UNION ALL SELECT date_occ FROM IDENTIFIER(:newer))
),
counts AS (
  SELECT year(occurred_on) AS year, month(occurred_on) AS month, count(*) AS incident_count
  FROM dated GROUP BY year(occurred_on), month(occurred_on)
),
ranked AS (
  SELECT year, month, incident_count,
         row_number() OVER (PARTITION BY year ORDER BY incident_count DESC, month ASC) AS ranking
  FROM counts
)
SELECT year, month, incident_count, CAST(ranking AS INT) AS ranking
FROM ranked WHERE ranking <= :n
"""


def busiest_months_by_sql(
    spark: SparkSession,
    paths: dict[str, str],
    fmt: str = "parquet",
    n: int = 3,
    **options: str,
) -> DataFrame:
    """Busiest months answered by SQL text over views named after the exports.

    ``paths`` maps a view name to a file path, older export first; each is
    registered as a temporary view (CSV or Parquet, headers conformed) and the
    answer is one statement with named parameters.
    """
    names = list(paths)
    register_conformed_views(spark, paths, fmt, **options)
    return spark.sql(BUSIEST_MONTHS_SPARK_SQL, args={"older": names[0], "newer": names[1], "n": n})


def busiest_months_per_year_sql(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Busiest months per year by SQL text over the stored exports as views."""
    return busiest_months_by_sql(spark, {name: table_path(tables_dir, name) for name in EXPORTS}, "parquet", n)


_DATED = f"SELECT {DATE_OCC} AS d, {AREA_ID} AS area_id FROM (SELECT date_occ, area FROM incidents_2010_2019 UNION ALL SELECT date_occ, area FROM incidents_2020_on)"

MONTHLY_INCIDENT_COUNTS_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS incident_count
FROM ({_DATED}) GROUP BY 1, 2
"""

MONTH_RANKS_PER_YEAR_SQL = f"""
SELECT year, month, incident_count,
       CAST(row_number() OVER (PARTITION BY year ORDER BY incident_count DESC, month ASC) AS INTEGER) AS ranking
FROM ({MONTHLY_INCIDENT_COUNTS_SQL})
"""

BUSIEST_MONTHS_PER_YEAR_SQL = f"SELECT * FROM ({MONTH_RANKS_PER_YEAR_SQL}) WHERE ranking <= 3"

BUSIEST_MONTHS_PER_DIVISION_SQL = f"""
SELECT * FROM (
  SELECT area_id, year, month, incident_count,
         CAST(row_number() OVER (PARTITION BY area_id, year ORDER BY incident_count DESC, month ASC) AS INTEGER) AS ranking
  FROM (SELECT area_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS incident_count
        FROM ({_DATED}) WHERE d IS NOT NULL GROUP BY 1, 2, 3)
) WHERE ranking <= 3
"""
