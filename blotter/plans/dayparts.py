"""Incidents per part of the day (morning, afternoon, evening, night).

Premises are matched exactly as stored, so ``street`` and ``STREET `` are not
street incidents.  Rows without an occurrence time are left out.  The
filters are plain comparisons, so they reach the Parquet scan as pushed
filters and only two or three columns are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import day_part
from blotter.operators import count_by
from blotter.plans.common import with_area_id, with_occurrence
from blotter.plans.sqlparts import AREA_ID, DATE_OCC, DAY_PART
from blotter.schemas import EXPORT_NAMES, EXPORTS
from blotter.sources import drop_header_rows, incidents, parse_delimited, read_lines, register_conformed_views, table_path

STREET = "STREET"


def street_rows(df: DataFrame, premise: str = STREET) -> DataFrame:
    """Rows at one kind of premises (exact match) that have an occurrence time."""
    return df.where((F.col("premis_desc") == premise) & F.col("time_occ").isNotNull())


def by_day_part(df: DataFrame) -> DataFrame:
    """Rows per part of the day, largest first, ties by label."""
    counts = count_by(df, day_part("time_occ").alias("day_part"))
    return counts.orderBy(F.col("incident_count").desc(), F.col("day_part").asc())


def street_incidents_by_day_part(spark: SparkSession, tables_dir: str, premise: str = STREET) -> DataFrame:
    """Street incidents per part of the day over both exports, largest first."""
    return by_day_part(street_rows(incidents(spark, tables_dir).select("premis_desc", "time_occ"), premise))


# The street report as one Spark SQL statement over the export views.
STREET_DAY_PARTS_SPARK_SQL = """
SELECT CASE WHEN time_occ >= 500 AND time_occ < 1200 THEN 'Morning (05:00 - 11:59)'
            WHEN time_occ >= 1200 AND time_occ < 1700 THEN 'Afternoon (12:00 - 16:59)'
            WHEN time_occ >= 1700 AND time_occ < 2100 THEN 'Evening (17:00 - 20:59)'
            ELSE 'Night (21:00 - 04:59)' END AS day_part,
       count(*) AS incident_count
FROM (SELECT time_occ, premis_desc FROM IDENTIFIER(:older) UNION ALL SELECT time_occ, premis_desc FROM IDENTIFIER(:newer))
WHERE premis_desc = :premise AND time_occ IS NOT NULL
GROUP BY day_part
ORDER BY incident_count DESC, day_part
"""


def street_day_parts_by_sql(
    spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet", premise: str = STREET, **options: str
) -> DataFrame:
    """The street report answered by SQL text over two exports, given as view name and path."""
    register_conformed_views(spark, paths, fmt, **options)
    older, newer = paths
    return spark.sql(STREET_DAY_PARTS_SPARK_SQL, args={"older": older, "newer": newer, "premise": premise})


def street_incidents_by_day_part_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street incidents per part of the day by SQL text over the stored exports as views."""
    return street_day_parts_by_sql(spark, {name: table_path(tables_dir, name) for name in EXPORTS})


def day_part_by_premise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per premises description (as stored) and part of the day."""
    df = incidents(spark, tables_dir).select("premis_desc", "time_occ").where(F.col("time_occ").isNotNull())
    return count_by(df, "premis_desc", day_part("time_occ").alias("day_part"))


def day_part_by_division(spark: SparkSession, tables_dir: str, premise: str = STREET) -> DataFrame:
    """Street incidents per division number and part of the day."""
    df = street_rows(incidents(spark, tables_dir).select("premis_desc", "time_occ", "area"), premise)
    return count_by(with_area_id(df), "area_id", day_part("time_occ").alias("day_part"))


def street_day_part_by_year(spark: SparkSession, tables_dir: str, premise: str = STREET) -> DataFrame:
    """Street incidents per occurrence year and part of the day."""
    df = street_rows(incidents(spark, tables_dir).select("premis_desc", "time_occ", "date_occ"), premise)
    return count_by(with_occurrence(df), F.col("year").cast("int").alias("year"), day_part("time_occ").alias("day_part"))


TIME_FIELD = 3
PREMISE_FIELD = 15


def street_incidents_from_lines(
    spark: SparkSession,
    text_paths: Sequence[str],
    premise: str = STREET,
    header_first_field: str = EXPORT_NAMES[0],
) -> DataFrame:
    """Street incidents per part of the day from exports read as raw text lines.

    Each line is split into fields honouring quotes (``from_csv``), header
    lines found among the data are dropped, and the time (position 3) and
    premises (position 15) are taken by position.  A time that is blank
    after trimming, or not a number, counts as missing.
    """
    lines = read_lines(spark, list(text_paths))
    fields = lines.select(parse_delimited("value", len(EXPORT_NAMES)).alias("r"))
    fields = drop_header_rows(fields, F.col("r.f0"), header_first_field)
    rows = fields.select(
        F.trim(F.col(f"r.f{TIME_FIELD}")).try_cast("int").alias("time_occ"),
        F.col(f"r.f{PREMISE_FIELD}").alias("premis_desc"),
    )
    return by_day_part(street_rows(rows, premise))


_ALL = "(SELECT date_occ, time_occ, area, premis_desc FROM incidents_2010_2019 UNION ALL SELECT date_occ, time_occ, area, premis_desc FROM incidents_2020_on)"

STREET_INCIDENTS_BY_DAY_PART_SQL = f"""
SELECT {DAY_PART} AS day_part, count(*) AS incident_count
FROM {_ALL} WHERE premis_desc = 'STREET' AND time_occ IS NOT NULL
GROUP BY 1 ORDER BY incident_count DESC, day_part
"""

DAY_PART_BY_PREMISE_SQL = f"""
SELECT premis_desc, {DAY_PART} AS day_part, count(*) AS incident_count
FROM {_ALL} WHERE time_occ IS NOT NULL GROUP BY 1, 2
"""

DAY_PART_BY_DIVISION_SQL = f"""
SELECT {AREA_ID} AS area_id, {DAY_PART} AS day_part, count(*) AS incident_count
FROM {_ALL} WHERE premis_desc = 'STREET' AND time_occ IS NOT NULL GROUP BY 1, 2
"""

STREET_DAY_PART_BY_YEAR_SQL = f"""
SELECT CAST(year({DATE_OCC}) AS INTEGER) AS year, {DAY_PART} AS day_part, count(*) AS incident_count
FROM {_ALL} WHERE premis_desc = 'STREET' AND time_occ IS NOT NULL GROUP BY 1, 2
"""
