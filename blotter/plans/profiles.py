"""Profiles for staffing, outreach and follow-up work over both exports.

Weekday shifts, case status (as exported and as latest per report), victim
ages, reporting delays per offence, repeatedly hit locations, premises
text variants and each division's change from the year before.  Every job is built from groupings with partial counts, so a
key holding a large share of all rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import bucketize, day_part, descent_label, division_number, has_location, parse_export_date
from blotter.plans.common import with_occurrence
from blotter.plans.sqlparts import ALL_INCIDENTS, AREA_ID, DATE_OCC, DATE_RPTD, DAY_PART, DESCENT_LABEL, LOCATED
from blotter.sources import incidents

# Victim age bands, half-open [lo, hi); ages of 0 and below mean "unknown".
AGE_BANDS: tuple[tuple[int, int, str], ...] = (
    (1, 18, "1-17"),
    (18, 30, "18-29"),
    (30, 45, "30-44"),
    (45, 65, "45-64"),
    (65, 1 << 31, "65+"),
)
UNKNOWN_AGE = "unknown"


def weekday_day_part_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per day of the week (1 = Monday .. 7 = Sunday) and part of the day.

    Rows need a readable occurrence date and an occurrence time.
    """
    df = with_occurrence(incidents(spark, tables_dir).select("date_occ", "time_occ"))
    df = df.where(F.col("occurred_on").isNotNull() & F.col("time_occ").isNotNull())
    return df.groupBy(
        (F.weekday("occurred_on") + 1).cast("int").alias("weekday"),
        day_part("time_occ").alias("day_part"),
    ).agg(F.count(F.lit(1)).alias("incident_count"))


def case_status_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct report numbers per division number and case status."""
    df = incidents(spark, tables_dir).select("area", "status", "dr_no")
    per_report = df.groupBy(division_number("area").alias("area_id"), "status", "dr_no").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_report.groupBy("area_id", "status").agg(
        F.sum("n").alias("incident_count"), F.count(F.lit(1)).alias("report_count")
    )


def victim_age_bands_by_descent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Victims per age band and labelled descent; ages 0 and below (or missing) are unknown."""
    df = incidents(spark, tables_dir).select("vict_age", "vict_descent").where(F.col("vict_descent").isNotNull())
    band = F.coalesce(bucketize(F.col("vict_age"), AGE_BANDS, UNKNOWN_AGE), F.lit(UNKNOWN_AGE))
    return df.groupBy(band.alias("age_band"), descent_label("vict_descent").alias("descent")).agg(
        F.count(F.lit(1)).alias("victim_count")
    )



def latest_case_status_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report numbers per division and status, each report counted once by its latest row.

    A report exported more than once takes the division and status of its row
    with the latest readable report date.  Rows without a readable report date
    rank below dated ones; remaining ties go to the larger status code, then
    the larger division number.  Rows without a report number are left out.

    One grouping per report number with a partial ``max`` of an ordering
    struct, so repeated rows of a report collapse before the shuffle.
    """
    df = incidents(spark, tables_dir).select("dr_no", "date_rptd", "status", "area").where(F.col("dr_no").isNotNull())
    reported, area_id = parse_export_date("date_rptd"), division_number("area")
    order_key = F.struct(
        reported.isNotNull().alias("dated"),
        F.coalesce(reported, F.lit("0001-01-01").cast("date")).alias("reported_on"),
        F.col("status").isNotNull().alias("has_status"),
        F.coalesce(F.col("status"), F.lit("")).alias("status"),
        area_id.isNotNull().alias("has_area"),
        F.coalesce(area_id, F.lit(0)).alias("area_id"),
    )
    latest = df.groupBy("dr_no").agg(F.max(order_key).alias("k"))
    return latest.groupBy(
        F.when(F.col("k.has_area"), F.col("k.area_id")).alias("area_id"),
        F.when(F.col("k.has_status"), F.col("k.status")).alias("status"),
    ).agg(F.count(F.lit(1)).alias("report_count"))


def reporting_delay_by_offence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile days from occurrence to report, per offence description.

    Only rows with both dates readable count.  Percentiles are exact and
    discrete: the smallest delay whose share of rows at or below it reaches
    the fraction.  Rows are first counted per (offence, delay in days), so the
    window that accumulates shares holds one row per distinct delay of an
    offence (bounded by the span of dates), never one row per incident.
    """
    df = incidents(spark, tables_dir).select("crm_cd_desc", "date_occ", "date_rptd")
    delay = F.datediff(parse_export_date("date_rptd"), parse_export_date("date_occ"))
    per_delay = (
        df.select(F.col("crm_cd_desc").alias("offence"), delay.alias("delay_days"))
        .where(F.col("delay_days").isNotNull())
        .groupBy("offence", "delay_days")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    upto = Window.partitionBy("offence").orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("offence")
    shares = per_delay.withColumns({"upto": F.sum("n").over(upto), "total": F.sum("n").over(whole)})
    return shares.groupBy("offence").agg(
        F.first("total").alias("incident_count"),
        F.min(F.when(F.col("upto") * 2 >= F.col("total"), F.col("delay_days"))).alias("median_delay_days"),
        F.min(F.when(F.col("upto") * 10 >= F.col("total") * 9, F.col("delay_days"))).alias("p90_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
    )


def repeat_locations_by_year(spark: SparkSession, tables_dir: str, min_incidents: int = 5) -> DataFrame:
    """Per occurrence year: located points hit ``min_incidents`` times or more, and their share.

    Counts incidents per (year, point), then summarises each year: located
    incidents, distinct points, repeat points, incidents at repeat points and
    that share of the year's located incidents.  Rows need a readable
    occurrence date and a location.
    """
    df = with_occurrence(incidents(spark, tables_dir).select("date_occ", "lat", "lon").where(has_location()))
    per_point = (
        df.where(F.col("year").isNotNull()).groupBy("year", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    )
    repeat = F.col("n") >= min_incidents
    out = per_point.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.sum("n").alias("located_incidents"),
        F.count(F.lit(1)).alias("point_count"),
        F.count(F.when(repeat, 1)).alias("repeat_point_count"),
        F.coalesce(F.sum(F.when(repeat, F.col("n"))), F.lit(0)).alias("repeat_incident_count"),
    )
    return out.withColumn("repeat_share", F.col("repeat_incident_count") / F.col("located_incidents"))


def premise_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each premises text as stored, its trimmed upper-case form and row count.

    ``variant_count`` says how many stored spellings share the normalised
    form, sizing the padding and case problem that exact premises matches
    have.  The window groups spellings of one form, a handful of rows.
    """
    df = incidents(spark, tables_dir).select("premis_desc").where(F.col("premis_desc").isNotNull())
    per_text = df.groupBy("premis_desc").agg(F.count(F.lit(1)).alias("row_count"))
    per_text = per_text.withColumn("normalised", F.upper(F.trim("premis_desc")))
    form = Window.partitionBy("normalised")
    return per_text.select(
        F.col("premis_desc").alias("premise"),
        "normalised",
        "row_count",
        F.count(F.lit(1)).over(form).alias("variant_count"),
    )


def division_year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per division number and occurrence year: incidents, the year before's, and the change.

    ``previous_count`` is the division's count of the calendar year just
    before (NULL when it had no incident that year, even if it had some
    earlier); ``change`` is the difference and ``change_share`` the change
    over the previous count.  Rows need a readable occurrence date; an
    unreadable division number is its own NULL division.  Counts are partial
    per task before the shuffle; the window then holds one row per year of
    one division.
    """
    df = with_occurrence(incidents(spark, tables_dir).select("date_occ", "area"))
    counts = df.where(F.col("year").isNotNull()).groupBy(
        division_number("area").alias("area_id"), F.col("year").cast("int").alias("year")
    ).agg(F.count(F.lit(1)).alias("incident_count"))
    by_year = Window.partitionBy("area_id").orderBy("year")
    earlier = F.lag(F.struct("year", "incident_count")).over(by_year)
    previous = F.when(earlier["year"] == F.col("year") - 1, earlier["incident_count"])
    out = counts.withColumn("previous_count", previous)
    return out.select(
        "area_id",
        "year",
        "incident_count",
        "previous_count",
        (F.col("incident_count") - F.col("previous_count")).alias("change"),
        ((F.col("incident_count") - F.col("previous_count")) / F.col("previous_count")).alias("change_share"),
    )


WEEKDAY_DAY_PART_COUNTS_SQL = f"""
SELECT CAST(isodow(d) AS INTEGER) AS weekday, {DAY_PART} AS day_part, count(*) AS incident_count
FROM (SELECT *, {DATE_OCC} AS d FROM ({ALL_INCIDENTS})) WHERE d IS NOT NULL AND time_occ IS NOT NULL GROUP BY 1, 2
"""

CASE_STATUS_BY_DIVISION_SQL = f"""
SELECT {AREA_ID} AS area_id, status, count(*) AS incident_count, count(DISTINCT dr_no) AS report_count
FROM ({ALL_INCIDENTS}) GROUP BY 1, 2
"""

VICTIM_AGE_BANDS_BY_DESCENT_SQL = f"""
SELECT CASE WHEN vict_age IS NULL OR vict_age <= 0 THEN 'unknown' WHEN vict_age < 18 THEN '1-17'
            WHEN vict_age < 30 THEN '18-29' WHEN vict_age < 45 THEN '30-44' WHEN vict_age < 65 THEN '45-64'
            ELSE '65+' END AS age_band,
       {DESCENT_LABEL} AS descent, count(*) AS victim_count
FROM ({ALL_INCIDENTS}) WHERE vict_descent IS NOT NULL GROUP BY 1, vict_descent
"""

LATEST_CASE_STATUS_BY_DIVISION_SQL = f"""
SELECT area_id, status, count(*) AS report_count FROM (
  SELECT dr_no, {AREA_ID} AS area_id, status, row_number() OVER (
    PARTITION BY dr_no ORDER BY {DATE_RPTD} DESC NULLS LAST, status DESC NULLS LAST, {AREA_ID} DESC NULLS LAST) AS k
  FROM ({ALL_INCIDENTS}) WHERE dr_no IS NOT NULL)
WHERE k = 1 GROUP BY 1, 2
"""

REPORTING_DELAY_BY_OFFENCE_SQL = f"""
WITH d AS (SELECT crm_cd_desc AS offence, {DATE_RPTD} - {DATE_OCC} AS delay_days FROM ({ALL_INCIDENTS})),
r AS (SELECT offence, delay_days, count(*) OVER (PARTITION BY offence) AS total,
             row_number() OVER (PARTITION BY offence ORDER BY delay_days) AS pos
      FROM d WHERE delay_days IS NOT NULL)
SELECT offence, max(total) AS incident_count,
       min(delay_days) FILTER (WHERE pos * 2 >= total) AS median_delay_days,
       min(delay_days) FILTER (WHERE pos * 10 >= total * 9) AS p90_delay_days,
       max(delay_days) AS max_delay_days
FROM r GROUP BY offence
"""

REPEAT_LOCATIONS_BY_YEAR_SQL = f"""
WITH p AS (SELECT year(d) AS year, lat, lon, count(*) AS n
           FROM (SELECT *, {DATE_OCC} AS d FROM ({ALL_INCIDENTS})) WHERE d IS NOT NULL AND {LOCATED} GROUP BY 1, 2, 3)
SELECT CAST(year AS INTEGER) AS year, sum(n) AS located_incidents, count(*) AS point_count,
       count(*) FILTER (WHERE n >= 5) AS repeat_point_count, coalesce(sum(n) FILTER (WHERE n >= 5), 0) AS repeat_incident_count,
       coalesce(sum(n) FILTER (WHERE n >= 5), 0) / sum(n) AS repeat_share
FROM p GROUP BY year
"""

PREMISE_VARIANTS_SQL = f"""
SELECT premise, upper(trim(premise)) AS normalised, row_count,
       count(*) OVER (PARTITION BY upper(trim(premise))) AS variant_count
FROM (SELECT premis_desc AS premise, count(*) AS row_count FROM ({ALL_INCIDENTS}) WHERE premis_desc IS NOT NULL GROUP BY 1)
"""

DIVISION_YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH c AS (SELECT {AREA_ID} AS area_id, CAST(year(d) AS INTEGER) AS year, count(*) AS incident_count
           FROM (SELECT *, {DATE_OCC} AS d FROM ({ALL_INCIDENTS})) WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT c.area_id, c.year, c.incident_count, p.incident_count AS previous_count,
       c.incident_count - p.incident_count AS change,
       (c.incident_count - p.incident_count) / p.incident_count AS change_share
FROM c LEFT JOIN c AS p ON p.area_id IS NOT DISTINCT FROM c.area_id AND p.year = c.year - 1
"""
