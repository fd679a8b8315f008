"""Data-quality jobs: repeated reports, unreadable dates, odd times, reporting delays.

Jobs that set rows aside or clean them write a Parquet table and return it
read back, so later jobs start from the written table instead of
re-running the lineage.  Without an explicit ``output_path`` the table goes
to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import division_number, is_clock_time, parse_export_date
from blotter.operators import count_by
from blotter.plans.common import with_occurrence
from blotter.plans.sqlparts import ALL_INCIDENTS, AREA_ID, DATE_OCC, DATE_RPTD
from blotter.schemas import EXPORT_NAMES, NEWER_EXPORT, OLDER_EXPORT
from blotter.session import fresh_path, written
from blotter.sources import incidents, newer_incidents, write_parquet

# Hashes of repeated rows that may be sent to every task.
REPEATED_HASHES_BOUND = 5_000_000


def conform_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both exports in one typed schema: parsed dates, integer division, library names."""
    df = incidents(spark, tables_dir, with_source=True)
    return df.select(
        F.col("dr_no").alias("incident_id"),
        "source",
        parse_export_date("date_occ").alias("occurred_on"),
        parse_export_date("date_rptd").alias("reported_on"),
        F.col("time_occ").alias("time_hhmm"),
        division_number("area").alias("area_id"),
        "area_name",
        F.col("vict_descent").alias("descent_code"),
        F.col("premis_desc").alias("premise"),
        F.col("weapon_used_cd").alias("weapon_code"),
        "lat",
        "lon",
    )


def duplicate_report_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report numbers found in two or more rows, with how their copies differ.

    First only the report numbers are counted (a narrow shuffle of one
    column with partial counts).  Rows are then semi-joined to the repeated
    numbers; adaptive execution copies those to every task when the counts
    before turn out to be few.  Those are collapsed to distinct rows (NULLs
    equal) and grouped per report number; every step is a partial
    aggregation, so a number or row repeated a great many times still costs
    one partial row per task.
    """
    df = incidents(spark, tables_dir, with_source=True)
    repeated = df.groupBy("dr_no").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("dr_no")
    candidates = df.join(repeated, "dr_no", "left_semi")
    rows = candidates.groupBy(*EXPORT_NAMES).agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("source") == OLDER_EXPORT).cast("int")).alias("in_older"),
        F.max((F.col("source") == NEWER_EXPORT).cast("int")).alias("in_newer"),
    )
    return rows.groupBy("dr_no").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("status").alias("status_values"),
        ((F.max("in_older") == 1) & (F.max("in_newer") == 1)).alias("in_both"),
    )


def without_repeats(df: DataFrame, most: int = REPEATED_HASHES_BOUND) -> DataFrame:
    """``df`` with one row for each set of equal rows, NULLs counting as equal.

    Equal rows have equal hashes, so a row whose hash occurs once has no repeat and stays
    where it is.  Only the others are shuffled whole and compared.  If more than ``most``
    hashes occur repeatedly, all rows are.
    """
    row_hash = F.xxhash64(*df.columns)
    counts = df.select(row_hash.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("n"))
    repeated = written(counts.where("n > 1").select("_hash"), "repeated-hashes")
    if repeated.count() > most:
        return df.dropDuplicates()
    hashed = df.withColumn("_hash", row_hash)
    single = hashed.join(F.broadcast(repeated), "_hash", "left_anti").select(*df.columns)
    return single.unionByName(hashed.join(F.broadcast(repeated), "_hash", "left_semi").select(*df.columns).dropDuplicates())


def deduplicate_exact_rows(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write both exports without exact repeated rows and return the written table.

    Two rows repeat when all 28 columns and the source table are equal, NULLs
    counting as equal; rows sharing a report number but differing anywhere
    all stay.
    """
    path = output_path or fresh_path(spark, "deduplicated-incidents")
    write_parquet(without_repeats(incidents(spark, tables_dir, with_source=True)), path)
    return spark.read.parquet(path)


def quarantine_bad_dates(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the rows whose occurrence date cannot be read to a quarantine table.

    The whole raw row is kept for review, with its source table; the result
    is the written table's report number, source and raw date text.
    """
    path = output_path or fresh_path(spark, "quarantined-dates")
    df = incidents(spark, tables_dir, with_source=True)
    bad = df.where(parse_export_date("date_occ").isNull())
    write_parquet(bad, path)
    return spark.read.parquet(path).select("dr_no", "source", "date_occ")


def invalid_time_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence times that are missing or not a clock time, with their counts."""
    df = incidents(spark, tables_dir).select("time_occ").where(~is_clock_time("time_occ"))
    return count_by(df, "time_occ")


def late_reports_in_newer_export(spark: SparkSession, tables_dir: str, before_year: int = 2020) -> DataFrame:
    """Rows of the newer export that occurred before ``before_year``, per occurrence year."""
    df = with_occurrence(newer_incidents(spark, tables_dir).select("date_occ", "date_rptd"))
    df = df.where(F.col("occurred_on") < F.lit(f"{before_year:04d}-01-01").cast("date"))
    reported = parse_export_date("date_rptd")
    return df.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.min(reported).alias("earliest_report"),
        F.max(reported).alias("latest_report"),
    )


def reporting_delay_by_year(spark: SparkSession, tables_dir: str, late_days: int = 30) -> DataFrame:
    """Days from occurrence to report, summarised per occurrence year."""
    df = with_occurrence(incidents(spark, tables_dir).select("date_occ", "date_rptd"))
    df = df.withColumn("reported_on", parse_export_date("date_rptd")).where(
        F.col("occurred_on").isNotNull() & F.col("reported_on").isNotNull()
    )
    delay = F.datediff("reported_on", "occurred_on")
    return df.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.avg(delay).alias("avg_delay_days"),
        F.max(delay).cast("int").alias("max_delay_days"),
        F.count(F.when(delay >= late_days, 1)).alias("late_count"),
        F.count(F.when(delay < 0, 1)).alias("negative_count"),
    )


def export_column_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each column of the newer export differs from the older one: missing values, unseen values and the mix of values.

    ``distribution_gap`` is the share of rows whose value would have to change for both
    exports to have the same mix: 0 for equal mixes, 1 without a common value.  Values
    are compared as exact text.  A share of no rows is NULL.

    One pass counts the values of all columns, so a frequent value costs one partial row per task.
    """
    rows = incidents(spark, tables_dir, with_source=True)
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in EXPORT_NAMES])
    old, new = (F.count(F.when(F.col("source") == name, 1)) for name in (OLDER_EXPORT, NEWER_EXPORT))
    counts = rows.select("source", F.inline(values)).groupBy("column_name", "value").agg(old.alias("old"), new.alias("new"))

    per_export = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    old_rows, new_rows = (F.lit(per_export.get(name)).cast("double") for name in (OLDER_EXPORT, NEWER_EXPORT))
    missing, present = F.col("value").isNull(), F.col("value").isNotNull()
    unseen = F.sum(F.when(present & (F.col("old") == 0), F.col("new")).otherwise(0))
    drift = counts.groupBy("column_name").agg(
        (F.sum(F.when(missing, F.col("old")).otherwise(0)) / old_rows).alias("old_null_share"),
        (F.sum(F.when(missing, F.col("new")).otherwise(0)) / new_rows).alias("new_null_share"),
        (unseen / F.nullif(F.sum(F.when(present, F.col("new"))), F.lit(0))).alias("unseen_share"),
        (F.sum(F.abs(F.col("old") / old_rows - F.col("new") / new_rows)) / 2).alias("distribution_gap"),
    )
    names = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in EXPORT_NAMES])).alias("column_name"))
    return names.join(drift, "column_name", "left")


_COLS = ", ".join(EXPORT_NAMES)

CONFORM_INCIDENTS_SQL = f"""
SELECT dr_no AS incident_id, source, {DATE_OCC} AS occurred_on, {DATE_RPTD} AS reported_on,
       time_occ AS time_hhmm, {AREA_ID} AS area_id, area_name, vict_descent AS descent_code,
       premis_desc AS premise, weapon_used_cd AS weapon_code, lat, lon
FROM ({ALL_INCIDENTS})
"""

DUPLICATE_REPORT_NUMBERS_SQL = f"""
WITH r AS (
  SELECT {_COLS}, count(*) AS n, max(CASE WHEN source = 'incidents_2010_2019' THEN 1 ELSE 0 END) AS o,
         max(CASE WHEN source = 'incidents_2020_on' THEN 1 ELSE 0 END) AS w
  FROM ({ALL_INCIDENTS}) GROUP BY ALL
)
SELECT dr_no, CAST(sum(n) AS BIGINT) AS copies, count(*) AS distinct_rows, count(DISTINCT status) AS status_values,
       (max(o) = 1 AND max(w) = 1) AS in_both
FROM r GROUP BY dr_no HAVING sum(n) >= 2
"""

DEDUPLICATE_EXACT_ROWS_SQL = f"SELECT DISTINCT * FROM ({ALL_INCIDENTS})"

QUARANTINE_BAD_DATES_SQL = f"SELECT dr_no, source, date_occ FROM ({ALL_INCIDENTS}) WHERE ({DATE_OCC}) IS NULL"

INVALID_TIME_VALUES_SQL = f"""
SELECT time_occ, count(*) AS incident_count FROM ({ALL_INCIDENTS})
WHERE time_occ IS NULL OR time_occ < 0 OR time_occ >= 2400 OR time_occ % 100 >= 60 GROUP BY 1
"""

LATE_REPORTS_IN_NEWER_EXPORT_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS incident_count, min(r) AS earliest_report, max(r) AS latest_report
FROM (SELECT {DATE_OCC} AS d, {DATE_RPTD} AS r FROM incidents_2020_on) WHERE d < DATE '2020-01-01' GROUP BY 1
"""

REPORTING_DELAY_BY_YEAR_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS incident_count, avg(r - d) AS avg_delay_days,
       CAST(max(r - d) AS INTEGER) AS max_delay_days, count(*) FILTER (WHERE r - d >= 30) AS late_count,
       count(*) FILTER (WHERE r - d < 0) AS negative_count
FROM (SELECT {DATE_OCC} AS d, {DATE_RPTD} AS r FROM ({ALL_INCIDENTS})) WHERE d IS NOT NULL AND r IS NOT NULL GROUP BY 1
"""

_COLUMN_DRIFT = """
SELECT '{c}' AS column_name, sum(o) FILTER (WHERE v IS NULL) AS old_null, sum(w) FILTER (WHERE v IS NULL) AS new_null,
       sum(w) FILTER (WHERE v IS NOT NULL AND o = 0) AS unseen, sum(w) FILTER (WHERE v IS NOT NULL) AS present,
       sum(abs(o / (SELECT count(*) FROM incidents_2010_2019) - w / (SELECT count(*) FROM incidents_2020_on))) / 2 AS gap
FROM (SELECT v, count(*) FILTER (WHERE e = 1) AS o, count(*) FILTER (WHERE e = 2) AS w
      FROM (SELECT {c} AS v, 1 AS e FROM incidents_2010_2019 UNION ALL SELECT {c}, 2 FROM incidents_2020_on) GROUP BY v)
"""

EXPORT_COLUMN_DRIFT_SQL = f"""
SELECT column_name, coalesce(old_null, 0) / (SELECT count(*) FROM incidents_2010_2019) AS old_null_share,
       coalesce(new_null, 0) / (SELECT count(*) FROM incidents_2020_on) AS new_null_share,
       coalesce(unseen, 0) / nullif(present, 0) AS unseen_share, gap AS distribution_gap
FROM ({" UNION ALL ".join(_COLUMN_DRIFT.format(c=c) for c in EXPORT_NAMES)})
"""
