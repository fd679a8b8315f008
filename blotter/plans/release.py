"""Records for open publication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import sized_broadcast
from blotter.plans.common import with_area_id, with_occurrence
from blotter.plans.sqlparts import ALL_INCIDENTS, AREA_ID, DATE_OCC
from blotter.session import written
from blotter.sources import incidents

#: The first age of every band after the unknown ones, and the bands' names.
AGE_BANDS = {1: "1-17", 18: "18-29", 30: "30-44", 45: "45-64", 65: "65+"}


def age_band(age: str) -> Column:
    """The band of a victim's age; NULL, 0 and negative ages are unknown."""
    bands = reduce(lambda out, b: out.when(F.col(age) >= b[0], b[1]), sorted(AGE_BANDS.items(), reverse=True), F)
    return bands.otherwise("unknown")


def split_by_group_size(records: DataFrame, keys: list[str], report: str, least: int) -> tuple[DataFrame, DataFrame]:
    """The records whose ``keys`` (NULLs count as equal) occur with at least ``least`` different reports, and the others."""
    per_report = records.groupBy(*keys, report).agg(F.lit(1).alias("_one"))
    large = per_report.groupBy(*keys).agg(F.count(report).alias("_n")).where(F.col("_n") >= least)
    groups = sized_broadcast(large.select(*[F.col(k).alias(f"_{k}") for k in keys]))
    same = reduce(Column.__and__, [records[k].eqNullSafe(groups[f"_{k}"]) for k in keys])
    return records.join(groups, same, "left_semi"), records.join(groups, same, "left_anti")


def public_release_records(spark: SparkSession, tables_dir: str, least: int = 5) -> DataFrame:
    """Incident records in which no victim stands out among fewer than ``least`` reports.

    A record is released as it is if enough reports share its year, division, age band,
    sex and descent.  Of the others, sex and descent are hidden (``*``), and those are
    released that then share the rest with enough reports.  What is left is withheld.
    """
    rows = with_area_id(with_occurrence(incidents(spark, tables_dir))).withColumn("age_band", age_band("vict_age"))
    shown = [F.col("year").cast("int").alias("year"), "area_id", "age_band", "vict_sex", "vict_descent", "crm_cd_desc"]
    records = written(rows.select("dr_no", *shown).distinct(), "records")
    plain, rare = split_by_group_size(records, ["year", "area_id", "age_band", "vict_sex", "vict_descent"], "dr_no", least)
    hidden = written(rare.withColumns({"vict_sex": F.lit("*"), "vict_descent": F.lit("*")}), "hidden-records")
    released = plain.unionByName(split_by_group_size(hidden, ["year", "area_id", "age_band"], "dr_no", least)[0])
    return released.drop("dr_no")


PUBLIC_RELEASE_RECORDS_SQL = f"""
WITH r AS (
  SELECT DISTINCT dr_no, CAST(year({DATE_OCC}) AS INTEGER) AS year, {AREA_ID} AS area_id,
         CASE WHEN vict_age IS NULL OR vict_age < 1 THEN 'unknown' WHEN vict_age < 18 THEN '1-17' WHEN vict_age < 30 THEN '18-29'
              WHEN vict_age < 45 THEN '30-44' WHEN vict_age < 65 THEN '45-64' ELSE '65+' END AS age_band, vict_sex, vict_descent, crm_cd_desc
  FROM ({ALL_INCIDENTS})
),
a AS (SELECT *, (SELECT count(DISTINCT dr_no) FROM r s WHERE (s.year, s.area_id, s.age_band, s.vict_sex, s.vict_descent)
      IS NOT DISTINCT FROM (r.year, r.area_id, r.age_band, r.vict_sex, r.vict_descent)) AS n FROM r),
b AS (SELECT *, (SELECT count(DISTINCT dr_no) FROM a s WHERE s.n < 5 AND (s.year, s.area_id, s.age_band) IS NOT DISTINCT FROM (a.year, a.area_id, a.age_band)) AS m
      FROM a WHERE n < 5)
SELECT year, area_id, age_band, vict_sex, vict_descent, crm_cd_desc FROM a WHERE n >= 5
UNION ALL SELECT year, area_id, age_band, '*', '*', crm_cd_desc FROM b WHERE m >= 5
"""
