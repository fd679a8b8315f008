"""What happened and to whom: offences, premises, methods, descents and firearms.

Each job is one grouping with map-side partial counts, followed where
asked by a per-group top-n over the small grouped result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import descent_label, division_number, is_firearm, split_codes
from blotter.operators import count_by, frequent_sets, top_n_per_group
from blotter.plans.common import with_occurrence
from blotter.plans.sqlparts import ALL_INCIDENTS, AREA_ID, DATE_OCC, DESCENT_LABEL, FIREARM
from blotter.sources import incidents


def top_offences_per_year(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent offence descriptions of each occurrence year."""
    df = with_occurrence(incidents(spark, tables_dir).select("date_occ", "crm_cd_desc"))
    counts = count_by(df.where(F.col("occurred_on").isNotNull()), F.col("year").cast("int").alias("year"), "crm_cd_desc")
    ranked = top_n_per_group(counts, ["year"], [F.col("incident_count").desc(), F.col("crm_cd_desc").asc()], n)
    return ranked.select("year", "crm_cd_desc", "incident_count", F.col("ranking").cast("int").alias("ranking"))


def top_premises_per_division(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent premises (as stored) of each division number."""
    df = incidents(spark, tables_dir).select("area", "premis_desc").where(F.col("premis_desc").isNotNull())
    counts = count_by(df, division_number("area").alias("area_id"), "premis_desc")
    ranked = top_n_per_group(counts, ["area_id"], [F.col("incident_count").desc(), F.col("premis_desc").asc()], n)
    return ranked.select("area_id", "premis_desc", "incident_count", F.col("ranking").cast("int").alias("ranking"))


def method_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each method-of-operation code is recorded.

    ``incident_count`` counts rows that hold the code at least once,
    ``occurrence_count`` every time it appears.  Each row explodes its
    distinct codes (at most ten) with the number of times each appears in
    that row, so one grouping with partial counts gives both numbers.
    """
    df = incidents(spark, tables_dir).select(split_codes("mocodes").alias("codes"))
    per_row = df.select(F.explode(F.array_distinct("codes")).alias("mocode"), "codes")
    per_row = per_row.select("mocode", F.size(F.filter("codes", lambda c: c == F.col("mocode"))).alias("times"))
    return per_row.groupBy("mocode").agg(
        F.count(F.lit(1)).alias("incident_count"), F.sum("times").cast("bigint").alias("occurrence_count")
    )


def frequent_method_sets(spark: SparkSession, tables_dir: str, one_in: int = 200) -> DataFrame:
    """Combinations of method codes that at least one in ``one_in`` rows with codes hold, and their lift.

    A lift above 1 means that the codes go together more often than chance would have it.
    """
    rows = incidents(spark, tables_dir).select(split_codes("mocodes").alias("codes"))
    found = frequent_sets(rows, "codes", one_in).where(F.size("items") > 1)
    return found.select(F.array_join("items", " ").alias("method_codes"), F.size("items").alias("code_count"), F.col("row_count").alias("incident_count"), "lift")


def descent_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Victims per descent code over both exports, with the code's readable label."""
    df = incidents(spark, tables_dir).select("vict_descent").where(F.col("vict_descent").isNotNull())
    counts = count_by(df, F.col("vict_descent").alias("descent_code"), name="victim_count")
    return counts.select("descent_code", descent_label("descent_code").alias("descent"), "victim_count")


def descent_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Victims by labelled descent in each division number."""
    df = incidents(spark, tables_dir).select("area", "vict_descent").where(F.col("vict_descent").isNotNull())
    counts = count_by(df, division_number("area").alias("area_id"), "vict_descent", name="victim_count")
    return counts.select("area_id", descent_label("vict_descent").alias("descent"), "victim_count")


def yearly_incidents_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per occurrence year (NULL when unreadable) and division number."""
    df = with_occurrence(incidents(spark, tables_dir).select("date_occ", "area"))
    return count_by(df, F.col("year").cast("int").alias("year"), division_number("area").alias("area_id"))


def firearm_incidents_by_division_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firearm incidents per division number and occurrence year."""
    df = incidents(spark, tables_dir).select("date_occ", "area", "weapon_used_cd").where(is_firearm("weapon_used_cd"))
    df = with_occurrence(df)
    return count_by(df, division_number("area").alias("area_id"), F.col("year").cast("int").alias("year"))


def firearm_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occurrence year, all incidents, firearm incidents and the firearm share."""
    df = with_occurrence(incidents(spark, tables_dir).select("date_occ", "weapon_used_cd"))
    out = df.where(F.col("occurred_on").isNotNull()).groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count(F.when(is_firearm("weapon_used_cd"), 1)).alias("firearm_count"),
    )
    return out.withColumn("firearm_share", F.col("firearm_count") / F.col("incident_count"))


_D = f"SELECT *, {DATE_OCC} AS d FROM ({ALL_INCIDENTS})"

TOP_OFFENCES_PER_YEAR_SQL = f"""
SELECT year, crm_cd_desc, incident_count,
       CAST(row_number() OVER (PARTITION BY year ORDER BY incident_count DESC, crm_cd_desc) AS INTEGER) AS ranking
FROM (SELECT CAST(year(d) AS INTEGER) AS year, crm_cd_desc, count(*) AS incident_count FROM ({_D}) WHERE d IS NOT NULL GROUP BY 1, 2)
QUALIFY ranking <= 5
"""

TOP_PREMISES_PER_DIVISION_SQL = f"""
SELECT area_id, premis_desc, incident_count,
       CAST(row_number() OVER (PARTITION BY area_id ORDER BY incident_count DESC, premis_desc) AS INTEGER) AS ranking
FROM (SELECT {AREA_ID} AS area_id, premis_desc, count(*) AS incident_count FROM ({ALL_INCIDENTS})
      WHERE premis_desc IS NOT NULL GROUP BY 1, 2)
QUALIFY ranking <= 3
"""

METHOD_CODE_COUNTS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, mocodes FROM ({ALL_INCIDENTS}) WHERE mocodes IS NOT NULL AND trim(mocodes) <> ''),
c AS (SELECT rid, unnest(string_split_regex(trim(mocodes), ' +')) AS mocode FROM r)
SELECT mocode, count(DISTINCT rid) AS incident_count, count(*) AS occurrence_count FROM c GROUP BY 1
"""

DESCENT_LABELS_SQL = f"""
SELECT vict_descent AS descent_code, {DESCENT_LABEL} AS descent, count(*) AS victim_count
FROM ({ALL_INCIDENTS}) WHERE vict_descent IS NOT NULL GROUP BY vict_descent
"""

DESCENT_BY_DIVISION_SQL = f"""
SELECT {AREA_ID} AS area_id, {DESCENT_LABEL} AS descent, count(*) AS victim_count
FROM ({ALL_INCIDENTS}) WHERE vict_descent IS NOT NULL GROUP BY 1, vict_descent
"""

YEARLY_INCIDENTS_BY_DIVISION_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, {AREA_ID} AS area_id, count(*) AS incident_count FROM ({_D}) GROUP BY 1, 2
"""

FIREARM_INCIDENTS_BY_DIVISION_YEAR_SQL = f"""
SELECT {AREA_ID} AS area_id, CAST(year(d) AS INTEGER) AS year, count(*) AS incident_count FROM ({_D})
WHERE {FIREARM} GROUP BY 1, 2
"""

FIREARM_SHARE_BY_YEAR_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS incident_count, count(*) FILTER (WHERE {FIREARM}) AS firearm_count,
       count(*) FILTER (WHERE {FIREARM}) / count(*) AS firearm_share
FROM ({_D}) WHERE d IS NOT NULL GROUP BY 1
"""

FREQUENT_METHOD_SETS_SQL = f"""
WITH RECURSIVE r AS MATERIALIZED (
  SELECT row_number() OVER () AS id, list_sort(list_distinct(string_split_regex(trim(mocodes, ' '), ' +'))) AS codes
  FROM ({ALL_INCIDENTS}) WHERE trim(mocodes, ' ') <> ''
),
c AS MATERIALIZED (SELECT id, unnest(codes) AS code FROM r),
n AS (SELECT count(*) AS n FROM r),
share AS MATERIALIZED (SELECT code, count(*) / (SELECT n FROM n) AS share FROM c GROUP BY code),
held AS (SELECT id, [code] AS s FROM c UNION ALL SELECT held.id, list_append(s, code) FROM held JOIN c ON c.id = held.id AND code > s[-1]),
kept AS (SELECT s, count(*) AS k FROM held WHERE len(s) > 1 GROUP BY s HAVING count(*) * 200 >= (SELECT n FROM n))
SELECT array_to_string(s, ' ') AS method_codes, CAST(len(s) AS INTEGER) AS code_count, k AS incident_count,
       k / (SELECT n FROM n) / (SELECT product(share) FROM share WHERE list_contains(s, code)) AS lift
FROM kept
"""
