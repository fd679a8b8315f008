"""Districts and offences measured against what their surroundings would lead to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators import bottom_k, count_by, sized_broadcast
from blotter.plans.common import with_occurrence
from blotter.plans.income import parsed_incomes, zip_per_point
from blotter.plans.sqlparts import ALL_INCIDENTS, DATE_OCC, PARSED_INCOMES, ZIP_PER_POINT
from blotter.session import written
from blotter.sources import geocodes, incidents, incomes

#: Case statuses of an arrest or another clearance, of adults and juveniles.
CLEARED = ("AA", "AO", "JA", "JO")


def least_cleared_districts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` reporting districts that clear the fewest cases for their mix of offences.

    A case of an offence is expected to be cleared as often as that offence is anywhere.
    The score is the distance from the expected number in standard deviations, so small
    districts don't lead the list by chance.  Repeated rows and later exports of a report
    are one case, which is cleared if any of them says so.
    """
    rows = incidents(spark, tables_dir).select("dr_no", "rpt_dist_no", "crm_cd", F.coalesce(F.col("status").isin(*CLEARED), F.lit(False)).alias("cleared"))
    cases = rows.groupBy("dr_no", "rpt_dist_no", "crm_cd").agg(F.max("cleared").cast("int").alias("cleared"))
    mixes = written(cases.groupBy("rpt_dist_no", "crm_cd").agg(F.count("*").alias("n"), F.sum("cleared").alias("cleared")), "district-offences")
    usual = mixes.groupBy("crm_cd").agg((F.sum("cleared") / F.sum("n")).alias("p"))
    districts = (
        mixes.join(sized_broadcast(usual), "crm_cd")
        .groupBy("rpt_dist_no")
        .agg(
            F.sum("n").alias("case_count"),
            F.sum("cleared").alias("cleared_count"),
            F.sum(F.col("n") * F.col("p")).alias("expected_count"),
            F.sum(F.col("n") * F.col("p") * (1 - F.col("p"))).alias("variance"),
        )
        .where("variance > 0")
        .withColumn("score", (F.col("cleared_count") - F.col("expected_count")) / F.sqrt("variance"))
        # Equal districts stay equal whatever the order in which their cases were added up.
        .withColumn("compared", F.round("score", 6))
    )
    lowest = bottom_k(districts, "compared", ["rpt_dist_no"], k)
    ranked = lowest.withColumn("ranking", F.row_number().over(Window.orderBy("compared", "rpt_dist_no")))
    return ranked.select("ranking", "rpt_dist_no", "case_count", "cleared_count", "expected_count", "score")


def offence_income_gradient(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    """For each offence, the rank correlation of ZIP codes' income and the offence's share of their incidents.

    ZIP codes without the offence share the lowest rank.  They are counted, not listed, so
    the offences are never paired with all ZIP codes.  The correlation is NULL if all
    incomes or all shares are equal.
    """
    rows = with_occurrence(incidents(spark, tables_dir)).where(F.col("year") == year)
    points = count_by(rows, "crm_cd", "lat", "lon", name="n")
    zips = sized_broadcast(zip_per_point(spark, tables_dir).where("zip_code IS NOT NULL"), within=geocodes(spark, tables_dir))
    known = sized_broadcast(parsed_incomes(spark, tables_dir).where("median_income IS NOT NULL"), within=incomes(spark, tables_dir))
    counts = written(
        points.join(zips, ["lat", "lon"]).join(known, "zip_code").groupBy("zip_code", "median_income", "crm_cd").agg(F.sum("n").alias("n")), "zip-offences"
    )

    def mean_rank(value: str, *within: str) -> Column:
        ties = F.count("*").over(Window.partitionBy(*within, value))
        return F.rank().over(Window.partitionBy(*within).orderBy(value)) + (ties - 1) / 2

    # Ranks are taken from their mean, which is the same for incomes and shares: (zips + 1) / 2.
    everywhere = Window.partitionBy()
    areas = counts.groupBy("zip_code", "median_income").agg(F.sum("n").alias("total")).withColumn("zips", F.count("*").over(everywhere))
    areas = areas.withColumn("income_rank", mean_rank("median_income") - (F.col("zips") + 1) / 2)
    areas = areas.withColumn("income_spread", F.sum(F.col("income_rank") ** 2).over(everywhere)).drop("median_income")
    shares = counts.join(sized_broadcast(areas), "zip_code").withColumn("share", F.col("n") / F.col("total"))
    shares = shares.withColumn("without", F.col("zips") - F.count("*").over(Window.partitionBy("crm_cd")))
    shares = shares.withColumn("share_rank", F.col("without") + mean_rank("share", "crm_cd") - (F.col("zips") + 1) / 2)
    lowest = (F.col("without") + 1) / 2 - (F.col("zips") + 1) / 2
    sums = shares.groupBy("crm_cd", "zips", "without", "income_spread").agg(
        F.sum("n").alias("incident_count"),
        # All income ranks add up to 0, so those of the ZIP codes without the offence are minus the sum of the others.
        F.sum(F.col("income_rank") * (F.col("share_rank") - lowest)).alias("both"),
        F.sum(F.col("share_rank") ** 2).alias("spread"),
    )
    spread = F.col("income_spread") * (F.col("spread") + F.col("without") * lowest**2)
    correlation = F.when(spread > 0, F.col("both") / F.sqrt(spread))
    return sums.select("crm_cd", "incident_count", F.col("zips").alias("zip_count"), correlation.alias("income_correlation"))


LEAST_CLEARED_DISTRICTS_SQL = f"""
WITH c AS (
  SELECT dr_no, rpt_dist_no, crm_cd, max(CASE WHEN status IN ('AA', 'AO', 'JA', 'JO') THEN 1 ELSE 0 END) AS cleared
  FROM ({ALL_INCIDENTS}) GROUP BY ALL
),
p AS (SELECT *, avg(cleared) OVER (PARTITION BY crm_cd) AS p FROM c),
s AS (
  SELECT rpt_dist_no, count(*) AS case_count, CAST(sum(cleared) AS BIGINT) AS cleared_count, sum(p) AS expected_count,
         (sum(cleared) - sum(p)) / sqrt(sum(p * (1 - p))) AS score
  FROM p GROUP BY rpt_dist_no HAVING sum(p * (1 - p)) > 0
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6), rpt_dist_no) AS INTEGER) AS ranking, * FROM s QUALIFY ranking <= 20
"""

OFFENCE_INCOME_GRADIENT_SQL = f"""
WITH r AS (
  SELECT i.crm_cd, z.zip_code, p.median_income FROM (SELECT *, {DATE_OCC} AS d FROM ({ALL_INCIDENTS})) i
  JOIN ({ZIP_PER_POINT}) z ON i.lat = z.lat AND i.lon = z.lon JOIN ({PARSED_INCOMES}) p ON z.zip_code = p.zip_code
  WHERE year(i.d) = 2015 AND p.median_income IS NOT NULL
),
z AS (SELECT zip_code, median_income, count(*) AS total FROM r GROUP BY ALL),
o AS (SELECT crm_cd, count(*) AS n FROM r GROUP BY ALL),
s AS (
  SELECT o.crm_cd, o.n, z.median_income AS income, (SELECT count(*) FROM r WHERE r.crm_cd = o.crm_cd AND r.zip_code = z.zip_code) / z.total AS share
  FROM o, z
),
k AS (
  SELECT crm_cd, n, rank() OVER (PARTITION BY crm_cd ORDER BY income) + (count(*) OVER (PARTITION BY crm_cd, income) - 1) / 2 AS a,
         rank() OVER (PARTITION BY crm_cd ORDER BY share) + (count(*) OVER (PARTITION BY crm_cd, share) - 1) / 2 AS b
  FROM s
)
SELECT crm_cd, n AS incident_count, count(*) AS zip_count, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS income_correlation
FROM k GROUP BY crm_cd, n
"""
