"""How many incidents to expect, learned from the years before and measured on months left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import parse_export_date
from blotter.operators import count_by
from blotter.plans.common import with_area_id, with_occurrence
from blotter.plans.sqlparts import DATE_OCC, DATE_RPTD
from blotter.session import written
from blotter.sources import incidents, newer_incidents

#: A division's own seasons count half once it has so many reports.
SEASON_REPORTS = 10_000


def monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents with a readable date per division and month: (area_id, year, month, n)."""
    rows = with_area_id(with_occurrence(incidents(spark, tables_dir))).where("occurred_on IS NOT NULL AND area_id IS NOT NULL")
    return written(count_by(rows, "area_id", "year", "month", name="n"), "monthly-counts")


def monthly_forecast(counts: DataFrame, year: int) -> DataFrame:
    """Forecast every month of ``year`` from the ``counts`` of earlier years, for each division that has some.

    A division is expected to have as many incidents as in the year before, spread over
    the months as in all earlier years: as its own incidents were, mixed with how those
    of all divisions were, which matters most for divisions with few reports.
    Returns (area_id, month, last_year: the count of the same month a year before, forecast_count).
    """
    past = counts.where(F.col("year") < year)
    by_month = {r["month"]: r["n"] for r in past.groupBy("month").agg(F.sum("n").alias("n")).collect()}
    shares = [F.struct(F.lit(m).alias("month"), F.lit(by_month.get(m, 0) / max(sum(by_month.values()), 1)).alias("usual")) for m in range(1, 13)]
    last = F.sum(F.when(F.col("year") == year - 1, F.col("n")).otherwise(0))
    divisions = past.groupBy("area_id").agg(F.sum("n").alias("total"), last.alias("level")).select("*", F.inline(F.array(*shares)))
    own = past.groupBy("area_id", "month").agg(F.sum("n").alias("own"), last.alias("last_year"))
    share = (F.coalesce("own", F.lit(0)) + SEASON_REPORTS * F.col("usual")) / (F.col("total") + SEASON_REPORTS)
    return divisions.join(own, ["area_id", "month"], "left").select(
        "area_id", "month", F.coalesce("last_year", F.lit(0)).alias("last_year"), (F.col("level") * share).alias("forecast_count")
    )


def with_actual(forecast: DataFrame, counts: DataFrame, year: int) -> DataFrame:
    """Add ``incident_count``, the incidents that did occur in the month."""
    came = counts.where(F.col("year") == year).select("area_id", "month", F.col("n").alias("came"))
    return forecast.join(came, ["area_id", "month"], "left").withColumn("incident_count", F.coalesce("came", F.lit(0))).drop("came")


def forecast_errors(counts: DataFrame, year: int) -> tuple[float, float]:
    """The summed error of the forecast for ``year``, and that of taking the same month of the year before."""
    known = with_actual(monthly_forecast(counts, year), counts, year)
    errors = [F.sum(F.abs(F.col(c) - F.col("incident_count"))) for c in ("forecast_count", "last_year")]
    forecast, last_year = known.agg(*errors).first()
    return float(forecast or 0), float(last_year or 0)


def division_month_forecast(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Each division's forecast for every month of ``year``, beside the incidents that did occur.

    The forecast is first tried on the year before.  If taking last year's month would
    have been better there, that is the forecast.
    """
    counts = monthly_counts(spark, tables_dir)
    seasonal, last_year = forecast_errors(counts, year - 1)
    forecast = F.col("forecast_count" if seasonal <= last_year else "last_year").cast("double")
    both = with_actual(monthly_forecast(counts, year), counts, year)
    return both.select("area_id", F.col("month").cast("int").alias("month"), forecast.alias("forecast_count"), "incident_count")


def late_report_nowcast(spark: SparkSession, tables_dir: str, first_year: int = 2020, year: int = 2024) -> DataFrame:
    """Each month of ``year`` as known at the year's end, with the incidents to expect once late reports are in.

    Counts grow from one month of delay to the next as they did for all months since
    ``first_year`` whose growth was known by then (the chain-ladder method).  What was
    reported later is only given beside the estimate, as ``final_count``.

    Rows are first counted per month of occurrence and delay, so everything after that is small.
    """
    last = (year - first_year + 1) * 12 - 1
    dates = newer_incidents(spark, tables_dir).select(parse_export_date("date_occ").alias("o"), parse_export_date("date_rptd").alias("r"))
    number = [F.year(d) * 12 + F.month(d) - 1 - first_year * 12 for d in ("o", "r")]
    rows = dates.where("o IS NOT NULL AND r IS NOT NULL").select(number[0].alias("at"), F.greatest(number[1] - number[0], F.lit(0)).alias("lag"))
    counts = written(count_by(rows.where(F.col("at").between(0, last)), "at", "lag", name="n"), "report-delays")

    # A count of one delay is part of every later step that was known for its month.
    begins, ends = F.greatest(F.col("lag") - 1, F.lit(0)), last - 1 - F.col("at")
    steps = counts.where(begins <= ends).select("lag", "n", F.explode(F.sequence(begins, ends)).alias("step"))
    before = F.sum(F.when(F.col("lag") <= F.col("step"), F.col("n")))
    growth = steps.groupBy("step").agg(F.coalesce(F.sum("n") / before, F.lit(1.0)).alias("growth"))
    applies = F.sequence(F.greatest(12 - F.col("step"), F.lit(1)), F.lit(12))
    growth = growth.select("growth", F.explode(applies).alias("month")).groupBy("month").agg(F.product("growth").alias("growth"))

    known = F.sum(F.when(F.col("at") + F.col("lag") <= last, F.col("n")).otherwise(0))
    months = counts.where(F.col("at") > last - 12).groupBy((F.col("at") - last + 12).alias("month")).agg(known.alias("known"), F.sum("n").alias("final"))
    all_months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    known_count = F.coalesce("known", F.lit(0))
    return all_months.join(months, "month", "left").join(growth, "month", "left").select(
        "month",
        known_count.alias("known_count"),
        (known_count * F.coalesce("growth", F.lit(1.0))).alias("estimated_count"),
        F.coalesce("final", F.lit(0)).alias("final_count"),
    )


LATE_REPORT_NOWCAST_SQL = f"""
WITH d AS (SELECT {DATE_OCC} AS o, {DATE_RPTD} AS r FROM incidents_2020_on),
c AS (
  SELECT (year(o) - 2020) * 12 + month(o) - 1 AS m, greatest(0, (year(r) - year(o)) * 12 + month(r) - month(o)) AS lag
  FROM d WHERE o IS NOT NULL AND r IS NOT NULL AND year(o) BETWEEN 2020 AND 2024
),
f AS (
  SELECT k, coalesce(count(*) FILTER (WHERE lag <= k + 1) / nullif(count(*) FILTER (WHERE lag <= k), 0), 1) AS f
  FROM range(0, 59) AS ks(k) LEFT JOIN c ON m + k + 1 <= 59 GROUP BY k
)
SELECT CAST(mo AS INTEGER) AS month, count(*) FILTER (WHERE m + lag <= 59) AS known_count,
       count(*) FILTER (WHERE m + lag <= 59) * (SELECT product(f) FROM f WHERE k >= 12 - mo) AS estimated_count, count(m) AS final_count
FROM range(1, 13) AS ms(mo) LEFT JOIN c ON m = 47 + mo GROUP BY mo
"""
