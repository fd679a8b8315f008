"""Structured Streaming forms of the jobs, over export files as they arrive.

Each export table is a folder that files are added to; both folders are
read as one stream.  The aggregating jobs keep their running totals in
Spark's state store and hand every micro-batch's changed groups
(``update`` output mode) to ``foreachBatch``, which writes them to
``<work_dir>/sink/batch_id=<n>``.  A replayed batch overwrites its own
folder, so a restart after a failure neither loses nor doubles a batch, and
the current answer is the latest row of each group.  Groups are few (a
calendar month, a part of the day, a division name), so the state stays
small however many rows arrive.  No watermark is set: late rows of long-past
years must still count in their own group.

``run_until_caught_up`` runs a query with the ``availableNow`` trigger:
it processes every file present at start, in as many micro-batches as
``max_files_per_trigger`` asks for, and stops.  Calling a job again with
the same ``work_dir`` after more files arrive resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions import day_part, division_number, has_location, haversine_km, is_firearm
from blotter.operators import sized_broadcast, top_n_per_group
from blotter.plans.common import with_occurrence
from blotter.plans.dayparts import STREET
from blotter.plans.months import month_order
from blotter.schemas import EXPORT_NAMES, EXPORT_SCHEMA
from blotter.session import fresh_path


def export_stream(
    spark: SparkSession,
    source_dirs: Mapping[str, str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Both export folders as one stream, each row tagged with its ``source``."""
    streams = []
    for name, folder in source_dirs.items():
        reader = spark.readStream.schema(EXPORT_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        streams.append(reader.parquet(folder).select(F.lit(name).alias("source"), *EXPORT_NAMES))
    out = streams[0]
    for s in streams[1:]:
        out = out.union(s)
    return out


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Start a query with the ``availableNow`` trigger and wait until it has caught up."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path is not None else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_changed_groups(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def latest_groups(spark: SparkSession, sink: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest written row of every group in a ``foreachBatch`` sink."""
    df = spark.read.parquet(sink)
    kept = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return kept.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _run_aggregate(work_dir: str, aggregated: DataFrame) -> str:
    sink = f"{work_dir}/sink"
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_write_changed_groups(sink))
    run_until_caught_up(writer, f"{work_dir}/checkpoint")
    return sink


def busiest_months_streaming(
    spark: SparkSession,
    source_dirs: Mapping[str, str],
    work_dir: str | None = None,
    n: int = 3,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Busiest months per year, kept current while export files arrive.

    Monthly counts are the streaming state; the ranking is applied to the
    current counts, so a late row of an old year re-ranks that year.
    """
    work_dir = work_dir or fresh_path(spark, "busiest-months-stream")
    stream = export_stream(spark, source_dirs, max_files_per_trigger)
    dated = with_occurrence(stream.select("date_occ"))
    counts = dated.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("incident_count")
    )
    sink = _run_aggregate(work_dir, counts)
    current = latest_groups(spark, sink, ["year", "month"], ["incident_count"])
    ranked = top_n_per_group(current, ["year"], month_order(), n)
    return ranked.select("year", "month", "incident_count", F.col("ranking").cast("int").alias("ranking"))


def street_day_part_streaming(
    spark: SparkSession,
    source_dirs: Mapping[str, str],
    work_dir: str | None = None,
    premise: str = STREET,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Street incidents per part of the day, kept current while export files arrive."""
    work_dir = work_dir or fresh_path(spark, "street-day-part-stream")
    stream = export_stream(spark, source_dirs, max_files_per_trigger)
    kept = stream.where((F.col("premis_desc") == premise) & F.col("time_occ").isNotNull())
    counts = kept.groupBy(day_part("time_occ").alias("day_part")).agg(F.count(F.lit(1)).alias("incident_count"))
    sink = _run_aggregate(work_dir, counts)
    return latest_groups(spark, sink, ["day_part"], ["incident_count"]).orderBy(
        F.col("incident_count").desc(), F.col("day_part").asc()
    )


def station_distance_streaming(
    spark: SparkSession,
    source_dirs: Mapping[str, str],
    stations: DataFrame,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Mean firearm-incident distance to the own station per division name, over a stream.

    The fixed station table joins every micro-batch as a broadcast side
    (after a row-count check); the state holds a distance sum and a count per
    division name, and the mean is taken from the current totals.
    """
    work_dir = work_dir or fresh_path(spark, "station-distance-stream")
    stream = export_stream(spark, source_dirs, max_files_per_trigger)
    rows = stream.where(is_firearm("weapon_used_cd") & has_location("lat", "lon")).select(
        "area_name", "lat", "lon", division_number("area").alias("area_id")
    )
    st = sized_broadcast(
        stations.select(
            F.col("prec").cast("int").alias("area_id"),
            F.col("y").cast("double").alias("station_lat"),
            F.col("x").cast("double").alias("station_lon"),
        ),
        100_000,
    )
    joined = rows.join(st, "area_id", "inner").withColumn(
        "distance_km", haversine_km("lat", "lon", "station_lat", "station_lon")
    )
    totals = joined.groupBy(F.col("area_name").alias("division")).agg(
        F.sum("distance_km").alias("distance_sum"), F.count(F.lit(1)).alias("incident_count")
    )
    sink = _run_aggregate(work_dir, totals)
    current = latest_groups(spark, sink, ["division"], ["distance_sum", "incident_count"])
    return current.select(
        "division", (F.col("distance_sum") / F.col("incident_count")).alias("avg_distance_km"), "incident_count"
    ).orderBy(F.col("incident_count").desc(), F.col("division").asc())


def ingest_exports(
    spark: SparkSession,
    source_dirs: Mapping[str, str],
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every arriving export row to one Parquet table, exactly once.

    The file sink records each committed batch in its metadata log next to
    the checkpoint's offsets, so a job stopped at any point and started
    again with the same ``checkpoint`` neither loses nor repeats rows.
    Returns the table as written so far.
    """
    stream = export_stream(spark, source_dirs, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.format("parquet").outputMode("append"), checkpoint, table_path)
    return spark.read.parquet(table_path)
