"""Turning the period exports from headered CSV into Parquet.

``convert_exports`` writes one Parquet dataset per CSV export, with the
column names and inferred types of the CSV; ``convert_exports_by_year``
writes one dataset partitioned by occurrence year, so a later filter on
``year`` reads only the matching folders.  Both refuse to write over an
existing path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.common import with_occurrence
from blotter.sources import conform, convert_to_parquet, read_csv, union_all, with_equal_types

# Rows per output file of a partitioned write; each input task writes at most
# one file per year it holds, split further at this many rows.
MAX_RECORDS_PER_FILE = 5_000_000
# Years that a task writes side by side, and the bytes that it holds back for each before
# they go to the file.  A task sorts only the rows of years beyond that.
YEARS_AT_ONCE = 40
YEAR_BUFFER_BYTES = 16 * 2**20
WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def convert_exports(spark: SparkSession, csv_paths: Mapping[str, str], out_dir: str) -> dict[str, str]:
    """Write each CSV export as its own Parquet dataset; returns name -> Parquet path."""
    written = {}
    for name, src in csv_paths.items():
        dst = f"{out_dir.rstrip('/')}/{name}.parquet"
        convert_to_parquet(spark, src, dst)
        written[name] = dst
    return written


def read_converted(spark: SparkSession, parquet_paths: Mapping[str, str]) -> DataFrame:
    """The converted datasets read back as one table, each row with its ``source``."""
    frames = [spark.read.parquet(path).select(F.lit(name).alias("source"), "*") for name, path in parquet_paths.items()]
    return union_all(with_equal_types(frames), by_name=True)


def add_occurrence_year(df: DataFrame) -> DataFrame:
    """Add ``occurred_on`` and ``year`` (NULL for unreadable dates) to an export."""
    return with_occurrence(df).drop("month").withColumn("year", F.col("year").cast("int"))


def convert_exports_by_year(spark: SparkSession, csv_paths: list[str], out_path: str) -> None:
    """Write both CSV exports as one Parquet dataset partitioned by occurrence year.

    The exports are read by header with inferred types, appended by
    position (a column that is typed differently in them becomes text), and their headers conformed (trimmed, lower case,
    underscores).  Rows without a readable date go to the NULL-year
    partition.  No shuffle is added before the write: each task writes its own rows to
    the year folders it touches, and files are capped at
    ``MAX_RECORDS_PER_FILE`` rows, so a busy year is spread over many tasks.
    """
    exports = conform(union_all(with_equal_types(read_csv(spark, p, infer=True) for p in csv_paths)))
    write_by_year(exports, out_path)


def write_by_year(reports: DataFrame, out_path: str) -> None:
    """Store reports partitioned by occurrence year, each with its date as ``occurred_on``.

    Every task keeps the files of its years open side by side, so reports are neither
    shuffled nor sorted (and spilled) before they are written.
    """
    options = {"maxRecordsPerFile": MAX_RECORDS_PER_FILE, "parquet.block.size": YEAR_BUFFER_BYTES}
    writer = add_occurrence_year(reports).write.options(**options).mode("errorifexists").partitionBy("year")
    conf = reports.sparkSession.conf
    before = conf.get(WRITERS_KEY)
    conf.set(WRITERS_KEY, YEARS_AT_ONCE)
    try:
        writer.parquet(out_path)
    finally:
        conf.set(WRITERS_KEY, before)


def read_by_year(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """A year-partitioned dataset; with ``year`` only that partition is scanned."""
    df = spark.read.parquet(path)
    if year is not None:
        df = df.where(F.col("year") == F.lit(year))
    return df

