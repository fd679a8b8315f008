"""The stored tables of one data folder.

Every job reads its inputs through these functions, so a folder holding
``incidents_2010_2019.parquet``, ``incidents_2020_on.parquet``,
``geocodes.parquet``, ``incomes.parquet`` and ``stations.parquet`` (any URI
Spark can open) is all a job needs.  Nothing is read eagerly: the scans are
plain ``spark.read.parquet`` relations, so column pruning and filter
pushdown reach the files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schemas import EXPORT_NAMES, EXPORTS, NEWER_EXPORT, OLDER_EXPORT
from blotter.sources.files import conform


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_export(spark: SparkSession, tables_dir: str, name: str, with_source: bool = False) -> DataFrame:
    """One period export with its 28 columns in export order.

    Headers are matched trimmed and case-insensitively (``'AREA '`` is
    ``area``, ``'DATE OCC'`` is ``date_occ``).  With ``with_source`` the
    table name is prepended as a ``source`` column.
    """
    df = conform(read_table(spark, tables_dir, name)).select(*EXPORT_NAMES)
    if with_source:
        df = df.select(F.lit(name).alias("source"), *EXPORT_NAMES)
    return df


def with_equal_types(frames: Iterable[DataFrame]) -> list[DataFrame]:
    """The tables with every column that they type differently turned to text, matched by position."""
    frames = list(frames)
    differ = {i for df in frames for i, f in enumerate(df.schema) if f.dataType != frames[0].schema[i].dataType}
    return [df.select(*[F.col(f"`{c}`").cast("string").alias(c) if i in differ else F.col(f"`{c}`") for i, c in enumerate(df.columns)]) for df in frames]


def union_all(frames: Iterable[DataFrame], by_name: bool = False) -> DataFrame:
    """Append tables, keeping duplicates.

    By default rows are appended by column position, with the names of the
    first table, as ``UNION ALL`` does; ``by_name`` aligns columns by name.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("union_all needs at least one table")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df) if by_name else out.union(df)
    return out


def incidents(spark: SparkSession, tables_dir: str, with_source: bool = False) -> DataFrame:
    """Both period exports as one table, every row kept (repeats included)."""
    return union_all(read_export(spark, tables_dir, name, with_source) for name in EXPORTS)


def older_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2010-2019 export alone."""
    return read_export(spark, tables_dir, OLDER_EXPORT)


def newer_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2020-onward export alone (it also holds late rows of earlier years)."""
    return read_export(spark, tables_dir, NEWER_EXPORT)


def geocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geocodes").select("lat", "lon", "zip_code")


def incomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incomes").select("zip_code", "community", "estimated_median_income")


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations").select("x", "y", "fid", "division", "location", "prec")
