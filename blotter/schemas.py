"""Column layouts of the raw exports and of the conformed incident table."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The 28 columns of both period exports, in export order (positions 0..27).
EXPORT_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("dr_no", T.LongType()),
    ("date_rptd", T.StringType()),
    ("date_occ", T.StringType()),
    ("time_occ", T.IntegerType()),
    ("area", T.StringType()),
    ("area_name", T.StringType()),
    ("rpt_dist_no", T.IntegerType()),
    ("part_1_2", T.IntegerType()),
    ("crm_cd", T.IntegerType()),
    ("crm_cd_desc", T.StringType()),
    ("mocodes", T.StringType()),
    ("vict_age", T.IntegerType()),
    ("vict_sex", T.StringType()),
    ("vict_descent", T.StringType()),
    ("premis_cd", T.IntegerType()),
    ("premis_desc", T.StringType()),
    ("weapon_used_cd", T.StringType()),
    ("weapon_desc", T.StringType()),
    ("status", T.StringType()),
    ("status_desc", T.StringType()),
    ("crm_cd_1", T.IntegerType()),
    ("crm_cd_2", T.IntegerType()),
    ("crm_cd_3", T.IntegerType()),
    ("crm_cd_4", T.IntegerType()),
    ("location", T.StringType()),
    ("cross_street", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
)
EXPORT_NAMES: tuple[str, ...] = tuple(name for name, _ in EXPORT_COLUMNS)
EXPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXPORT_COLUMNS])

# Export tables and the stored table names used as the ``source`` of a row.
OLDER_EXPORT = "incidents_2010_2019"
NEWER_EXPORT = "incidents_2020_on"
EXPORTS: tuple[str, ...] = (OLDER_EXPORT, NEWER_EXPORT)

GEOCODES_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("zip_code", T.StringType(), True),
    ]
)
INCOMES_SCHEMA = T.StructType(
    [
        T.StructField("zip_code", T.StringType(), True),
        T.StructField("community", T.StringType(), True),
        T.StructField("estimated_median_income", T.StringType(), True),
    ]
)
STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("x", T.DoubleType(), True),
        T.StructField("y", T.DoubleType(), True),
        T.StructField("fid", T.IntegerType(), True),
        T.StructField("division", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("prec", T.IntegerType(), True),
    ]
)

# The typed incident schema produced by ``conform_incidents``.
CONFORMED_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("occurred_on", T.DateType(), True),
        T.StructField("reported_on", T.DateType(), True),
        T.StructField("time_hhmm", T.IntegerType(), True),
        T.StructField("area_id", T.IntegerType(), True),
        T.StructField("area_name", T.StringType(), True),
        T.StructField("descent_code", T.StringType(), True),
        T.StructField("premise", T.StringType(), True),
        T.StructField("weapon_code", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
    ]
)


def normalise_name(name: str) -> str:
    """Header text compared trimmed and case-insensitively.

    ``'AREA '`` becomes ``area``, ``'Part 1-2'`` becomes ``part_1_2``: runs of
    anything but letters and digits turn into one underscore.
    """
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")
