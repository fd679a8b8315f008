"""Derived columns that several jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import division_number, parse_export_date


def with_occurrence(df: DataFrame, date_col: str = "date_occ") -> DataFrame:
    """Add ``occurred_on`` (the parsed occurrence date), ``year`` and ``month``.

    An ``occurred_on`` that is stored already is taken as it is.
    """
    if "occurred_on" not in df.columns:
        df = df.withColumn("occurred_on", parse_export_date(date_col))
    return df.withColumns({"year": F.year("occurred_on"), "month": F.month("occurred_on")})


def with_area_id(df: DataFrame, area_col: str = "area") -> DataFrame:
    """Add ``area_id``, the division number read from the ``area`` text."""
    return df.withColumn("area_id", division_number(area_col))
