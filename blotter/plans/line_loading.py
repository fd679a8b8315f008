"""Loading the period exports from raw text lines, with malformed lines set aside.

A CSV reader pads short lines with NULL and drops surplus fields without a
word.  This job counts the fields of every line first: lines with exactly the
expected number are loaded as typed rows, and all others are kept as they are
in a quarantine table, so that both together make up every data line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schemas import EXPORT_COLUMNS, EXPORT_NAMES
from blotter.sources import drop_header_rows, parse_delimited, read_lines, read_parquet, union_all, write_parquet


def field_count(line: Column) -> Column:
    """Fields in a CSV line: commas between quotes don't count, and an unclosed quote runs to the line's end."""
    unquoted = F.regexp_replace(line, r'"[^"]*(?:"|$)', "")
    return F.regexp_count(unquoted, F.lit(",")) + 1


def load_export_lines(spark: SparkSession, text_paths: Mapping[str, str], loaded_path: str, malformed_path: str) -> DataFrame:
    """Write the well-formed lines as typed rows and the malformed ones with their text; return the latter.

    ``text_paths`` maps each export's name, the ``source`` of its rows, to its
    text files.  Header lines belong to neither table.  In a loaded row, a
    value that can't be read as its column's type is NULL.  A malformed line's
    ``dr_no`` is its first field, or NULL if that is no whole number.
    """
    lines = union_all(
        read_lines(spark, path).select(F.lit(name).alias("source"), F.col("value").alias("line_text"))
        for name, path in text_paths.items()
    )
    counted = lines.withColumn("field_count", field_count(F.col("line_text")))
    complete = F.col("field_count") == len(EXPORT_NAMES)

    def parsed(some: DataFrame) -> DataFrame:
        """Only the lines that a table keeps are split into fields."""
        return drop_header_rows(some.withColumn("r", parse_delimited("line_text", len(EXPORT_NAMES))), F.col("r.f0"), EXPORT_NAMES[0])

    typed = [F.col(f"r.f{i}").try_cast(kind).alias(name) for i, (name, kind) in enumerate(EXPORT_COLUMNS)]
    write_parquet(parsed(counted.where(complete)).select("source", *typed), loaded_path)
    malformed = parsed(counted.where(~complete)).select(
        "source", F.trim("r.f0").try_cast("bigint").alias("dr_no"), "field_count", "line_text"
    )
    write_parquet(malformed, malformed_path)
    return read_parquet(spark, malformed_path)
