"""Scans and sinks: stored tables, CSV, raw text and Parquet."""

from blotter.sources.files import (
    CSV_OPTIONS,
    conform,
    convert_to_parquet,
    drop_header_rows,
    parse_delimited,
    read_csv,
    read_lines,
    read_parquet,
    register_conformed_views,
    register_file_view,
    register_views,
    write_parquet,
)
from blotter.sources.tables import (
    geocodes,
    incidents,
    incomes,
    newer_incidents,
    older_incidents,
    read_export,
    read_table,
    stations,
    table_path,
    union_all,
    with_equal_types,
)

__all__ = [
    "CSV_OPTIONS",
    "conform",
    "convert_to_parquet",
    "drop_header_rows",
    "geocodes",
    "incidents",
    "incomes",
    "newer_incidents",
    "older_incidents",
    "parse_delimited",
    "read_csv",
    "read_export",
    "read_lines",
    "read_parquet",
    "read_table",
    "register_conformed_views",
    "register_file_view",
    "register_views",
    "stations",
    "table_path",
    "union_all",
    "with_equal_types",
    "write_parquet",
]
