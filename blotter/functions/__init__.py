"""Column expressions used by every job; all are built-in Spark functions."""

from blotter.functions.codes import (
    DESCENT_NAMES,
    code_label,
    decode,
    descent_label,
    division_number,
    has_code_prefix,
    has_location,
    is_firearm,
    is_known,
)
from blotter.functions.dates import EXPORT_TIMESTAMP_PATTERN, parse_date, parse_export_date, year_range
from blotter.functions.text import parse_amount, split_codes, squeeze_spaces
from blotter.functions.timeofday import DAY_PARTS, NIGHT, bucketize, day_part, is_clock_time

__all__ = [
    "DAY_PARTS",
    "DESCENT_NAMES",
    "EXPORT_TIMESTAMP_PATTERN",
    "NIGHT",
    "bucketize",
    "code_label",
    "day_part",
    "decode",
    "descent_label",
    "division_number",
    "has_code_prefix",
    "has_location",
    "is_clock_time",
    "is_firearm",
    "is_known",
    "parse_amount",
    "parse_date",
    "parse_export_date",
    "split_codes",
    "squeeze_spaces",
    "year_range",
]
