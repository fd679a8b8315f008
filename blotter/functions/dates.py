"""Dates as the exports write them.

Both exports store dates as text such as ``07/04/2015 12:00:00 AM``.  A value
is read only when it has exactly that shape (two-digit month and day,
four-digit year, a 12-hour clock time and AM or PM) and names a real calendar
day; anything else (``junk``, ISO dates, ``1/5/2015 ...``, ``02/30/2016 ...``)
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The full shape of an export timestamp: MM/dd/yyyy hh:mm:ss AM|PM.
EXPORT_TIMESTAMP_PATTERN = r"^\d{2}/\d{2}/(?!0000)\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, pattern: str = "MM/dd/yyyy hh:mm:ss a") -> Column:
    """The date of a timestamp text in ``pattern``, NULL when it does not parse."""
    return F.try_to_date(_col(c), pattern)


def parse_export_date(c: Column | str) -> Column:
    """The calendar day of an export timestamp, or NULL when it is unreadable.

    The shape is checked with a regular expression and the day part parsed
    with ``try_to_date``, which rejects impossible days; both run as native
    expressions inside whole-stage code generation.
    """
    text = _col(c)
    return F.when(
        text.rlike(EXPORT_TIMESTAMP_PATTERN),
        F.try_to_date(F.substring(text, 1, 10), "MM/dd/yyyy"),
    )


def year_range(c: Column | str, year: int) -> Column:
    """``c`` (a date) lies in one calendar year, written as a range.

    A range on a stored date column reaches a Parquet scan as a pushed
    filter, where ``year(c) == year`` would not.
    """
    d = _col(c)
    return (d >= F.lit(f"{year:04d}-01-01").cast("date")) & (
        d < F.lit(f"{year + 1:04d}-01-01").cast("date")
    )
