"""Parts of the day from an ``HHMM`` clock time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Half-open HHMM ranges and their labels; every other value (negative, 2100
# to 459, 2400 and above) is night.  Minutes are not validated.
DAY_PARTS: tuple[tuple[int, int, str], ...] = (
    (500, 1200, "Morning (05:00 - 11:59)"),
    (1200, 1700, "Afternoon (12:00 - 16:59)"),
    (1700, 2100, "Evening (17:00 - 20:59)"),
)
NIGHT = "Night (21:00 - 04:59)"


def bucketize(c: Column, ranges: Sequence[tuple[float, float, str]], default: str) -> Column:
    """Label a number by the first half-open range ``[lo, hi)`` that holds it.

    NULL stays NULL; any other value outside every range gets ``default``.
    """
    expr = None
    for lo, hi, label in ranges:
        cond = (c >= lo) & (c < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.when(c.isNotNull(), F.lit(default))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(default))


def day_part(hhmm: Column | str) -> Column:
    """Morning, afternoon, evening or night for an ``HHMM`` integer."""
    c = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return bucketize(c, DAY_PARTS, NIGHT)


def is_clock_time(hhmm: Column | str) -> Column:
    """True when ``HHMM`` is a real clock time: 0..2359 with minutes below 60."""
    c = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return c.isNotNull() & (c >= 0) & (c < 2400) & (F.pmod(c, F.lit(100)) < 60)
