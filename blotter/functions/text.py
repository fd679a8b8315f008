"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str) -> Column:
    """The digits of a currency text read as a whole number.

    ``$55,362`` gives 55362.  Every non-digit is removed, so signs and decimal
    points go too (``$48,112.50`` gives 4811250); text with no digit is NULL.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def squeeze_spaces(c: Column | str) -> Column:
    """Trim leading and trailing spaces and collapse inner runs to one space."""
    return F.regexp_replace(F.trim(_col(c)), " {2,}", " ")


def split_codes(c: Column | str) -> Column:
    """Space-separated codes as an array; NULL or blank text gives an empty array."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.isNull() | (trimmed == ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " +")
    )
