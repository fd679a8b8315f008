"""Code tables and row predicates shared by the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Victim descent codes and their readable names, as the incident exports use them.
DESCENT_NAMES: dict[str, str] = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}
UNLISTED_NAME = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Look a code up in a literal map; unlisted codes get ``default``.

    The map is a literal, so Catalyst folds it to a constant and the lookup
    stays a native expression.
    """
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c)), F.lit(default))


def code_label(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """``'<name> (<code>)'``, e.g. ``White (W)``; NULL codes give NULL."""
    code = _col(c)
    return F.when(code.isNotNull(), F.format_string("%s (%s)", decode(code, mapping, default), code))


def descent_label(c: Column | str) -> Column:
    """Readable label of a victim descent code, e.g. ``Unknown (-)``."""
    return code_label(c, DESCENT_NAMES, UNLISTED_NAME)


def is_known(c: Column | str, sentinels: Sequence[str] = (), reject_blank: bool = False) -> Column:
    """Neither NULL nor one of the codes that mean "unknown".

    With ``reject_blank`` a value that is empty after trimming spaces is
    unknown too.
    """
    code = _col(c)
    cond = code.isNotNull()
    if reject_blank:
        cond = cond & (F.trim(code.cast("string")) != "")
    if sentinels:
        cond = cond & ~code.isin(*sentinels)
    return cond


def has_code_prefix(c: Column | str, prefix: str = "1") -> Column:
    """The code, read as text, starts with ``prefix`` (NULL is false).

    Weapon codes are matched this way, so ``1``, ``102`` and ``1000`` are all
    firearm codes.  Written as ``IS NOT NULL AND starts with`` (never NULL,
    since false AND NULL is false) so that both parts reach a Parquet scan
    as pushed filters.
    """
    text = _col(c).cast("string")
    return text.isNotNull() & text.startswith(prefix)


def is_firearm(weapon_code: Column | str = "weapon_used_cd") -> Column:
    """A weapon code of the firearm family (text starting with ``1``)."""
    return has_code_prefix(weapon_code, "1")


def has_location(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """Both coordinates are present and neither is 0 (0 means "no location").

    A plain conjunction: it is never NULL (false AND NULL is false) and each
    part reaches a Parquet scan as a pushed filter.
    """
    la, lo = _col(lat), _col(lon)
    return la.isNotNull() & lo.isNotNull() & (la != 0) & (lo != 0)


def division_number(area: Column | str = "area") -> Column:
    """The division number of ``area`` text, so ``07`` and ``7`` are both 7."""
    return _col(area).try_cast("int")
