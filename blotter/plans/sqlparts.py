"""Shared pieces of the DuckDB reference SQL that the tests run beside each job.

The fragments assume views named after the stored tables
(``incidents_2010_2019``, ``incidents_2020_on``, ``geocodes``, ``incomes``,
``stations``).  They restate each job's rules in a second engine; the jobs
themselves never run them.
"""

from __future__ import annotations

# Both exports as one relation, each row tagged with the table it came from.
ALL_INCIDENTS = (
    "SELECT 'incidents_2010_2019' AS source, * FROM incidents_2010_2019 "
    "UNION ALL SELECT 'incidents_2020_on' AS source, * FROM incidents_2020_on"
)

EXPORT_TIMESTAMP_RE = r"\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)"


def export_date(column: str) -> str:
    """DuckDB text of the export-date rule for ``column``."""
    return (
        f"CASE WHEN regexp_full_match({column}, '{EXPORT_TIMESTAMP_RE}') "
        f"THEN CAST(try_strptime(substr({column}, 1, 10), '%m/%d/%Y') AS DATE) END"
    )


DATE_OCC = export_date("date_occ")
DATE_RPTD = export_date("date_rptd")

DAY_PART = (
    "CASE WHEN time_occ >= 500 AND time_occ < 1200 THEN 'Morning (05:00 - 11:59)' "
    "WHEN time_occ >= 1200 AND time_occ < 1700 THEN 'Afternoon (12:00 - 16:59)' "
    "WHEN time_occ >= 1700 AND time_occ < 2100 THEN 'Evening (17:00 - 20:59)' "
    "ELSE 'Night (21:00 - 04:59)' END"
)

LOCATED = "(lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0)"
FIREARM = "coalesce(starts_with(CAST(weapon_used_cd AS VARCHAR), '1'), false)"
AREA_ID = "TRY_CAST(area AS INTEGER)"

# Descent codes and names, as in ``blotter.functions.codes.DESCENT_NAMES``.
DESCENT_LABEL = (
    "CASE WHEN vict_descent IS NULL THEN NULL ELSE coalesce(map_extract_value(MAP {"
    "'A': 'Other Asian', 'B': 'Black', 'C': 'Chinese', 'D': 'Cambodian', 'F': 'Filipino', "
    "'G': 'Guamanian', 'H': 'Hispanic/Latin/Mexican', 'I': 'American Indian/Alaskan Native', "
    "'J': 'Japanese', 'K': 'Korean', 'L': 'Laotian', 'O': 'Other', 'P': 'Pacific Islander', "
    "'S': 'Samoan', 'U': 'Hawaiian', 'V': 'Vietnamese', 'W': 'White', 'X': 'Unknown', "
    "'Z': 'Asian Indian'}, vict_descent), 'Unknown') || ' (' || vict_descent || ')' END"
)

HAVERSINE = (
    "2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2) "
    "+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
)


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return HAVERSINE.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)


# One ZIP code per geocoded point: the smallest non-NULL one.
ZIP_PER_POINT = "SELECT lat, lon, min(zip_code) AS zip_code FROM geocodes GROUP BY lat, lon"

# One income per ZIP code; identical repeated rows count once.
PARSED_INCOMES = (
    "SELECT zip_code, min(community) AS community, "
    "min(TRY_CAST(nullif(regexp_replace(estimated_median_income, '[^0-9]', '', 'g'), '') AS BIGINT)) "
    "AS median_income FROM incomes GROUP BY zip_code"
)

# Rows of the older export in 2015 with a known victim descent, with ZIP and income.
KEPT_2015 = (
    f"SELECT i.vict_descent, z.zip_code, p.community, p.median_income "
    f"FROM (SELECT *, {DATE_OCC} AS d FROM incidents_2010_2019) i "
    f"JOIN ({ZIP_PER_POINT}) z ON i.lat = z.lat AND i.lon = z.lon "
    f"JOIN ({PARSED_INCOMES}) p ON z.zip_code = p.zip_code "
    f"WHERE i.vict_descent IS NOT NULL AND i.vict_descent <> 'X' AND year(i.d) = 2015 "
    f"AND p.median_income IS NOT NULL"
)
