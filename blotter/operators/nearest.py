"""Exact nearest neighbour on the sphere with a multi-level grid.

For every query point the candidate with the smallest great-circle distance
is found without comparing every query with every candidate:

1. Level ``k`` cuts the globe into square cells of ``360 / 2**(22 - k)``
   degrees (from about 10 m at level 0 to half the globe at the top).
   Each query is copied into the 3 x 3 block of cells around its own cell
   and equi-joined with the candidates of those cells, so only nearby
   pairs are ever formed; the best candidate per query is kept with a
   ``min`` over a (distance, tie-breakers, payload) struct.
2. Any candidate outside the block is at least
   ``min(R * g, 2 R asin(sqrt(cos phi * cos(|phi| + g)) * sin(g / 2)))``
   away (``g`` the cell size in radians, ``phi`` the query latitude).  A
   query whose best distance is below that bound is final.
3. The other queries go on to the next level, whose cells are twice as
   large.  At the top level the block covers the whole globe, so every query
   ends with its exact answer; longitudes wrap around, so the antimeridian
   needs no special case.

The first level is the caller's cell size, or else a cell about twice the
average spacing of the candidates, read from one aggregate over them.
Dense candidates thus start in small cells and sparse ones in large cells;
the answer is exact either way, only the cost differs.

Candidates are reduced to one row per point (the one that wins the
tie-break), so a point shared by many candidate rows costs one row.  They
are checkpointed once and each level's queries after it, to the session's
shared folder: no level re-derives its inputs, and the lineage is cut
between levels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_KM, haversine_km
from blotter.session import shared_dir

TOP_LEVEL = 21
_FINEST_DIVISIONS = 2 ** (TOP_LEVEL + 1)
# Without a given cell size, the search starts at cells this many average candidate spacings wide.
START_SPACINGS = 2.0


def cell_degrees(level: int) -> float:
    return 360.0 / (_FINEST_DIVISIONS >> level)


def start_level(min_cell_deg: float) -> int:
    """The finest level whose cells are at least ``min_cell_deg`` wide."""
    for level in range(TOP_LEVEL + 1):
        if cell_degrees(level) >= min_cell_deg:
            return level
    return TOP_LEVEL


def dense_start_level(candidates: DataFrame, lat: str, lon: str, spacings: float = START_SPACINGS) -> int:
    """The level whose cells span about ``spacings`` average candidate spacings.

    The spacing is the square root of the area of the candidates' central
    extent (5th to 95th percentile of latitude and of longitude, so stray
    points do not widen it) per candidate.  One aggregate returns the count
    and the four percentiles; only that row reaches the driver.
    """
    n, lats, lons = candidates.agg(
        F.count(F.lit(1)),
        F.percentile_approx(F.col(lat), [0.05, 0.95]),
        F.percentile_approx(F.col(lon), [0.05, 0.95]),
    ).first()
    height, width = (lats[1] - lats[0], lons[1] - lons[0]) if n else (0.0, 0.0)
    spacing = math.sqrt(height * width / n) if height > 0 and width > 0 else max(height, width) / max(n, 1)
    if spacing <= 0:
        # No spread: no candidates, or so few distinct points that one block of the top level
        # compares every query with all of them at once.
        return TOP_LEVEL
    return start_level(spacings * spacing)


def _lower_bound_km(lat_deg, g_deg: float, radius: float):
    """Smallest distance from the query to any point outside its cell block."""
    g = math.radians(g_deg)
    phi = F.radians(lat_deg)
    far_lat = F.least(F.abs(phi) + F.lit(g), F.lit(math.pi / 2))
    lon_bound = F.lit(2 * radius) * F.asin(
        F.least(F.lit(1.0), F.sqrt(F.greatest(F.lit(0.0), F.cos(phi) * F.cos(far_lat))) * F.lit(math.sin(g / 2)))
    )
    return F.least(F.lit(radius * g), lon_bound)


def nearest_neighbour(
    queries: DataFrame,
    candidates: DataFrame,
    query_coords: tuple[str, str] = ("lat", "lon"),
    candidate_coords: tuple[str, str] = ("lat", "lon"),
    tie_break: Sequence[str] = (),
    payload: Sequence[str] = (),
    min_cell_deg: float | None = None,
    radius: float = EARTH_RADIUS_KM,
    distance_name: str = "distance_km",
) -> DataFrame:
    """For each distinct query point, its nearest candidate.

    ``queries`` are reduced to distinct ``query_coords``; the result has
    one row per distinct query point with the query coordinates, the
    distance (``distance_name``) and the nearest candidate's ``tie_break``
    and ``payload`` columns (NULL when there are no candidates at all).
    Equal distances are resolved by ``tie_break`` ascending.  Candidate
    coordinate columns are returned under their own names when listed in
    ``tie_break`` or ``payload``.  ``min_cell_deg`` sets the first cell
    size; without it the size follows the candidates' density.
    """
    qlat, qlon = query_coords
    clat, clon = candidate_coords
    carried = list(dict.fromkeys([*tie_break, *payload]))
    shared_dir(queries.sparkSession)

    cand = candidates.where(F.col(clat).isNotNull() & F.col(clon).isNotNull()).select(
        F.col(clat).alias("_clat"), F.col(clon).alias("_clon"), *[F.col(c).alias(f"_c_{c}") for c in carried]
    )
    if carried:
        # Candidates at one point are equally far from every query, so only the one that wins the
        # tie-break can ever be picked: keep one row per point, however many rows share it.
        kept = [f"_c_{c}" for c in tie_break] + [f"_c_{c}" for c in carried if c not in tie_break]
        cand = cand.groupBy("_clat", "_clon").agg(F.min(F.struct(*kept)).alias("_k")).select(
            "_clat", "_clon", *[F.col(f"_k.{f}").alias(f) for f in kept]
        )
    else:
        cand = cand.distinct()
    cand = cand.checkpoint()
    remaining = (
        queries.where(F.col(qlat).isNotNull() & F.col(qlon).isNotNull())
        .select(F.col(qlat).alias("_qlat"), F.col(qlon).alias("_qlon"))
        .distinct()
        .checkpoint()
    )
    best_fields = ["_d", *[f"_c_{c}" for c in tie_break], *[f"_c_{c}" for c in carried if c not in tie_break]]
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    finished: list[DataFrame] = []
    if min_cell_deg is None:
        level = dense_start_level(cand, "_clat", "_clon")
    else:
        level = start_level(min_cell_deg)
    while True:
        g = cell_degrees(level)
        ncols = _FINEST_DIVISIONS >> level
        cells = cand.select(
            "*",
            F.floor(F.col("_clat") / g).alias("_ci"),
            F.pmod(F.floor(F.col("_clon") / g), F.lit(ncols)).alias("_cj"),
        )
        probes = (
            remaining.select(
                "_qlat",
                "_qlon",
                F.floor(F.col("_qlat") / g).alias("_qi"),
                F.floor(F.col("_qlon") / g).alias("_qj"),
            )
            .select("_qlat", "_qlon", "_qi", "_qj", F.explode(offsets).alias("_di"))
            .select("_qlat", "_qlon", "_qi", "_qj", "_di", F.explode(offsets).alias("_dj"))
            .select(
                "_qlat",
                "_qlon",
                (F.col("_qi") + F.col("_di")).alias("_ci"),
                F.pmod(F.col("_qj") + F.col("_dj"), F.lit(ncols)).alias("_cj"),
            )
        )
        pairs = probes.join(cells, ["_ci", "_cj"], "inner").withColumn(
            "_d", haversine_km("_qlat", "_qlon", "_clat", "_clon", radius)
        )
        best = pairs.groupBy("_qlat", "_qlon").agg(
            F.min(F.struct(*[F.col(f) for f in best_fields])).alias("_best")
        )
        scored = remaining.join(best, ["_qlat", "_qlon"], "left")
        if level >= TOP_LEVEL:
            scored = scored.withColumn("_final", F.lit(True))
        else:
            scored = scored.withColumn(
                "_final", F.coalesce(F.col("_best._d") < _lower_bound_km(F.col("_qlat"), g, radius), F.lit(False))
            )
        scored = scored.checkpoint()
        finished.append(scored.where("_final"))
        remaining = scored.where(~F.col("_final")).select("_qlat", "_qlon")
        if level >= TOP_LEVEL or remaining.isEmpty():
            break
        level += 1

    out = finished[0]
    for df in finished[1:]:
        out = out.unionByName(df)
    cols = [F.col("_qlat").alias(qlat), F.col("_qlon").alias(qlon), F.col("_best._d").alias(distance_name)]
    cols += [F.col(f"_best._c_{c}").alias(c) for c in carried]
    return out.select(*cols)
