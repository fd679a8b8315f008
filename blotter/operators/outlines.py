"""Which outlines (closed lines of straight sides) contain a point.

A point lies inside an outline if a line from it towards larger longitudes
crosses an odd number of sides.  Outlines are indexed by cells: within a cell most
sides are crossed by every such line or by none, so the index keeps for each cell and
outline whether the number of the former is odd, and lists only the sides that must
be looked at.  The index is small and copied to every task, so points never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import sized_broadcast

#: Rows and columns of cells over the area of all outlines.
CELLS = 128


def _sides(outlines: DataFrame, name: str, outline: str) -> DataFrame:
    """One row per side: (shape: a number for the outline, name, x1, y1, x2, y2); points with a NULL coordinate are skipped."""
    known = F.filter(outline, lambda p: p["lon"].isNotNull() & p["lat"].isNotNull())
    shapes = outlines.select(F.monotonically_increasing_id().alias("shape"), F.col(name).alias("name"), known.alias("p")).where(F.size("p") > 0)
    after = F.concat(F.slice("p", 2, F.size("p")), F.slice("p", 1, 1))
    sides = shapes.select("shape", "name", F.explode(F.arrays_zip(F.col("p").alias("a"), after.alias("b"))).alias("s"))
    return sides.select("shape", "name", F.col("s.a.lon").alias("x1"), F.col("s.a.lat").alias("y1"), F.col("s.b.lon").alias("x2"), F.col("s.b.lat").alias("y2"))


def outline_index(sides: DataFrame, west: float, south: float, width: float, height: float, cells: int = CELLS) -> DataFrame:
    """One row per cell that an outline may reach: (_cx, _cy, shapes: (name, odd, sides to look at))."""
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    span = sides.groupBy("shape").agg(
        F.floor((F.min(F.least("x1", "x2")) - west) / width).alias("from"), F.floor((F.max(F.greatest("x1", "x2")) - west) / width).alias("to")
    )
    # A place on the edge of a cell may be counted to either side of it, so cells reach a little further.
    slack = 1e-6
    rows = sides.withColumn("_cy", F.explode(F.sequence(F.floor((low - south) / height - slack), F.floor((high - south) / height + slack))))
    placed = rows.join(F.broadcast(span), "shape").withColumn("_cx", F.explode(F.sequence(F.col("from") - 1, F.col("to") + 1)))
    left, right = west + (F.col("_cx") - slack) * width, west + (F.col("_cx") + 1 + slack) * width
    bottom, top = south + (F.col("_cy") - slack) * height, south + (F.col("_cy") + 1 + slack) * height
    always = (low <= bottom) & (high > top) & (F.least("x1", "x2") > right)
    never = (high <= bottom) | (low > top) | (F.greatest("x1", "x2") <= left)
    side = F.struct("x1", "y1", "x2", "y2")
    per_shape = placed.groupBy("_cx", "_cy", "shape", "name").agg(
        (F.count(F.when(always, 1)) % 2).alias("odd"), F.collect_list(F.when(~always & ~never, side)).alias("sides")
    )
    useful = per_shape.where((F.col("odd") == 1) | (F.size("sides") > 0))
    return useful.groupBy("_cx", "_cy").agg(F.collect_list(F.struct("name", "odd", "sides")).alias("shapes"))


def _contains(shape: Column, x: Column, y: Column) -> Column:
    def crossed(s: Column) -> Column:
        return ((s["y1"] > y) != (s["y2"] > y)) & (x < s["x1"] + (y - s["y1"]) * (s["x2"] - s["x1"]) / (s["y2"] - s["y1"]))

    return (shape["odd"] + F.size(F.filter(shape["sides"], crossed))) % 2 == 1


def with_outlines(points: DataFrame, outlines: DataFrame, name: str, outline: str = "outline", into: str = "inside") -> DataFrame:
    """Add the array ``into``: the ``name`` of every outline that contains a row's ``lat`` and ``lon``.

    ``outlines`` have the column ``outline``, a list of points with ``lon`` and ``lat``; the
    last one joins the first.  Outlines of the same name are looked at one by one.  A
    row in no outline, or without coordinates, gets an empty array.
    """
    sides = _sides(outlines, name, outline)
    kind = outlines.schema[name].dataType.simpleString()
    west, east, south, north = sides.agg(F.min("x1"), F.max("x1"), F.min("y1"), F.max("y1")).first()
    none = F.array().cast(f"array<{kind}>")
    if west is None:
        return points.withColumn(into, none)
    width, height = max(east - west, 1e-6) / CELLS, max(north - south, 1e-6) / CELLS
    index = sized_broadcast(outline_index(sides, west, south, width, height))
    cell = {"_cx": F.floor((F.col("lon") - west) / width), "_cy": F.floor((F.col("lat") - south) / height)}
    found = points.withColumns(cell).join(index, ["_cx", "_cy"], "left")
    holding = F.transform(F.filter("shapes", lambda s: _contains(s, F.col("lon"), F.col("lat"))), lambda s: s["name"])
    return found.select(*points.columns, F.coalesce(holding, none).alias(into))
