"""Sets of items that often occur together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import sized_broadcast
from blotter.session import written


def frequent_sets(rows: DataFrame, items: str, one_in: int) -> DataFrame:
    """Every set of items that at least one in ``one_in`` rows hold: (items, row_count, lift).

    ``items`` is an array of texts; order and repeats within it don't matter, and rows
    without items don't count.  The lift is the set's share of the rows divided by the
    product of its items' shares.  Sets grow by one item at a time: only frequent sets
    are extended, and only by frequent items that stand after theirs in a row.  Rows
    with the same frequent items are counted together.  Items come in text order.
    """
    whole = rows.select(F.array_sort(F.array_distinct(F.array_compact(items))).alias("items")).where(F.size("items") > 0)
    sets = written(whole.groupBy("items").agg(F.count(F.lit(1)).alias("n")), "item-sets")
    total = sets.agg(F.sum("n")).first()[0] or 0
    often = F.col("row_count") * one_in >= total
    # At most one_in items for each item that a row has on average.
    singles = {r["item"]: r["row_count"] for r in sets.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("row_count")).where(often).collect()}

    known = F.array(*[F.lit(i) for i in singles]).cast("array<string>")
    state = sets.groupBy(F.array_intersect("items", known).alias("rest")).agg(F.sum("n").alias("n")).withColumn("items", F.array().cast("array<string>"))
    levels = []
    while True:
        longer = state.select("n", "items", "rest", F.posexplode("rest").alias("at", "item"))
        longer = longer.select("n", F.concat("items", F.array("item")).alias("items"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"))
        longer = written(longer, "longer-sets")
        levels.append(written(longer.groupBy("items").agg(F.sum("n").alias("row_count")).where(often), "frequent-sets"))
        if levels[-1].isEmpty():
            break
        state = longer.where(F.size("rest") > 0).join(sized_broadcast(levels[-1].select("items")), "items", "left_semi")

    if not singles:
        return levels[0].withColumn("lift", F.lit(None).cast("double"))
    share = F.create_map(*[F.lit(x) for i, n in singles.items() for x in (i, n / total)])
    chance = F.aggregate("items", F.lit(1.0), lambda product, i: product * share[i])
    return reduce(DataFrame.union, levels).withColumn("lift", F.col("row_count") / total / chance)
