"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import written


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    Returns one row (node, component) per node.  Each pass first hangs a
    node's larger neighbours on its smallest one and then does the same for
    its smaller neighbours, which shortens a chain of n links to a star in
    about log n passes; links stay distributed and each pass is written out.
    Links with a NULL end and links of a node to itself are ignored.
    """
    big, small = F.greatest(a, b), F.least(a, b)
    edges = links.select(big.alias("u"), small.alias("v")).where("u != v").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        star = large.join(low, "u")
        edges = written(
            star.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
            .where("u != v")
            .distinct(),
            "links",
        )
        # Two passes that leave the same links have reached the stars.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
