"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents are cut into blocks.  Block k of a source with weight
w may be placed from slot floor(k / w) on and must be placed before slot
ceil((k + 1) / w); the earliest deadline goes first.  The amount placed of a
source then never differs from its target by a whole block.

The windows come from the exact weights over the whole sequence, so nothing
adds up however long it is.  Only blocks are put in order one after the other,
a few microseconds each; their documents stay in Spark.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from fractions import Fraction
from heapq import heappop, heappush
from itertools import islice
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import fresh_path

#: Documents of a source that are put in order together.
PART = 4096
#: Blocks whose places are held in memory together.
PIECE = 1_000_000
MOST_SOURCES = 1000
#: The share of a source without a weight, of all given weights.
LEAST_SHARE = Fraction(1, 1000)


def block_slots(weights: Mapping[str | None, float], blocks: Mapping[str | None, int]) -> Iterator[tuple[str | None, int, int]]:
    """Every source's blocks as (source, block, slot) by slot: earliest deadline first among the released blocks.

    Weights are above 0 and count exactly.  The slots of a source that has run out are left empty if no other block may take them.
    """
    names = sorted(weights, key=str)
    exact = [Fraction(weights[s]) for s in names]
    unit = lcm(*(w.denominator for w in exact))
    shares = [int(w * unit) for w in exact]
    total = sum(shares)
    # One entry a source, as its next block never has to be placed before the one at hand.
    waiting = [(0, i, 0) for i, s in enumerate(names) if blocks[s]]
    ready: list[tuple[int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, i, k = heappop(waiting)
            heappush(ready, (-(-(k + 1) * total // shares[i]), i, k))
        _, i, k = heappop(ready)
        yield names[i], k, slot
        slot += 1
        if k + 1 < blocks[names[i]]:
            heappush(waiting, ((k + 1) * total // shares[i], i, k + 1))


def _stored_slots(spark: SparkSession, weights: Mapping[str | None, float], blocks: Mapping[str | None, int], numbers: Mapping[str | None, int]) -> DataFrame:
    """``block_slots`` as a table (mix_source, mix_block, mix_slot), written piece by piece."""
    path = fresh_path(spark, "mix-slots")
    order = ((numbers[s], k, slot) for s, k, slot in block_slots(weights, blocks))
    schema = pa.schema([("mix_source", pa.int32()), ("mix_block", pa.int64()), ("mix_slot", pa.int64())])
    piece = list(islice(order, PIECE))
    while True:
        columns = zip(*piece, strict=True) if piece else [[], [], []]
        table = pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        stored = spark.createDataFrame(table)
        stored.write.mode("append").parquet(path)
        if not (piece := list(islice(order, PIECE))):
            return spark.read.schema(stored.schema).parquet(path)


def mixed(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
    block: int = 32,
    smoothing: float = 0.7,
) -> DataFrame:
    """``docs`` with the place of every document in the mix: mix_slot, then mix_rank within the slot.

    Every row is placed exactly once.  ``weights`` names each source's target
    share; sources that it leaves out get a thousandth of all weights each.
    Without ``weights`` the shares are the sources' row counts to the power
    ``smoothing``, which lifts small sources.  While all sources last, each
    one's share of any beginning of the mix is on target within a block; the
    slots of a source that has run out stay empty, and the others keep their
    proportions.

    A NULL source is a source of its own; rows with equal or NULL ids are
    ordered among themselves arbitrarily.  An empty table stays empty.
    There may be at most 1,000 sources.
    """
    sizes = docs.groupBy(F.col(source).alias("s")).count().limit(MOST_SOURCES + 1).collect()
    if len(sizes) > MOST_SOURCES:
        raise ValueError(f"there are more than {MOST_SOURCES} sources")
    counts = {r["s"]: r["count"] for r in sizes}
    if weights is None:
        weights = {s: n**smoothing for s, n in counts.items()}
    given = {s: Fraction(weights.get(s) or 0) for s in counts}
    least = sum(given.values()) * LEAST_SHARE or 1
    numbers = {s: i for i, s in enumerate(counts)}
    slots = _stored_slots(docs.sparkSession, {s: w or least for s, w in given.items()}, {s: -(-n // block) for s, n in counts.items()}, numbers)
    plan = [{"mix_s": s, "mix_source": i, "mix_parts": -(-counts[s] // PART)} for s, i in numbers.items()]
    rows = F.from_json(F.lit(json.dumps(plan)), "array<struct<mix_s: string, mix_source: int, mix_parts: bigint>>")
    # At most MOST_SOURCES rows.
    sources = F.broadcast(docs.sparkSession.range(1).select(F.inline(rows)))

    dice = F.xxhash64(F.col(doc_id))
    parts = docs.join(sources, F.col(source).cast("string").eqNullSafe(F.col("mix_s"))).withColumn("mix_part", F.pmod(dice, "mix_parts"))
    # Counted, ranked and joined by the same never-NULL keys, whole rows are shuffled once.
    before = Window.partitionBy("mix_source").orderBy("mix_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parts.groupBy("mix_source", "mix_part")
        .count()
        .select("mix_source", "mix_part", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("mix_start"))
    )
    # The slots of all blocks that a part has documents of, in order.
    touched = F.sequence(F.floor(F.col("mix_start") / block), F.floor((F.col("mix_start") + F.col("count") - 1) / block))
    placed = (
        starts.select("mix_source", "mix_part", "mix_start", F.explode(touched).alias("mix_block"))
        .join(slots, ["mix_source", "mix_block"])
        .groupBy("mix_source", "mix_part")
        .agg(F.min("mix_start").alias("mix_start"), F.array_sort(F.collect_list("mix_slot")).alias("mix_slots"))
    )
    inside = Window.partitionBy("mix_source", "mix_part").orderBy(dice, doc_id)
    ranked = parts.withColumn("mix_row", F.row_number().over(inside) - 1).join(placed, ["mix_source", "mix_part"])
    rank = F.col("mix_start") + F.col("mix_row")
    slot = F.get("mix_slots", (F.floor(rank / block) - F.floor(F.col("mix_start") / block)).cast("int"))
    return ranked.select(*[docs[c] for c in docs.columns], slot.alias("mix_slot"), (rank % block).alias("mix_rank"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every one of ``documents`` in a mix whose shares grow less than the sources' sizes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source")
    return mixed(docs)
