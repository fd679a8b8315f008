"""Groups of near-duplicate documents by a grouped prefix join.

A document is the set of its distinct word shingles, and two documents link
when the Jaccard similarity of their sets reaches a threshold.  Shingles are
put into one order, rare ones first; two linked sets must then share a shingle
within their first few (the prefix).  Documents with equal sets are collapsed
into one group first, so a thousand copies cost as much as one.

Near copies by the thousand would still meet in every bucket of the join.
Their number of pairs grows with the square of the group, so pairs are not
listed: each bucket first compares its members with one central member only;
what is linked by then needs no further comparison, and only members of
different components meet again.  The components are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import components, without_ids, written
from blotter.llm.filters import filter_bits, has_bit
from blotter.llm.words import Words, chunked, shingles, tidied

#: Shingles are counted in 2**18 counters whatever the size of the corpus.
COUNTER_BITS = 18
#: A set's sketch counts its shingles in this many bins.
BINS = 256
#: Texts that are cut into shingles, or pairs that are compared, at a time.
ROWS = 1000


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, ROWS) for batch in tidied(batches) for i in range(0, len(batch), ROWS))


def _sets(texts: list[str | None], k: int) -> Iterator[np.ndarray]:
    for _, part in chunked(texts):
        for words in Words(part):
            yield np.unique(shingles(words, k))


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    values = np.concatenate([*parts, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def shingle_levels(docs: DataFrame, text: str, k: int) -> np.ndarray:
    """How common the shingles of each counter are over all documents, on a logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in _pieces(batches):
            for s in _sets(batch.column(0).to_pylist(), k):
                np.add.at(total, (s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    rows = docs.select(text).mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTER_BITS)
    counts[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    return np.round(64 * np.log2(counts + 1)).astype(np.uint16)


def _signatures(docs: DataFrame, doc_id: str, text: str, k: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document: set size ``n``, ``set_id`` (equal for equal sets), the text's hash, the set's sketch and its prefix, rarest shingle first."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = shared.value
        for batch in _pieces(batches):
            sizes, ids, sketches, prefixes = [], [], [], []
            for s in _sets(batch.column(1).to_pylist(), k):
                n = len(s)
                order = np.argsort(level[(s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)], kind="stable")
                sizes.append(n)
                ids.append(_set_id(s))
                sketches.append(_sketch(s))
                prefixes.append(s[order[: n + 1 - -(-percent * n // 100)]] if n else s)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(ids, np.uint64).view(np.int64)),
                    batch.column(2),
                    pa.array(sketches, pa.binary()),
                    _lists(prefixes),
                ],
                ["doc_id", "n", "set_id", "text_hash", "sketch", "prefix"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    columns = f"doc_id {kind}, n long, set_id long, text_hash long, sketch binary, prefix array<long>"
    return docs.select(doc_id, text, F.xxhash64(text)).mapInArrow(sign, columns)


def _set_id(s: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(s * np.uint64(0xD6E8FEB86659FD93) ^ (s >> np.uint64(29)))) if len(s) else 0


def _sketch(s: np.ndarray) -> bytes:
    """How many shingles fall into each bin, 255 at most."""
    bins = np.bincount((s % np.uint64(BINS)).astype(np.int64), minlength=BINS)
    return np.minimum(bins, 255).astype(np.uint8).tobytes()


def _near_sketches(signed: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches leave the similarity possible, and the hash of a text of each.

    Sets differ in at least as many shingles as their bins do, so no link is
    lost, and most pairs that only share a passage end here, before any whole
    set is moved.
    """
    sketches = signed.where("n > 0").select("set_id", "n", "text_hash", "sketch").dropDuplicates(["set_id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16) for c in ("x", "y"))
            apart = np.abs(x - y).sum(axis=1, dtype=np.int64)
            sizes = batch.column("na").to_numpy() + batch.column("nb").to_numpy()
            near = pa.array((100 + percent) * apart <= (100 - percent) * sizes)
            yield batch.select(["a", "b", "ta", "tb"]).filter(near)

    both = pairs.join(sketches.toDF("a", "na", "ta", "x"), "a").join(sketches.toDF("b", "nb", "tb", "y"), "b")
    return both.mapInArrow(compare, "a long, b long, ta long, tb long")


def _postings(signed: DataFrame, tokens: DataFrame) -> DataFrame:
    """Rows (token, set_id, n, pos) of the prefix shingles that are in ``tokens``, and each one's pivot."""
    shared = signed.sparkSession.sparkContext.broadcast(filter_bits(tokens, "token"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            lists = batch.column("prefix")
            values = lists.flatten().to_numpy(zero_copy_only=False)
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            row = np.repeat(np.arange(len(lists)), np.diff(ends))
            at = np.flatnonzero(has_bit(shared.value, values))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(values[at]),
                    batch.column("set_id").take(pa.array(row[at])),
                    batch.column("n").take(pa.array(row[at])),
                    pa.array(at - ends[row[at]]),
                ],
                ["token", "set_id", "n", "pos"],
            )

    rows = signed.select("set_id", "n", "prefix").mapInArrow(keep, "token long, set_id long, n long, pos long")
    return rows.distinct().join(tokens, "token")


def _sets_of(docs: DataFrame, text: str, k: int, hashes: DataFrame) -> DataFrame:
    """The whole shingle sets (set_id, items) of the texts with the given hashes, one row for each set."""
    shared = docs.sparkSession.sparkContext.broadcast(filter_bits(hashes, "text_hash"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            # Only these texts are cut into shingles again.
            wanted = pa.array(has_bit(shared.value, batch.column(1).to_numpy()))
            found = {_set_id(s): s for s in _sets(batch.column(0).filter(wanted).to_pylist(), k) if len(s)}
            ids = np.fromiter(found, np.uint64, len(found)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids), _lists(list(found.values()))], ["set_id", "items"])

    return docs.select(text, F.xxhash64(text)).mapInArrow(find, "set_id long, items array<long>").dropDuplicates(["set_id"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity."""
    left = sets.select(F.col("set_id").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("items").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a").join(right, "b").where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")
    )


def _may_link(percent: int) -> str:
    """SQL: sets of sizes na, nb that meet in a shingle at places pa, pb of their orders can reach the similarity."""
    return (
        f"100 * least(na, nb) >= {percent} * greatest(na, nb) "
        f"AND {100 + percent} * least(na - pa, nb - pb) >= {percent} * (na + nb)"
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", k: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that near copies connect.

    Texts are lower-cased (A-Z) and cut at ASCII white space.  A document's
    set holds its distinct ``k``-word shingles; a text of fewer words has its
    whole sequence as the only one.  Two documents link when their sets'
    intersection is at least ``percent`` per cent of their union.

    Returns one row per row of ``docs``: (doc_id, n_shingles, component_id),
    where component_id is the smallest doc_id that links can reach.  A NULL
    text, or one without words, has an empty set and links with nothing.
    Repeated rows are copies like any others; a NULL doc_id never becomes a
    component's id unless every member's is NULL.  An empty table gives an
    empty result, and other columns of ``docs`` are not looked at.
    """
    levels = shingle_levels(docs, text, k)
    signed = written(_signatures(docs, doc_id, text, k, percent, levels), "signatures")

    # Shingles that different sets share, each with the member in whose order it comes first.
    shared = (
        signed.select("set_id", F.posexplode("prefix").alias("pos", "token"))
        .groupBy("token")
        .agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.min_by("set_id", "pos").alias("pivot"))
        .where("low != high")
        .select("token", "pivot")
    )
    postings = written(_postings(signed, written(shared, "shared-shingles")), "postings")

    # First every member against its bucket's pivot ...
    pivots = postings.where("set_id = pivot").select("token", F.col("n").alias("nb"), F.col("pos").alias("pb"))
    first = (
        postings.withColumnsRenamed({"n": "na", "pos": "pa"})
        .join(pivots, "token")
        .where("set_id != pivot AND " + _may_link(percent))
        .select(F.col("set_id").alias("a"), F.col("pivot").alias("b"))
    )
    links = _links(docs, text, k, percent, signed, first)
    groups = written(components(links), "components")

    # ... then the members that are still in different components against each other.
    placed = postings.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "token", "set_id", "n", "pos", F.coalesce("component", "set_id").alias("component")
    )
    open_tokens = (
        placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("token")
    )
    placed = written(placed.join(open_tokens, "token"), "open-postings")
    second = (
        placed.toDF("token", "a", "na", "pa", "ca")
        .join(placed.toDF("token", "b", "nb", "pb", "cb"), "token")
        .where("ca != cb AND (na > nb OR na = nb AND a > b) AND " + _may_link(percent))
        .select("a", "b")
    )
    links = links.unionByName(_links(docs, text, k, percent, signed, second))
    groups = components(links)

    firsts = signed.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    named = firsts.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    named = named.join(named.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("set_id", "component_id")
    return (
        signed.select("doc_id", "n", F.when(F.col("n") > 0, F.col("set_id")).alias("set_id"))
        .join(named, "set_id", "left")
        .select(F.col("doc_id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def _links(docs: DataFrame, text: str, k: int, percent: int, signed: DataFrame, pairs: DataFrame) -> DataFrame:
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = written(_near_sketches(signed, pairs, percent), "pairs")
    hashes = pairs.select(F.explode(F.array("ta", "tb")).alias("text_hash"))
    return written(_verified(pairs, _sets_of(docs, text, k, hashes), percent), "links")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows with a NULL id have no place in that order and stay; rows that
    repeat an id are one document and stay or go together.
    """
    found = near_duplicates(docs.select(doc_id, text), doc_id, text)
    return without_ids(docs, found.where(F.col(doc_id) != F.col("component_id")).select(doc_id), doc_id)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: five-word shingles, similarity 0.75 or more."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
