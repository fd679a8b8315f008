"""Draw documents so that the sample's n-grams are distributed as in a target text collection.

An n-gram counts by its bucket, a hash modulo the number of buckets.  A bucket's gain
is the logarithm of how much larger its share is in the target than in the corpus.  A
document weighs the sum of the gains of its n-grams, and noise from a Gumbel
distribution is added to it: the highest scores are then a draw without replacement
in which a document's chance follows the exponential of its weight.

Each batch interns its n-grams in an open-addressed table, so buckets are worked out
once per distinct n-gram; each occurrence keeps its slot and gathers the slot's gain.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.components import written
from blotter.llm.words import PLAIN_WORDS

#: Lower-cases A-Z and turns all bytes that belong to no word into spaces.
_LETTERS = bytes(b if PLAIN_WORDS[b] else 0x20 for b in range(256)).lower()

#: Bytes of text whose n-grams are interned together.
PIECE = 1 << 20


class Interned:
    """The distinct n-grams of ``grams`` in a table of slots; ``slots`` has the slot of each occurrence.

    The place of an n-gram follows from its xxhash64 key; if another one holds that
    place, the next ones are tried.  Equal keys are trusted only if the bytes are equal.
    """

    def __init__(self, grams: list[bytes], buckets: int):
        size = 2 << len(grams).bit_length()
        text = np.empty(len(grams), object)
        text[:] = grams
        keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
        holder = np.full(size, -1, np.int64)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(len(grams))
        while len(left):
            free = left[holder[self.slots[left]] < 0]
            holder[self.slots[free]] = free
            first = holder[self.slots[left]]
            same = keys[first] == keys[left]
            same[same] = text[first[same]] == text[left[same]]
            left = left[~same]
            self.slots[left] = (self.slots[left] + 1) % size
        used = np.flatnonzero(holder >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = np.fromiter(map(zlib.crc32, text[holder[used]]), np.int64, len(used)) % buckets
        self.count = np.bincount(self.slots, minlength=size)


def _pieces(texts: pa.Array, n: int) -> Iterator[tuple[int, list[int], list[int], list[bytes]]]:
    """Cut texts into pieces of about ``PIECE`` bytes: (first text, words and n-grams of each text, all n-grams)."""
    first, n_words, n_grams, grams, size = 0, [], [], [], 0
    for i, text in enumerate(texts):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        words = data.translate(_LETTERS).split()
        before = len(grams)
        grams += words
        for k in range(2, n + 1):
            grams += [b" ".join(words[j : j + k]) for j in range(len(words) - k + 1)]
        n_words.append(len(words))
        n_grams.append(len(grams) - before)
        size += len(data)
        if size >= PIECE or i == len(texts) - 1:
            yield first, n_words, n_grams, grams
            first, n_words, n_grams, grams, size = i + 1, [], [], [], 0


def bucket_counts(docs: DataFrame, text: str = "text", n: int = 1, buckets: int = 10_000) -> DataFrame:
    """How many n-grams of 1 to ``n`` words of all whole texts fall in each bucket: (bucket, n), without empty buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, grams in _pieces(batch.column(0), n):
                table = Interned(grams, buckets)
                np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text", n: int = 1, buckets: int = 10_000) -> np.ndarray:
    """Each bucket's log ratio of its share in ``target`` to that in ``docs``, in thousandths, with one added to every count."""
    s, t = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
    for counts, table in ((s, docs), (t, target)):
        for row in bucket_counts(table, text, n, buckets).collect():  # a row for each bucket at most
            counts[row["bucket"]] = row["n"]
    all_s, all_t = float(s.sum() + buckets), float(t.sum() + buckets)
    return np.array([math.floor(1000 * math.log((b + 1.0) * all_s / ((a + 1.0) * all_t))) for a, b in zip(s.tolist(), t.tolist(), strict=True)], np.int64)


def target_weights(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text", n: int = 1) -> DataFrame:
    """Sum each document's gains over its n-grams: (doc_id, n_words, n_features, weight)."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n_words, n_grams, grams in _pieces(batch.column(1), n):
                table = Interned(grams, len(gains))
                sums = np.append(0, np.cumsum(gains[table.bucket][table.slots]))
                ends = np.cumsum(n_grams)
                columns = [pa.array(n_words), pa.array(n_grams), pa.array(sums[ends] - sums[ends - n_grams])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(n_words)), *columns], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(doc_id, F.col(text).cast("string"))
    return rows.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long").withColumnRenamed("doc_id", doc_id)


def drawn(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
    doc_id: str = "doc_id",
    text: str = "text",
    n: int = 1,
    buckets: int = 10_000,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, most likely those that resemble ``target``.

    Returns one row per row of ``docs``: (doc_id, n_features, weight, score, rank), the
    rank counting from 1 for the highest score and NULL for documents not drawn.
    Equal scores rank by doc_id.  The noise depends on ``seed`` and doc_id alone.  A
    NULL or empty text has no n-grams and weight 0; rows that repeat a doc_id are
    drawn each on its own; a NULL doc_id has a NULL score and ranks last; an empty
    table gives an empty result, and an empty target favours rare buckets.  Other
    columns of both tables are ignored, whatever their names.
    """
    gains = bucket_gains(docs, target, text, n, buckets)
    key = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((key + 0.5) / F.lit(4294967296.0))))
    scored = target_weights(docs, gains, doc_id, text, n).withColumn("score", F.col("weight") + noise)

    # Sorted over the whole cluster; a row's number tells its partition and its place there.
    wanted = F.col("n_words") >= least_words
    order = [F.when(wanted, 0).otherwise(1), F.desc_nulls_last("score"), F.col(doc_id).asc_nulls_last()]
    placed = written(scored.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "scores-in-order")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count(F.when(wanted, 1)).alias("wanted"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ahead = sizes.select("part", before.alias("before"))  # one row per task that sorted
    share = (sizes.agg(F.sum("wanted")).first()[0] or 0) * percent // 100
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("part", part).join(F.broadcast(ahead), "part").select(
        doc_id, "n_features", "weight", "score", F.when(rank <= share, rank).alias("rank")
    )


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the ``documents`` by how much their words resemble those of ``benchmark``."""
    return drawn(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
