"""Benchmark decontamination by a prefix-filtered set join.

An item's windows are its runs of consecutive words.  A document contains a
window only if it contains all of the window's shingles, so it is enough to
look up one of them: the one that is rarest in the corpus.  Documents are
scanned for those few shingles; each place found is bounded by its position in
the text and then compared word by word with the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import without_ids, written
from blotter.llm.filters import filter_bits, has_bit
from blotter.llm.words import PLAIN_WORDS, Words, chunked, shingles, tidied

#: Words in the shingles that are looked up; shorter windows are looked up whole.
SHINGLE = 5


def _item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Every shingle of every window: (item_id, window, width, offset, token, length)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tidied(batches):
            rows = []
            words = Words(batch.column(1).to_pylist(), PLAIN_WORDS)
            for i, item in enumerate(batch.column(0).to_pylist()):
                a, b = words.bounds[i : i + 2]
                width, k = min(window, b - a), min(SHINGLE, b - a)
                tokens = shingles(words.hashes[a:b], k).view(np.int64).tolist() if k else []
                names = [words.data[s:e].tobytes().decode() for s, e in zip(words.starts[a:b], words.ends[a:b], strict=True)]
                for start in range(b - a - width + 1 if k else 0):
                    whole = " ".join(names[start : start + width])
                    rows += [(item, whole, width, j, tokens[start + j], k) for j in range(width - k + 1)]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = [batch.schema[0].type, pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            names = ["item_id", "window", "width", "offset", "token", "length"]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], names)

    kind = items.schema[item_id].dataType.simpleString()
    return items.select(item_id, text).mapInArrow(
        cut, f"item_id {kind}, window string, width long, offset long, token long, length long"
    )


def _corpus_counts(docs: DataFrame, text: str, tokens: DataFrame, lengths: list[int]) -> DataFrame:
    """How often the benchmark's shingles occur in the whole corpus: (token, n)."""
    shared = docs.sparkSession.sparkContext.broadcast(filter_bits(tokens, "token"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tidied(batches):
            for _, part in chunked(batch.column(0).to_pylist()):
                words = Words(part, PLAIN_WORDS)
                for k in lengths:
                    found = shingles(words.hashes, k).view(np.int64)
                    token, n = np.unique(found[has_bit(shared.value, found)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(n)], ["token", "n"])

    return docs.select(text).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _scan(docs: DataFrame, doc_id: str, text: str, tokens: DataFrame, lengths: list[int], window: int) -> DataFrame:
    """One row per document, and one per place of a wanted shingle with the words around it."""
    shared = docs.sparkSession.sparkContext.broadcast(filter_bits(tokens, "token"))
    kind = docs.schema[doc_id].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in tidied(batches):
            ids = batch.column(0)
            for first, part in chunked(batch.column(1).to_pylist()):
                words = Words(part, PLAIN_WORDS)
                sizes = np.diff(words.bounds)
                rows = np.arange(row, row + len(part))
                row += len(part)
                nothing = pa.nulls(len(part), pa.int64())
                names = ["row", "doc_id", "n_words", "token", "at", "before", "around"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), ids.slice(first, len(part)), pa.array(sizes), *[nothing] * 3, pa.nulls(len(part), pa.string())], names
                )
                for k in lengths:
                    found = shingles(words.hashes, k).view(np.int64)
                    at = np.flatnonzero(has_bit(shared.value, found))
                    doc = np.searchsorted(words.bounds, at, "right") - 1
                    inside = at + k <= words.bounds[doc + 1]
                    at, doc = at[inside], doc[inside]
                    low = np.maximum(words.bounds[doc], at - window + k)
                    high = np.minimum(words.bounds[doc + 1], at + window)
                    around = [
                        b" ".join(words.data[s:e].tobytes() for s, e in zip(words.starts[a:b], words.ends[a:b], strict=True)).decode()
                        for a, b in zip(low, high, strict=True)
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(rows[doc]),
                            pa.nulls(len(at), ids.type),
                            pa.nulls(len(at), pa.int64()),
                            pa.array(found[at]),
                            pa.array(at - words.bounds[doc]),
                            pa.array(at - low),
                            pa.array(around, pa.string()),
                        ],
                        names,
                    )

    return docs.select(doc_id, text).mapInArrow(
        scan, f"row long, doc_id {kind}, n_words long, token long, at long, before long, around string"
    )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """Which documents contain windows of benchmark items, and how much of each.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z lower-cased.  A window is ``window`` consecutive words of an item; an
    item of fewer words is one window, and one without words has none.

    Returns one row per row of ``docs``: (doc_id, n_words, n_hit: words inside
    any window found, n_items: items with a window found, items: their ids as
    sorted strings).  A NULL text has no words; repeated rows each get their
    own result; NULL item ids are not reported as items, though their words
    count as hit.  With an empty benchmark nothing is hit.
    """
    windows = written(_item_windows(items, item_id, item_text, window).distinct(), "benchmark-windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # at most SHINGLE values
    counts = _corpus_counts(docs, text, windows.select("token"), lengths)
    # A window that is contained whole needs one shingle for its prefix: the rarest.
    rare = written(
        windows.join(counts, "token")
        .groupBy("item_id", "window", "width")
        .agg(F.min_by(F.struct("token", "offset", "length"), F.struct("n", "token", "offset")).alias("rarest"))
        .select("item_id", "window", "width", "rarest.*"),
        "benchmark-prefixes",
    )
    seen = written(_scan(docs, doc_id, text, rare.select("token"), lengths, window), "scanned")
    start = F.col("at") - F.col("offset")
    found = (
        seen.where("token IS NOT NULL")
        .join(rare, "token")
        .where("offset <= before")
        .where(F.concat_ws(" ", F.slice(F.split("around", " "), (F.col("before") - F.col("offset") + 1).cast("int"), F.col("width").cast("int"))) == F.col("window"))
        .select("row", F.struct(start.alias("a"), (start + F.col("width")).alias("b")).alias("span"), F.col("item_id").cast("string").alias("item"))
    )
    # The spans of one document are bounded by its own words.
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(x["b"] - F.greatest(x["a"], s["end"]), F.lit(0))).alias("n"), F.greatest(x["b"], s["end"]).alias("end")
        ),
        lambda s: s["n"],
    )
    hits = (
        found.groupBy("row")
        .agg(F.collect_set("span").alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
        .select("row", covered.alias("n_hit"), "items")
    )
    return (
        seen.where("token IS NULL")
        .select("row", "doc_id", "n_words")
        .join(hits, "row", "left")
        .select(
            F.col("doc_id").alias(doc_id),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def without_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that contain a window of a benchmark item; rows with a NULL id stay."""
    return without_ids(docs, contamination(docs, items, doc_id).where("n_hit > 0").select(doc_id), doc_id)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of all ``documents`` by all ``benchmark`` items, in windows of ten words."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = contamination(docs, items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
