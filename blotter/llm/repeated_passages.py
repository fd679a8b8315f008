"""Removal of passages that occur more than once in a corpus, to the byte.

A difference cover keeps the number of sorted suffixes small.  ``COVER`` holds
12 places modulo 133 such that any two places can be moved onto it by one
common shift below 133.  Where two equal strings of ``length`` bytes start, some
pair of their suffixes, equally far in, is therefore sampled on both sides and
still equal for ``length - 132`` bytes.

1. Sampled suffixes get names: a name stands for a prefix and is made of the
   names of three shorter pieces of it, down to single words of four bytes.
2. The names are sorted over the cluster, dealt by range; equal neighbours are
   sampled suffixes that repeat.
3. Only suffixes that reach such a place within 132 bytes can repeat.  These
   remaining ones are named to their full ``length``, sorted and compared with
   their neighbours in the same way.

Texts move only if the answers outgrow a broadcast.  A string that one part of the
corpus holds many times is sent once from there, so no string is hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import written
from blotter.llm.words import mix
from blotter.operators import sized_broadcast

PERIOD = 133
COVER = [0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109]

#: Bytes of text in a part, which is searched at once, and in a range of names.
PART = 4 << 20
RANGE = 16 << 20
BLOCK = 1 << 15

# Parquet looks at sizes only after 100 rows, and would put that many parts into one page
# and compress it as a whole.  So each part gets its own page, and few share a row group.
PART_FILES = {"parquet.block.size": 4 * PART, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def names(data: np.ndarray, length: int, at: np.ndarray) -> np.ndarray:
    """A 64-bit name for each string of ``length`` (more than four) bytes that starts at one of the ascending places ``at``."""
    out = np.empty(len(at), np.uint64)
    words = np.ndarray(max(len(data) - 3, 0), "<u4", np.ascontiguousarray(data), strides=(1,))
    # Blocks of this size stay in a processor's cache.
    edges = np.searchsorted(at, np.arange(0, len(data) + BLOCK, BLOCK))
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if a < b:
            out[a:b] = _names(words[i * BLOCK : (i + 1) * BLOCK + length - 4].astype(np.uint64), length, at[a:b] - i * BLOCK)
    return out


def _names(pieces: np.ndarray, length: int, at: np.ndarray) -> np.ndarray:
    width = 4
    while True:
        last = min(2 * width, length - width)
        step = (last + 1) // 2
        if width + last == length:
            return mix((pieces[at] * _A + pieces[at + step]) * _B + pieces[at + last])
        n = len(pieces) - last
        longer = pieces[:n] * _A
        longer += pieces[step : step + n]
        longer *= _B
        longer += pieces[last:]
        pieces = longer ^ (longer >> np.uint64(31))
        width += last


def _sampled(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sampled places of a part and the names of the prefixes there."""
    length -= PERIOD - 1
    at = (np.arange(0, len(data), PERIOD)[:, None] + np.array(COVER)).reshape(-1)
    at = at[at < len(data)]
    at = at[at + length <= ends[np.searchsorted(ends, at, "right")]]
    return at, names(data, length, at)


def _remaining(data: np.ndarray, ends: np.ndarray, length: int, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places from which a repeated sampled place is near, and the names of the whole strings there."""
    near = np.zeros(len(data) + 1, np.int32)
    np.add.at(near, np.maximum(repeated - PERIOD + 1, 0), 1)
    near[repeated + 1] -= 1
    # No string starts where its text is too short for it.
    starts = np.concatenate([[0], ends[:-1]])
    np.add.at(near, np.maximum(ends - length + 1, starts), -PERIOD)
    np.add.at(near, ends, PERIOD)
    at = np.flatnonzero(np.cumsum(near[:-1], dtype=np.int32) > 0)
    return at, names(data, length, at)


class _Sorted:
    """The distinct names of a part in order, cut into ``1 << bits`` ranges; ``short`` keeps 32 bits within a range."""

    def __init__(self, found: np.ndarray, bits: int, short: bool):
        self.found = found >> np.uint64(32 - bits) if short else found
        self.kind = "<u4" if short else "<u8"
        names_in_order = np.sort(self.found)
        self.first = _changes(names_in_order)
        self.names = names_in_order[self.first]
        inner = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(32 if short else 64 - bits)
        self.edges = np.concatenate([[0], np.searchsorted(self.names, inner), [len(self.names)]])

    def pieces(self) -> Iterator[tuple[int, bytes]]:
        for i, (a, b) in enumerate(zip(self.edges[:-1], self.edges[1:], strict=True)):
            if b > a:
                yield i, _by_byte(self.names[a:b].astype(self.kind))

    def repeated(self, answers: list[dict] | None) -> np.ndarray:
        """For each name as it was given: does it occur again, here or in another part?"""
        again = np.diff(np.append(np.flatnonzero(self.first), len(self.found))) > 1
        for answer in answers or []:
            a, b = self.edges[answer["range"] : answer["range"] + 2]
            again[a:b] |= np.unpackbits(np.frombuffer(answer["again"], np.uint8), count=b - a).astype(bool)
        out = np.empty(len(self.found), bool)
        out[np.argsort(self.found)] = again[np.cumsum(self.first) - 1]
        return out


def _by_byte(ordered: np.ndarray) -> bytes:
    """All lowest bytes, then the next ones and so on: the highest hardly change in ordered names and so compress well."""
    return ordered.view(np.uint8).reshape(-1, ordered.itemsize).T.tobytes()


def _from_bytes(data: pa.Buffer, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def _changes(ordered: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    out = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=out[1:])
    return out


def _compared(names_sent: DataFrame, short: bool) -> DataFrame:
    """Sort each range of names and compare neighbours: (part, answers), a bit for every name that a part sent."""
    kind = "<u4" if short else "<u8"

    def compare(table: pa.Table) -> pa.Table:
        sent = [_from_bytes(x.as_buffer(), kind) for x in table["names"]]
        every = np.concatenate(sent)
        order = np.argsort(every)
        first = _changes(every[order])
        again = np.empty(len(every), bool)
        again[order] = ~first | ~np.append(first[1:], True)
        bits = [np.packbits(x).tobytes() for x in np.split(again, np.cumsum([len(x) for x in sent])[:-1])]
        return pa.table({"part": table["part"], "range": table["range"], "again": pa.array(bits, pa.binary())})

    answers = names_sent.groupBy("range").applyInArrow(compare, "part long, range long, again binary")
    return answers.groupBy("part").agg(F.collect_list(F.struct("range", "again")).alias("answers"))


def _packed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The texts as UTF-8 in parts of about ``PART`` bytes: (part, ids, ends, data)."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(batch):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + PART, "right")))
                some = batch.slice(start, stop - start)
                data = b"".join(x.as_buffer() for x in some.column(1) if x.is_valid)
                ids = pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some.column(0))
                yield pa.RecordBatch.from_arrays([pa.array([part]), ids, pa.array([ends[start:stop] - before]), pa.array([data])], ["part", "ids", "ends", "data"])
                start, part = stop, part + 1

    return docs.select(doc_id, text).mapInArrow(pack, f"part long, ids array<{kind}>, ends array<long>, data binary")


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Find every byte that lies in a string of ``length`` bytes which also starts elsewhere in ``docs``.

    Returns one row per row of ``docs``: (doc_id, n_bytes of the UTF-8 text,
    spans: the stretches to remove as (start, end) in bytes, kept: the other
    bytes, joined).  Strings never cross documents; overlapping ones count, and
    all are judged on the text as given.  A NULL or empty text has no bytes;
    repeated rows remove one another's text; an empty table gives an empty
    result.  Other columns are ignored, whatever their names.

    Strings are compared by names of 64 bits, so among n different ones a string
    is taken for repeated by mistake with a chance of about n / 2^64.
    """
    if length < PERIOD + 4:
        raise ValueError(f"length must be at least {PERIOD + 4} bytes")
    kind = docs.schema[doc_id].dataType.simpleString()
    parts = written(_packed(docs, doc_id, text), "text-parts", **PART_FILES)
    size = parts.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    bits = max(0, int(size // RANGE).bit_length())

    def sent(rows: DataFrame, whole: bool) -> DataFrame:
        def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, data, ends, row in _rows(batches):
                at, found = _sampled(data, ends, length)
                ordered = _Sorted(found, bits, short=True)
                if whole:
                    ordered = _Sorted(_remaining(data, ends, length, at[ordered.repeated(row["answers"])])[1], bits, short=False)
                for i, names_in_range in ordered.pieces():
                    yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([i]), pa.array([names_in_range])], ["part", "range", "names"])

        return rows.mapInArrow(name, "part long, range long, names binary")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, ends, row in _rows(batches):
            at, found = _sampled(data, ends, length)
            near = at[_Sorted(found, bits, short=True).repeated(row["answers"])]
            at, found = _remaining(data, ends, length, near)
            at = at[_Sorted(found, bits, short=False).repeated(row["whole_answers"])]
            yield _cut(row["ids"], data, ends, at, length)

    sampled = written(_compared(sent(parts, whole=False), short=True), "repeated-samples")
    known = parts.join(sized_broadcast(sampled), "part", "left")
    whole = written(_compared(sent(known, whole=True), short=False).withColumnRenamed("answers", "whole_answers"), "repeated-strings")
    out = f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return known.join(sized_broadcast(whole), "part", "left").mapInArrow(judge, out).withColumnRenamed("doc_id", doc_id)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, dict]]:
    """The parts one by one: (part, data, ends of its texts, the other columns)."""
    for batch in batches:
        for i in range(len(batch)):
            one = batch.slice(i, 1)
            data = np.frombuffer(one.column("data")[0].as_buffer(), np.uint8)
            row = {c: one.column(c)[0].as_py() for c in one.schema.names if c.endswith("answers")}
            row["ids"] = one.column("ids").flatten()
            yield one.column("part")[0].as_py(), data, one.column("ends").flatten().to_numpy(), row


def _cut(ids: pa.Array, data: np.ndarray, ends: np.ndarray, at: np.ndarray, length: int) -> pa.RecordBatch:
    """One row per text of a part, without the strings that start at ``at``."""
    cover = np.zeros(len(data) + 1, np.int32)
    cover[at] += 1
    cover[at + length] -= 1
    gone = np.cumsum(cover[:-1], dtype=np.int32) > 0
    starts = np.concatenate([[0], ends[:-1]])
    # A stretch begins where the byte before is kept or belongs to another text.
    first, last = gone.copy(), gone.copy()
    first[1:] &= ~gone[:-1]
    last[:-1] &= ~gone[1:]
    filled = ends > starts
    first[starts[filled]] = gone[starts[filled]]
    last[ends[filled] - 1] = gone[ends[filled] - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    owner = np.searchsorted(ends, begin, "right")
    bounds = pa.array(np.searchsorted(owner, np.arange(len(ends) + 1)), pa.int32())
    spans = pa.StructArray.from_arrays([pa.array(begin - starts[owner], pa.int64()), pa.array(end - starts[owner], pa.int64())], ["start", "end"])
    kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(starts, ends, strict=True)]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(ends - starts), pa.ListArray.from_arrays(bounds, spans), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"]
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each of the ``documents`` without strings of 200 bytes that occur again."""
    found = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
