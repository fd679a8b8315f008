"""Repetition inside documents: every stretch of words that repeats itself with a fixed period.

A run is a stretch of consecutive words in which words one period apart are
equal, at least two periods long, and as long as it can be.  Periods below
``DIRECT`` are found by comparing the text with itself moved by one period.
Longer ones are searched at doubling scales.  At scale t:

* A string synchronising set selects places by hashes of the next words, so that
  places with the same 2t words to their right (their context) are selected alike.  The
  set is sparse, yet leaves out no 3t words in a row unless they are highly periodic,
  that is, have a period of t/3 or less.
* Two selected places with the same context, from 3t up to 6t words apart, propose
  their distance as a period.  The proposal is extended to both sides as far as it
  holds.  Contexts are not highly periodic, so a place has few partners.
* Highly periodic regions have no selected places.  They are runs of smaller periods,
  found before; where two of one period meet, the distances from 3t up to 6t across
  their border are tried too.

All work is done with arrays over the words of many documents at once; between two
documents stands a value of its own, which no run can cross.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import SPACED_WORDS, Words, chunked, mix

#: Log2 of the first scale; periods below three times that scale are compared directly.
FIRST_SCALE = 3
DIRECT = 3 << FIRST_SCALE

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64((1 << 64) - 1)


class _Strings:
    """Names of all strings of 1, 2, 4, ... words; equal strings have equal names."""

    def __init__(self, words: np.ndarray):
        self.levels = [words]

    def __getitem__(self, k: int) -> np.ndarray:
        while len(self.levels) <= k:
            half, m = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(mix(half[:-m] * _FACTOR + half[m:]) if len(half) > m else half[:0])
        return self.levels[k]

    def common(self, a: np.ndarray, b: np.ndarray, longest: int, step: int) -> np.ndarray:
        """How many words are equal from ``a`` and ``b`` (below ``b``) on, with ``step`` 1, or before them, with -1."""
        total = np.zeros(len(a), np.int64)
        for k in range(int(longest).bit_length() - 1, -1, -1):
            names = self[k]
            moved = step * total - ((1 << k) if step < 0 else 0)
            x, y = a + moved, b + moved
            inside = (x >= 0) & (y < len(names))
            equal = np.zeros(len(a), bool)
            equal[inside] = names[x[inside]] == names[y[inside]]
            total += equal.astype(np.int64) << k
        return total


def _short_periods(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for q in range(1, min(DIRECT, longest // 2 + 1)):
        at = np.flatnonzero(words[q:] == words[:-q])
        if len(at):
            edge = np.flatnonzero(np.diff(at) != 1)
            start, end = at[np.append(0, edge + 1)], at[np.append(edge, len(at) - 1)] + q + 1
            keep = end - start >= max(2 * q, 1 << FIRST_SCALE)
            yield start[keep], end[keep], q


def _synchronising(names: np.ndarray, k: int, runs: np.ndarray) -> np.ndarray:
    """The selected places at scale 2**k, from the names of strings of that length."""
    t = 1 << k
    periodic = runs[(3 * runs[:, 2] <= t) & (runs[:, 1] - runs[:, 0] >= t)]
    inside = np.zeros(len(names) + 1, np.int32)
    np.add.at(inside, periodic[:, 0], 1)
    np.add.at(inside, periodic[:, 1] - t + 1, -1)
    ids = np.where(np.cumsum(inside[:-1]) > 0, _NONE, names)
    least = ids
    for j in range(k):
        least = np.minimum(least[: -(1 << j)], least[1 << j :])
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != _NONE) & ((least == ids[: len(least)]) | (least == ids[t:])))


def _equal_contexts(at: np.ndarray, context: np.ndarray, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places with equal contexts, at least ``low`` and less than ``high`` apart: (the first one, the distance)."""
    order = np.argsort(context, kind="stable")
    at, context = at[order], context[order]
    left, lag = np.arange(len(at)), 0
    while len(left):
        lag += 1
        left = left[left + lag < len(at)]
        left = left[context[left] == context[left + lag]]
        apart = at[left + lag] - at[left]
        left, apart = left[apart < high], apart[apart < high]
        yield at[left[apart >= low]], apart[apart >= low]


def _meeting_regions(runs: np.ndarray, t: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distances across the border of two touching highly periodic regions of one period."""
    regions = runs[(3 * runs[:, 2] <= t) & (runs[:, 1] - runs[:, 0] >= 3 * t)]
    regions = regions[np.lexsort((regions[:, 0], regions[:, 2]))]
    one, two = regions[:-1], regions[1:]
    borders = one[(one[:, 2] == two[:, 2]) & (two[:, 0] <= one[:, 1]), 1]
    apart = np.arange(3 * t, 6 * t)
    for border in borders:
        yield (border - apart)[apart <= border], apart[apart <= border]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of two or more periods and at least eight words, as rows (start, end, smallest period), in order.

    ``longest`` is the most words that a run can have.
    """
    found = [np.column_stack([s, e, np.full(len(s), q)]) for s, e, q in _short_periods(words, longest)]
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    strings = _Strings(words)
    k = FIRST_SCALE
    while 6 << k <= longest:
        t = 1 << k
        at = _synchronising(strings[k], k, runs)
        pairs = [*_equal_contexts(at, strings[k + 1][at], 3 * t, 6 * t), *_meeting_regions(runs, t)]
        first, period = (np.concatenate([p[i] for p in pairs]) if pairs else np.empty(0, np.int64) for i in (0, 1))
        start = first - strings.common(first, first + period, longest, -1)
        end = first + period + strings.common(first, first + period, longest, 1)
        whole = end - start >= 2 * period
        runs = np.concatenate([runs, np.unique(np.column_stack([start, end, period])[whole], axis=0)])
        k += 1
    # A run is found again with multiples of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    return runs[~again]


def _searched(texts: list[str | None], least: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """For each text its number of words, its runs and what is left without their repetitions."""
    words = Words(texts, SPACED_WORDS, lower=False)
    sizes = np.diff(words.bounds)
    # One value of its own after every text.
    gaps = words.bounds[1:] + np.arange(len(sizes))
    line = np.empty(len(words.hashes) + len(sizes), np.uint64)
    is_word = np.ones(len(line), bool)
    is_word[gaps] = False
    line[is_word] = words.hashes
    line[gaps] = mix(np.arange(len(sizes), dtype=np.uint64) * _FACTOR + np.uint64(12345))
    runs = find_runs(line, int(sizes.max(initial=0)))
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(least, 2 * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]

    owner = np.searchsorted(gaps, runs[:, 0], "right")
    base = words.bounds[owner] + owner
    columns = [pa.array(x) for x in (runs[:, 0] - base, runs[:, 1] - runs[:, 0], runs[:, 2])]
    bounds = pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)), pa.int32())
    lists = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))

    again = np.zeros(len(line) + 1, np.int32)
    np.add.at(again, runs[:, 0] + runs[:, 2], 1)
    np.add.at(again, runs[:, 1], -1)
    kept = np.cumsum(again[:-1])[is_word] == 0
    # The kept words with one byte after each, which becomes a space.
    data = words.data.copy()
    data[words.ends] = 0x20
    step = np.zeros(len(data) + 1, np.int8)
    step[words.starts[kept]] += 1
    step[words.ends[kept] + 1] -= 1
    left = data[np.cumsum(step[:-1], dtype=np.int8) > 0]
    ends = np.append(0, np.cumsum((words.ends - words.starts + 1) * kept))[words.bounds]
    texts_left = [left[a : max(a, b - 1)].tobytes().decode() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.array(sizes), lists, pa.array(texts_left, pa.string())


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 12) -> DataFrame:
    """Find all runs of at least ``least`` (eight or more) words in every whole text.

    Words end at ASCII white space; case counts.  Returns one row per row of
    ``docs``: (doc_id, n_words, runs: (start, length, smallest period) in words, by
    start and period, collapsed: the words joined by one space, without
    those that a run has after its first period).  A NULL or empty text has no words
    and no runs, and leaves an empty text.  Repeated rows each get their result, an
    empty table gives none, and other columns are ignored, whatever their names.
    """
    if least < 1 << FIRST_SCALE:
        raise ValueError(f"runs have at least {1 << FIRST_SCALE} words")
    kind = docs.schema[doc_id].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                some = batch.slice(i, 1000)
                for first, texts in chunked(some.column(1).to_pylist()):
                    yield pa.RecordBatch.from_arrays([some.column(0).slice(first, len(texts)), *_searched(texts, least)], ["doc_id", "n_words", "runs", "collapsed"])

    out = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(doc_id, text).mapInArrow(search, out).withColumnRenamed("doc_id", doc_id)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and checksums of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.length")).alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
