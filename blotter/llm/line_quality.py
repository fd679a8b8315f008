"""Quality rules, and a line labeller that tells content from boilerplate.

Simple counts reject texts that are too short or repeat themselves.  The lines
of the others are labelled together by a linear-chain conditional random field:
how a line looks speaks for one label, and labels tend to continue.  Viterbi
decoding finds the best labels of a whole text, and the text is kept when
enough of it is content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import Words, shingles

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WORD = re.compile(r"[^ \t-\r]")
SEQUENCE = 64


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Looks of every line that has a word, and the lines' lengths."""
    rows, sizes, seen = [], [], set()
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        marks = sum(map(line.count, SYMBOLS))
        upper = sum(map(str.isupper, words))
        rows.append((
            1.0, n < 4, n < 10, marks * 4 > n, marks * 20 > n, upper * 2 > n, len(set(words)) * 2 < n,
            "http" in line or "©" in line, line in seen, line.rstrip().endswith((".", "!", "?", '"')), size > 12 * n, line.count("!") * 2 > n,
        ))
        sizes.append(size)
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, 12), np.array(sizes, np.float64)


def viterbi(scores: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The best labels of a chain: ``scores`` has a row per line and a column per label."""
    back = np.zeros((len(scores), 2), np.int8)
    best = scores[0]
    for t in range(1, len(scores)):
        both = best[:, None] + change
        back[t] = both.argmax(axis=0)
        best = both.max(axis=0) + scores[t]
    out = np.zeros(len(scores), np.int8)
    out[-1] = best.argmax()
    for t in range(len(scores) - 1, 0, -1):
        out[t - 1] = back[t, out[t]]
    return out


def fit(texts: list[np.ndarray], labels: list[int], steps: int = 150, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights of looks and of label changes that maximise the likelihood of the labels, by forward and backward sums."""
    pieces = [(x[i : i + SEQUENCE], y) for x, y in zip(texts, labels, strict=True) for i in range(0, len(x), SEQUENCE)]
    length, n = max(len(x) for x, _ in pieces), len(pieces)
    x, on = np.zeros((n, length, 12)), np.zeros((n, length), bool)
    for i, (p, _) in enumerate(pieces):
        x[i, : len(p)], on[i, : len(p)] = p, True
    y = np.array([y for _, y in pieces])
    target = np.eye(2)[y][:, None, :] * on[:, :, None]
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-3), 0.5 / max(1 - y.mean(), 1e-3))[:, None, None]
    both = on[:, 1:] & on[:, :-1]
    w, c = np.zeros((12, 2)), np.zeros((2, 2))
    for _ in range(steps):
        e = np.where(on[:, :, None], x @ w, 0)
        a, b = np.zeros_like(e), np.zeros_like(e)
        a[:, 0] = e[:, 0]
        for t in range(1, length):
            step = np.logaddexp(a[:, t - 1, :1] + c[0], a[:, t - 1, 1:] + c[1]) + e[:, t]
            a[:, t] = np.where(on[:, t, None], step, a[:, t - 1])
        for t in range(length - 2, -1, -1):
            ahead = e[:, t + 1] + b[:, t + 1]
            step = np.logaddexp(ahead[:, :1] + c[:, 0], ahead[:, 1:] + c[:, 1])
            b[:, t] = np.where(both[:, t, None], step, 0)
        z = np.logaddexp(a[:, -1, 0], a[:, -1, 1])[:, None, None]
        gap = (target - np.exp(a + b - z) * on[:, :, None]) * balance
        pair = a[:, :-1, :, None] + c + (e + b)[:, 1:, None, :] - z[:, :, :, None]
        seen = target[:, :-1, :, None] * target[:, 1:, None, :]
        w += rate * (np.einsum("ntf,ntl->fl", x, gap) / on.sum() - 1e-3 * w)
        c += rate * (((seen - np.exp(np.minimum(pair, 0))) * both[:, :, None, None] * balance[:, :, :, None]).sum(axis=(0, 1)) / max(both.sum(), 1) - 1e-3 * c)
    return w, c


def train(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, most: int = 4_000) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit the labeller on about ``most`` texts whose quality is labelled; None unless both labels occur.

    Every line of a good text counts as content and every line of a bad one
    as boilerplate; looks that both share cancel out.
    """
    known = labels.where("quality IS NOT NULL").select(F.col("doc_id").alias("known_id"), "quality").dropDuplicates(["known_id"])
    share = most / max(known.count(), 1)
    some = known.where(F.pmod(F.xxhash64("known_id"), F.lit(1_000_000)) < share * 1_000_000)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [line_features(t or "")[0].reshape(-1) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["looks", "quality"])

    table = docs.join(some, F.col(doc_id) == F.col("known_id")).select(text, "quality").mapInArrow(read, "looks array<double>, quality int").toArrow()
    rows = [(x.values.to_numpy().reshape(-1, 12), y.as_py()) for x, y in zip(table["looks"], table["quality"], strict=True) if len(x.values)]
    if len({y for _, y in rows}) < 2:
        return None
    return fit([x for x, _ in rows], [y for _, y in rows])


def _counts(texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
    words = Words(texts, lower=False)
    for text, hashes in zip(texts, words, strict=True):
        lines = [x for x in text.split("\n") if WORD.search(x)]
        repeated = 0
        if len(hashes) >= 3:
            _, place, n = np.unique(shingles(hashes, 3), return_inverse=True, return_counts=True)
            inside = np.zeros(len(hashes), bool)
            twice = np.flatnonzero(n[place] > 1)
            for j in range(3):
                inside[twice + j] = True
            repeated = int(inside.sum())
        yield len(hashes), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", least_content: float = 0.5) -> DataFrame:
    """Counts, rules and verdict for every whole text.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, content_share, kept).  A text fails the base
    rules with under 50 words, or when over half of its words lie in runs of
    three that occur again.  Others are kept when content lines hold at least
    ``least_content`` of their characters.  A NULL text is empty and fails;
    without labels of both kinds every line is content.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, doc_id, text))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(0, len(batch), 200):
                texts = [t or "" for t in batch.column(1).slice(i, 200).to_pylist()]
                for t, counts in zip(texts, _counts(texts), strict=True):
                    n, repeated = counts[0], counts[4]
                    failed, share = n < 50 or 100 * repeated > 50 * n, 1.0
                    if n and model.value:
                        looks, sizes = line_features(t)
                        if len(looks):
                            share = float(sizes[viterbi(looks @ model.value[0], model.value[1]) == 1].sum() / sizes.sum())
                    rows.append((*counts, failed, share, not failed and share >= least_content))
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
            columns = [pa.array([r[j] for r in rows], k) for j, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "kept"]
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in names[1:6]) + ", base_failed boolean, content_share double, kept boolean"
    return docs.select(doc_id, text).mapInArrow(judge, schema).withColumnRenamed("doc_id", doc_id)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``, with the line labeller trained on ``labels``."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return quality(docs, labels)
