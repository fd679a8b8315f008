"""Toxicity scores from non-negative positive-unlabelled learning.

Only confirmed toxic examples are trusted.  Everything else is unlabelled text
that may hide toxic documents too, so the risk of calling it clean is corrected
by the class prior (the share of toxic text), and is kept from going negative.
The classifier is linear over the distinct words of a text and the words' first
letters, which also catches inflected and newly coined forms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import without_ids, written
from blotter.llm.words import PLAIN_WORDS, Words, chunked, mix, prefix_hashes, tidied

FEATURE_BITS = 20
STEMS = (4, 5, 6, 7)
ROWS = 1000


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text, as places in the weight table; few texts are Python strings at a time."""
    for i in range(0, len(texts), ROWS):
        for _, part in chunked(texts.slice(i, ROWS).to_pylist()):
            words = Words(part, PLAIN_WORDS)
            kinds = [words.hashes, *(mix(prefix_hashes(words, n) + np.uint64(n)) for n in STEMS)]
            places = np.stack([(h >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for h in kinds], axis=1)
            for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                yield np.unique(places[a:b])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _telling(positive: DataFrame, unlabelled: DataFrame, n_positive: int, n_unlabelled: int, prior: float, times: float = 5, share: float = 0.02) -> np.ndarray:
    """The features that are ``times`` as frequent in toxic texts as in unlabelled ones, and in that ``share`` of them.

    Shares are smoothed by half a text, so the rule is the same for few and for many examples.
    Unlabelled texts hold toxic ones too, so a feature can't be more than 1 / ``prior`` times as
    frequent; three quarters of that are enough.
    """
    times = min(times, 0.75 / prior)
    seen = _counts(positive, np.ones(1 << FEATURE_BITS, bool))
    expected = _counts(unlabelled, seen >= 3) * (n_positive / n_unlabelled)
    return np.flatnonzero((seen + 0.5 >= times * (expected + 0.5)) & (seen >= max(3, share * n_positive)))


def _counts(texts: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """In how many texts each wanted feature occurs, added up by Spark."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in tidied(batches):
            for f in _features(batch.column(0)):
                total[f] += 1
        used = np.flatnonzero((total > 0) & shared.value)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["feature", "n"])

    rows = texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).where("n >= 3").toArrow()
    out = np.zeros(1 << FEATURE_BITS)
    out[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return out


def _matrix(texts: DataFrame, features: np.ndarray) -> np.ndarray:
    """Which of a few features each text has, a row per text."""
    column = np.full(1 << FEATURE_BITS, -1, np.int32)
    column[features] = np.arange(len(features))
    shared = texts.sparkSession.sparkContext.broadcast(column)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tidied(batches):
            places = [shared.value[f] for f in _features(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array([p[p >= 0] for p in places], pa.list_(pa.int32()))], ["features"])

    lists = texts.select("text").mapInArrow(read, "features array<int>").toArrow()["features"]
    out = np.zeros((len(lists), len(features)), np.float32)
    for row, places in enumerate(lists):
        out[row, places.values.to_numpy()] = 1
    return out


def fit(p: np.ndarray, u: np.ndarray, prior: float, steps: int = 300) -> np.ndarray:
    """Weights (the last one is the bias) that minimise the non-negative risk with the logistic loss.

    ``p`` and ``u`` have a row per toxic and per unlabelled text.  The risk of
    clean text is the unlabelled texts' minus ``prior`` times the toxic ones';
    where that falls below zero the classifier has begun to memorise, and the
    step goes the other way.
    """
    w = np.zeros(p.shape[1] + 1, np.float32)
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        sp, su = _sigmoid(p @ w[:-1] + w[-1]), _sigmoid(u @ w[:-1] + w[-1])
        clean = prior * np.log1p(-np.minimum(sp, 1 - 1e-6)).mean() - np.log1p(-np.minimum(su, 1 - 1e-6)).mean()
        if clean >= 0:
            gp, gu = (prior * (sp - 1) - prior * sp) / len(sp), su / len(su)
        else:
            gp, gu = prior * sp / len(sp), -su / len(su)
        g = np.append(gp @ p + gu @ u + 1e-4 * w[:-1], gp.sum() + gu.sum())
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        w -= 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w


def train(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, learn: Column, max_positive: int = 4_000, max_unlabelled: int = 12_000) -> np.ndarray | None:
    """Fit the classifier on documents for which ``learn`` holds; None without a toxic example.

    At most about ``max_positive`` toxic and ``max_unlabelled`` other texts
    are used, chosen by a hash of their ids.  The prior is the share of toxic
    ones among the labelled documents that may be learned from.
    """
    known = labels.where(learn).select(F.col("doc_id").alias("known_id"), "toxic")
    n, toxic = known.agg(F.count("toxic"), F.sum("toxic")).first()
    if not toxic:
        return None
    dice = F.pmod(F.xxhash64(F.col(doc_id)), F.lit(1_000_000)) / 1_000_000
    chosen = known.where("toxic = 1").where(F.pmod(F.xxhash64("known_id"), F.lit(1_000_000)) < 1_000_000 * max_positive / toxic)
    # About max_positive ids at most.
    chosen = F.broadcast(chosen.select("known_id").distinct())
    some = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("id"), dice.alias("dice"), learn.alias("learn"))
    positive = written(some.join(chosen, F.col("id") == F.col("known_id"), "left_semi").select("text"), "toxic-examples")
    unlabelled = written(some.where("learn").where(F.col("dice") < max_unlabelled / max(docs.count(), 1)).select("text"), "unlabelled-examples")
    n_positive, n_unlabelled = positive.count(), unlabelled.count()
    if not n_positive or not n_unlabelled:
        return None
    prior = min(max(toxic / n, 0.001), 0.9)
    features = _telling(positive, unlabelled, n_positive, n_unlabelled, prior)
    w = fit(_matrix(positive, features), _matrix(unlabelled, features), prior)
    out = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    out[features], out[-1] = w[:-1], w[-1]
    return out


def toxicity_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", learn: Column | None = None) -> DataFrame:
    """Score every whole text of ``docs``: (doc_id, score from 0 to 1; higher is likelier toxic).

    ``labels`` has doc_id and toxic (1 for confirmed toxic); ``learn`` says
    which documents the classifier may see.  Scores depend on the text alone,
    so equal texts score alike.  A NULL or empty text gets the score of no
    words at all.  Without any toxic example every score is 0.
    """
    weights = train(docs, labels, doc_id, text, F.lit(True) if learn is None else learn)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kind = docs.schema[doc_id].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in tidied(batches):
            if w is None:
                scores = np.zeros(len(batch))
            else:
                sums = [float(w[f].sum()) for f in _features(batch.column(1))]
                scores = _sigmoid(np.array(sums, np.float64) + w[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(doc_id, text).mapInArrow(score, f"doc_id {kind}, score double").withColumnRenamed("doc_id", doc_id)


def _fold(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``; a fifth of the ids, set by their checksum, is never learned from."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = toxicity_scores(docs, labels, learn=_fold("doc_id") != 0)
    return scores.select(
        "doc_id", (_fold("doc_id") == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that score 0.5 or more; rows with a NULL id stay."""
    return without_ids(docs, toxicity_scores(docs, labels, doc_id, text).where("score >= 0.5").select(doc_id), doc_id)
