"""Drawing towards a target on small made-up texts, compared with plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.llm import target_sampling as ts


def expected(docs: dict[int, str | None], target: list[str | None], n: int, buckets: int, least: int, percent: int) -> list[tuple]:
    def grams(text: str | None) -> tuple[int, list[int]]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + k]) for k in range(1, n + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = {i: grams(t) for i, t in docs.items()}
    s, t = Counter(b for _, g in found.values() for b in g), Counter(b for x in target for b in grams(x)[1])
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets)))) for b in range(buckets)]
    rows = {}
    for i, (words, g) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in g)
        rows[i] = [words, len(g), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    enough = sorted((-r[3], i) for i, r in rows.items() if r[0] >= least)
    rank = {i: k + 1 for k, (_, i) in enumerate(enough[: percent * len(enough) // 100])}
    return [(i, *r[1:], rank.get(i)) for i, r in sorted(rows.items())]


def made_up(n: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("Ab", "é", "x9", "ñandú", "the") for b in range(40)]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(words[:: rng.choice([1, 3])], k=rng.randrange(60))) for _ in range(n)]
    return [*texts, None, "", " .,\x7f", "Z", "Long " * 5000]


@pytest.mark.parametrize(("n", "buckets", "percent"), [(1, 10_000, 10), (2, 50, 35), (3, 7, 100)])
def test_weights_and_ranks(spark, monkeypatch, n, buckets, percent):
    monkeypatch.setattr(ts, "PIECE", 500)
    docs, target = dict(enumerate(made_up(300, 1))), made_up(40, 2)
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").withColumns({c: F.lit("x") for c in ("place", "rank", "part", "n")})
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    rows = ts.drawn(table.repartition(7), wanted, percent, 20, n=n, buckets=buckets).collect()
    assert sorted((tuple(r) for r in rows), key=lambda r: r[0]) == expected(docs, target, n, buckets, 20, percent)


def test_equal_keys_of_different_words_are_told_apart(monkeypatch):
    grams = [b"%d" % (i % 90) for i in range(1000)]
    monkeypatch.setattr(ts.xxhash, "xxh64_intdigest", lambda x: len(x))
    table = ts.Interned(grams, 1 << 40)
    assert (table.bucket[table.slots] == [zlib.crc32(g) for g in grams]).all()
    assert table.count.sum() == 1000 and (table.count > 0).sum() == 90


def test_odd_tables(spark):
    some = spark.createDataFrame([(1, "a b " * 20), (1, "a b " * 20), (None, "a b " * 20), (2, None)], "doc_id long, text string")
    rows = {(r.doc_id, r.rank) for r in ts.drawn(some, some.limit(0), percent=100).collect()}
    assert rows == {(1, 1), (1, 2), (None, 3), (2, None)}
    assert ts.drawn(some.limit(0), some).count() == 0
