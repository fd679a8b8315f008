"""Periodic runs in small made-up texts, compared with a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm.periodic_runs import find_runs, periodic_runs, run_report


def expected(words: list, least: int = 8) -> list[tuple[int, int, int]]:
    """All maximal runs as (start, end, smallest period)."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(2 * q, least):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((a, b, q) for (a, b), q in found.items())


def line(seed: int) -> list[int]:
    """Letters with planted repetitions, also of strings that repeat within themselves."""
    rng = random.Random(seed)
    alphabet = rng.choice([2, 2, 3, 5, 50])
    out: list[int] = []
    while len(out) < 700:
        unit = rng.choices(range(alphabet), k=rng.randrange(1, 150))
        if rng.random() < 0.5:
            inner = unit[: rng.randrange(1, 9)]
            unit = (inner * 100)[: rng.randrange(20, 160)] + unit[: rng.choice([0, 0, 1, 20])]
        times = rng.choice([1, 2, 2, 3, 5])
        out += (unit * times)[: len(unit) * times + rng.choice([0, 0, -1, -3])] + unit[: rng.choice([0, 1, 10])]
    return out


@pytest.mark.parametrize("block", range(8))
def test_all_runs_are_found(block):
    values = np.random.default_rng(1).integers(0, 1 << 63, 60).astype(np.uint64)
    for seed in range(block * 25, block * 25 + 25):
        words = line(seed)
        found = find_runs(values[words], len(words))
        assert [tuple(r) for r in found.tolist()] == expected(words), seed


def test_runs_of_documents(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{x}" for x in line(seed)[: rng.randrange(1, 700)]) for seed in range(40)]
    texts += [None, "", " \n\t ", "one", "A a " * 5 + "A", "A a " * 6, "é ñ\n" * 30, "x " * 40000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"runs": F.lit(1), "n_words": F.lit("x")})
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = sorted((a, b - a, q) for a, b, q in expected(words, 12))
        gone = {j for a, n, q in runs for j in range(a + q, a + n)}
        assert [tuple(r) for r in rows[i].runs] == runs and rows[i].n_words == len(words)
        assert rows[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in gone)
    assert [tuple(r) for r in rows[len(texts) - 1].runs] == [(0, 40000, 1)] and rows[len(texts) - 1].collapsed == "x"


def test_report(spark):
    docs = spark.createDataFrame([(1, "a b c " * 5 + "d"), (2, None)], "doc_id long, text string")
    nothing, some, left = (hashlib.sha256(x).hexdigest() for x in (b"", b"0,15,3\n", b"a b c d"))
    assert sorted(tuple(r) for r in run_report(docs).collect()) == [(1, 1, 0, 15, 3, 5000, some, left), (2, 0, None, None, None, None, nothing, nothing)]
    assert run_report(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs, least=3)
