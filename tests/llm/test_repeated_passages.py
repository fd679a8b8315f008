"""Repeated passages on small made-up texts, compared with a search that looks at every string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.llm import repeated_passages as rp


def expected(texts: list[str | None], length: int) -> list[tuple[int, bytes, list[tuple[int, int]]]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans, start = [], None
        for i, g in enumerate([*gone, False]):
            if g and start is None:
                start = i
            if not g and start is not None:
                spans, start = [*spans, (start, i)], None
        out.append((len(d), bytes(b for b, g in zip(d, gone, strict=True) if not g), spans))
    return out


def made_up(seed: int) -> list[str | None]:
    rng = random.Random(seed)

    def letters(n: int) -> str:
        return "".join(rng.choices("abcdé ñ\n", k=n))

    passages = [letters(n) for n in (199, 200, 201, 260, 700)]
    texts = [letters(rng.randrange(0, 300)) + rng.choice(passages) + letters(rng.randrange(0, 150)) + rng.choice(passages) for _ in range(60)]
    whole = letters(400)
    return [*texts, whole, whole, whole[:210], None, None, "", "", "short", "short", "ab" * 500, "x" * 199, "x" * 201, "y" * 199, "y" * 199]


@pytest.mark.parametrize("length", [137, 200, 333])
def test_every_repeated_string_goes_and_nothing_else(spark, monkeypatch, length):
    monkeypatch.setattr(rp, "PART", 5000)
    monkeypatch.setattr(rp, "RANGE", 4000)
    texts = made_up(length)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"part": F.lit(1), "data": F.lit("x"), "ends": F.lit(2)})
    rows = {r.doc_id: (r.n_bytes, bytes(r.kept), [tuple(s) for s in r.spans]) for r in rp.repeated_passages(docs, length=length).collect()}
    assert rows == dict(enumerate(expected(texts, length)))


def test_odd_tables(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert rp.repeated_passages(empty).count() == 0
    with pytest.raises(ValueError):
        rp.repeated_passages(empty, length=100)
    text = "one passage " * 3 + "".join(random.Random(1).choices("abcdefgh", k=300))
    spark.createDataFrame([(1, text), (1, text), (None, text + "!"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = sorted(tuple(r) for r in rp.documents_without_repeats(spark, scratch).fillna(-1).collect())
    nothing, mark = (hashlib.sha256(x).hexdigest() for x in (b"", b"!"))
    assert rows == [(-1, 337, 336, 1, mark), (1, 336, 336, 1, nothing), (1, 336, 336, 1, nothing), (2, 0, 0, 0, nothing)]


def test_large_texts_are_stored_in_small_row_groups(spark):
    """A reader holds a whole row group of texts in memory, so few parts may share one."""
    lines = F.transform(F.sequence(F.lit(1), F.lit(65_000)), lambda i: F.sha2(F.concat_ws("-", "doc_id", i), 256))
    docs = spark.range(12).toDF("doc_id").coalesce(1).select("doc_id", F.array_join(lines, "").alias("text"))
    files = [f for f in rp.repeated_passages(docs).inputFiles() if "/text-parts" in f]
    groups = [pq.ParquetFile(urlparse(f).path).metadata for f in files]
    assert sum(m.num_rows for m in groups) == 12
    assert max(m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)) <= 8
