"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments where no pre-token can reach across.  Each
document keeps its segments' lengths and a tree of token counts over them, with
the sum of two nodes above both.  An edit re-encodes the segments it touches
and, where the edited text no longer ends at such a cut, the ones next to it;
then only the sums above those segments change.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.token_files import encoder

#: Characters after which a segment ends at the next cut.
SEGMENT = 512
#: A space between two other characters: the space begins a new pre-token.
CUT = re.compile(r"(?<=\S) (?=\S)")


def cuts(text: str) -> list[int]:
    """The lengths of a text's segments; at least one."""
    ends, at = [], 0
    while len(text) - at > SEGMENT and (found := CUT.search(text, at + SEGMENT)):
        ends.append(found.start() - at)
        at = found.start()
    return [*ends, len(text) - at]


def tree(counts: list[int]) -> list[int]:
    """A binary tree of sums as an array: node i is over 2i and 2i + 1, and the last half are the counts."""
    size = 1 << (len(counts) - 1).bit_length()
    out = [0] * size + counts + [0] * (size - len(counts))
    for i in range(size - 1, 0, -1):
        out[i] = out[2 * i] + out[2 * i + 1]
    return out


def edit(text: str, lengths: list[int], sums: list[int], start: int, stop: int, new: str) -> tuple[str, int, int, str]:
    """Apply one edit to a text and its segment lengths; returns (text, first, last, region to encode).

    The region's text becomes segment ``first``; the others up to ``last`` become empty.
    """
    ends = np.cumsum(lengths)
    first = min(int(np.searchsorted(ends, start, "right")), len(lengths) - 1)
    last = max(first, min(int(np.searchsorted(ends, stop, "left")), len(lengths) - 1))
    text = text[:start] + new + text[stop:]
    grown = len(new) - (stop - start)
    low, high = int(ends[first]) - lengths[first], int(ends[last]) + grown
    while first > 0 and not CUT.match(text, low):
        first -= 1
        low -= lengths[first]
    while last < len(lengths) - 1 and not CUT.match(text, high):
        last += 1
        high += lengths[last]
    lengths[first : last + 1] = [high - low] + [0] * (last - first)
    return text, first, last, text[low:high]


def _add(sums: list[int], leaf: int, count: int) -> None:
    node = len(sums) // 2 + leaf
    change = count - sums[node]
    while node and change:
        sums[node] += change
        node //= 2


def with_token_tree(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``segments`` (their lengths) and ``token_tree``; its second entry is the text's count.

    A NULL text has one empty segment and no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, trees = [], []
            for i in range(0, len(batch), 200):
                parts = []
                for t in batch.column(text).slice(i, 200).to_pylist():
                    sizes = cuts(t or "")
                    ends = np.cumsum(sizes)
                    lengths.append(sizes)
                    parts.append([(t or "")[e - n : e] for e, n in zip(ends, sizes, strict=True)])
                counts = iter([len(x) for x in encoder(tokenizer).encode([p for ps in parts for p in ps])])
                trees += [tree([next(counts) for _ in ps]) for ps in parts]
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths, kind), pa.array(trees, kind)], [*batch.schema.names, "segments", "token_tree"])

    kept = docs.drop("segments", "token_tree")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(count, f"{fields}, segments array<long>, token_tree array<long>")


def recounted(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", edits: str = "edits") -> DataFrame:
    """Apply each document's edits to its text and token tree.

    ``edits`` is an array of (start, stop, new) in characters of the text
    before any edit; edits must not overlap, and an empty or NULL array
    changes nothing.  Returns (doc_id, text, segments, token_tree,
    n_tokens_before, n_tokens, n_chars_encoded).
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(0, len(batch), 200):
                some = batch.slice(i, 200).to_pylist()
                todo = []
                for row in some:
                    body, before, encoded = row["text"] or "", row["token_tree"][1], {}
                    for e in sorted(row["edits"] or [], key=lambda e: -e["start"]):
                        body, first, last, region = edit(body, row["segments"], row["token_tree"], e["start"], e["stop"], e["new"] or "")
                        encoded.update({leaf: "" for leaf in range(first, last + 1)} | {first: region})
                    todo += [(row["token_tree"], leaf, region) for leaf, region in encoded.items()]
                    rows.append([row["doc_id"], body, row["segments"], row["token_tree"], before, sum(map(len, encoded.values()))])
                for (sums, leaf, _), ids in zip(todo, encoder(tokenizer).encode([t[2] for t in todo]), strict=True):
                    _add(sums, leaf, len(ids))
            values = [[r[0], r[1], r[2], r[3], r[4], r[3][1], r[5]] for r in rows]
            whole, lists = pa.int64(), pa.list_(pa.int64())
            kinds = [batch.schema[0].type, pa.string(), lists, lists, whole, whole, whole]
            yield pa.RecordBatch.from_arrays([pa.array([v[j] for v in values], k) for j, k in enumerate(kinds)], names)

    names = ["doc_id", "text", "segments", "token_tree", "n_tokens_before", "n_tokens", "n_chars_encoded"]
    kind = docs.schema[doc_id].dataType.simpleString()
    given = docs.select(*[docs[c].alias(n) for c, n in ((doc_id, "doc_id"), (text, "text"), (edits, "edits"), ("segments", "segments"), ("token_tree", "token_tree"))])
    return given.mapInArrow(
        apply,
        f"doc_id {kind}, text string, segments array<long>, token_tree array<long>, n_tokens_before long, n_tokens long, n_chars_encoded long",
    ).withColumnRenamed("doc_id", doc_id)


def default_tokenizer() -> str:
    """byte_bpe_50k.json in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
