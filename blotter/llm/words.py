"""Vectorised word and shingle hashes of many texts at once.

Texts are joined into one UTF-8 buffer; words are found with a 256-entry byte
table and hashed with prefix sums of a polynomial, so that no Python code runs
per word.  A hash depends on the word's bytes alone, never on its position or
on the texts around it.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Words end at ASCII white space; everything else belongs to a word.
SPACED_WORDS = ~SPACE

#: Words are runs of ASCII letters and digits and of any non-ASCII characters.
PLAIN_WORDS = np.zeros(256, bool)
PLAIN_WORDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPAN = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _SPAN), _powers(_INVERSE, _SPAN)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of ``data`` from ``starts`` to ``ends``, which are in order."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _SPAN, "right")))
        part = data[first : ends[j - 1]]
        up, down = (_UP, _DOWN) if len(part) <= _SPAN else (_powers(_BASE, len(part)), _powers(_INVERSE, len(part)))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTER[part] * up[: len(part)], out=sums[1:])
        at = starts[i:j] - first
        out[i:j] = (sums[ends[i:j] - first] - sums[at]) * down[at]
        i = j
    return mix(out)


class Words:
    """The words of some texts: ``hashes`` of all words and ``bounds``, where text i's words lie."""

    def __init__(self, texts: Sequence[str | None], letters: np.ndarray = SPACED_WORDS, lower: bool = True):
        parts = [(t or "").encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[1:] = letters[data]
        step = np.diff(inside)
        self.starts = np.flatnonzero(step == 1)
        self.ends = np.flatnonzero(step == -1)
        self.data = _LOWER[data] if lower else data
        self.text_ends = np.cumsum(np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts)))
        self.bounds = np.concatenate([[0], np.searchsorted(self.starts, self.text_ends)])
        self.hashes = hash_words(self.data, self.starts, self.ends)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.hashes[a:b] for a, b in zip(self.bounds[:-1], self.bounds[1:], strict=True))


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words, in order; with fewer words, of the whole sequence; without words, none."""
    k = min(k, len(words))
    if not k:
        return words
    out = words[: len(words) - k + 1]
    for j in range(1, k):
        out = out * _BASE + words[j : len(words) - k + 1 + j]
        out = out ^ (out >> np.uint64(32))
    return mix(out + np.uint64(k))


def chunked(texts: Sequence[str | None], size: int = 1 << 20) -> Iterator[tuple[int, Sequence[str | None]]]:
    """Cut a list of texts into pieces of about ``size`` characters; yields (first index, texts)."""
    start = total = 0
    for i, t in enumerate(texts):
        total += len(t or "")
        if total >= size:
            yield start, texts[start : i + 1]
            start, total = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def prefix_hashes(words: Words, n: int) -> np.ndarray:
    """Hashes of the first ``n`` bytes of every word."""
    return hash_words(words.data, words.starts, np.minimum(words.ends, words.starts + n))


def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass batches on; after the last one, give unused memory back to the system.

    A worker process lives on after its task, and what it holds is missing elsewhere.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
