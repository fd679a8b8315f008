"""Token ids of a corpus in a compact binary format.

Documents lie in blocks in their given order.  A block has its own table of
token ids, the most frequent first, and stores places in that table: one byte
for the 256 most frequent ids, two for the next 65,280, and so on.  How many
bytes each value takes stands apart from the values, two bits each and four to
a control byte, so that a reader looks the lengths up in a table and decodes
whole blocks with numpy.

Blocks are rows of a Parquet table.  Spark commits them, so lost executors
leave no partial files, and any store that Spark writes can hold them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.words import hash_words, tidied
from blotter.session import fresh_path

#: The bytes that each of the four values of a control byte takes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    extra = (values >= 1 << 8).astype(np.uint8) + (values >= 1 << 16) + (values >= 1 << 24)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` stored."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(sizes) - sizes
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    out = padded[starts].astype(np.uint32)
    for j in range(1, int(sizes.max(initial=1))):
        more = np.flatnonzero(sizes > j)
        out[more] |= padded[starts[more] + j].astype(np.uint32) << np.uint32(8 * j)
    return out


#: Two white spaces in a row, or a space at the end.
_RUNS = r"[\x09-\x0D\x1C-\x1F\x{85}\p{Z}]{2}| $"


class Encoder:
    """Encodes texts as the tokenizer does, each distinct word once.

    Byte-level pre-tokens never reach across a single space, so the words
    between spaces can be encoded apart and remembered.  Texts with two white
    spaces in a row, or a space at the end, go to the tokenizer whole.

    Words are known by hashes of 64 bits, in order, which takes far less memory than
    the words themselves; with n words remembered, a word is taken for another one
    by mistake with a chance of about n / 2^64.
    """

    #: Beyond so many words, the less frequent half is forgotten.
    MOST = 1_000_000

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        # The first entry stands for no word.
        self.keys, self.ids = np.zeros(1, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.sizes, self.uses = (np.zeros(1, np.int32) for _ in range(3))

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts, one after the other, and the number of each text's."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Where the words with these hashes are, or would be."""
        order = np.argsort(keys)
        at = np.empty(len(keys), np.int64)
        at[order] = np.searchsorted(self.keys, keys[order])
        return at

    def forget(self) -> None:
        self.uses[0] = self.uses.max() + 1
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: self.MOST // 2])
        self.keys, self.uses = self.keys[kept], self.uses[kept] // 2
        self.ids = self.ids[_stretches(self.starts[kept], self.sizes[kept])]
        self.sizes = self.sizes[kept]
        self.starts = (np.cumsum(self.sizes) - self.sizes).astype(np.int32)

    def learn(self, words: list[str], keys: np.ndarray) -> None:
        """Remember the ids of new words, each with the space before it."""
        ids, sizes = [], []
        for i in range(0, len(words), 1000):
            part = words[i : i + 1000]
            found, _ = self.whole([" " + " ".join(part)])
            starts = np.flatnonzero(self.opens[found])
            if len(starts) == len(part):
                n = np.diff(np.append(starts, len(found)))
            else:
                found, n = self.whole([" " + w for w in part])
            ids.append(found)
            sizes.append(n)
        n = np.concatenate(sizes)
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.starts = np.insert(self.starts, at, (len(self.ids) + np.cumsum(n) - n)[order])
        self.sizes, self.uses = np.insert(self.sizes, at, n[order]), np.insert(self.uses, at, 0)
        self.ids = np.concatenate([self.ids, *ids])

    def encode(self, texts: pa.Array | list[str | None]) -> list[np.ndarray]:
        if not len(texts):
            return []
        if len(self.keys) > self.MOST:
            self.forget()
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        together = pc.match_substring_regex(texts, _RUNS)
        # A text that stays whole is the only word of its own, and a first one, like all words without a space before.
        words = pc.split_pattern(pc.if_else(together, "", texts), " ")
        heads = pc.if_else(together, texts, pc.list_element(words, 0))
        first = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        places = np.frombuffer(coded.dictionary.buffers()[1], np.int32)[: len(coded.dictionary) + 1].astype(np.int64)
        keys = hash_words(np.frombuffer(coded.dictionary.buffers()[2] or b"", np.uint8), places[:-1], places[1:])
        at = self.find(keys)
        new = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] != keys)
        if len(new):
            self.learn(coded.dictionary.take(pa.array(new)).to_pylist(), keys[new])
            at = self.find(keys)
        used = coded.indices.to_numpy()
        self.uses[at] += np.bincount(used, minlength=len(keys)).astype(np.int32)

        head_ids, head_sizes = self.whole(heads.to_pylist())
        starts, sizes = self.starts[at][used], self.sizes[at][used]
        starts[first], sizes[first] = len(self.ids) + np.cumsum(head_sizes) - head_sizes, head_sizes
        ids = np.concatenate([self.ids, head_ids])[_stretches(starts, sizes)]
        return np.split(ids, np.cumsum(np.add.reduceat(sizes, first))[:-1])


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all stretches, one after the other."""
    shift = (starts - (np.cumsum(sizes) - sizes)).astype(np.int32)
    out = np.repeat(shift, sizes)
    out += np.arange(len(out), dtype=np.int32)
    return out


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's own encoder, which keeps its words from task to task."""
    return Encoder(path)


def _block(docs: list, ids: list[np.ndarray]) -> tuple:
    tokens = np.concatenate(ids)
    n = np.bincount(tokens)
    ranked = np.argsort(-n, kind="stable")[: np.count_nonzero(n)]
    rank = np.empty(len(n), np.uint32)
    rank[ranked] = np.arange(len(ranked), dtype=np.uint32)
    control, data = pack(rank[tokens])
    return docs, [len(x) for x in ids], ranked.astype("<u4").tobytes(), control, data


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, order: list[str], doc_id: str = "doc_id", text: str = "text", end: int = 2, block: int = 1_000_000) -> None:
    """Encode every whole text and write the blocks to ``path``, in the order of the columns ``order``.

    ``end`` follows each document's ids.  A NULL text is empty and has that id
    only.  A block closes with the document that fills it to ``block`` ids.
    """
    kind = docs.select(doc_id).schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        code, names, held, total = encoder(tokenizer), [], [], 0

        def row(id_type: pa.DataType) -> pa.RecordBatch:
            values = _block(names, held)
            kinds = [pa.list_(id_type), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            columns = [pa.array([part]), pa.array([number]), *(pa.array([x], t) for x, t in zip(values, kinds, strict=True))]
            return pa.RecordBatch.from_arrays(columns, ["part", "number", "docs", "sizes", "ids", "control", "data"])

        for batch in tidied(batches):
            for i in range(0, len(batch), 500):
                some = batch.slice(i, 500)
                for name, ids in zip(some.column(0).to_pylist(), code.encode(some.column(1)), strict=True):
                    names.append(name)
                    held.append(np.append(ids, np.uint32(end)))
                    total += len(ids) + 1
                    if total >= block:
                        yield row(batch.schema[0].type)
                        names, held, total, number = [], [], 0, number + 1
        if held:
            yield row(batch.schema[0].type)

    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)])
    keys = [f"order_{i}" for i in range(len(order))]
    (
        kept.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("doc_id", "text")
        .mapInArrow(encode, f"part long, number long, docs array<{kind}>, sizes array<long>, ids binary, control binary, data binary")
        .write.parquet(path)
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the blocks back: (doc_id, start: ids of all documents before it, n_tokens, ids_crc32), one row per document.

    The checksum is over the document's ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["docs"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tidied(batches):
            for r in range(len(batch)):
                one = batch.slice(r, 1)
                sizes = one.column("sizes").flatten().to_numpy()
                places = unpack(one.column("control")[0].as_py(), one.column("data")[0].as_py(), int(sizes.sum()))
                ids = np.frombuffer(one.column("ids")[0].as_py(), "<u4")[places]
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends, sizes, strict=True)]
                same = [pa.array(np.repeat(one.column(c)[0].as_py(), len(sizes))) for c in ("part", "number")]
                yield pa.RecordBatch.from_arrays(
                    [*same, one.column("docs").flatten(), pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["part", "number", "doc_id", "inner", "n_tokens", "ids_crc32"],
                )

    rows = blocks.mapInArrow(decode, f"part long, number long, doc_id {kind}, inner long, n_tokens long, ids_crc32 long")
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)
    # One narrow row per task that wrote, then one per block of such a task.
    parts = blocks.select("part", total.alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    ahead = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("part", "number", F.coalesce(F.sum(total).over(inside), F.lit(0)).alias("before")).join(ahead, "part")
    return rows.join(offsets, ["part", "number"]).select("doc_id", (F.col("ahead") + F.col("before") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def token_id_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all ``documents`` in ascending doc_id order, and read the files back.

    ``tokenizer`` is a tokenizer file; the default is byte_bpe_50k.json in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    return stored_token_ids(spark.read.parquet(f"{tables_dir}/documents.parquet"), ["doc_id"], tokenizer)


def stored_token_ids(docs: DataFrame, order: list[str], tokenizer: str | None = None) -> DataFrame:
    """``docs`` written as token ids to a new folder of the session's shared one, and read back."""
    path = fresh_path(docs.sparkSession, "token-ids")
    write_token_ids(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), order)
    return read_token_ids(docs.sparkSession, path)
