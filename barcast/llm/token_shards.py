"""Token ids of a corpus in shards, each a wavelet matrix.

A wavelet matrix keeps a sequence of ids as one bit-plane for each bit of an id, every
plane stably sorted by the bits above it.  With running counts of set bits it reads any
token, counts an id in any prefix and finds its k-th occurrence without unpacking the
shard.  Shards are rows of a Parquet table, one compressed value each, so that any store
that Spark writes to can hold them and a failed task leaves nothing half-written.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barcast.llm.encoding import WordMemory
from barcast.llm.storage import data_table, new_path
from barcast.llm.words import small_batches, split_words, text_bytes

#: A shard ends with the document that brings it to this many tokens.
SHARD_TOKENS = 1 << 20
END_ID = 1
_MAGIC = b"WMX1"
_RANK_BYTES = 64


class WaveletMatrix:
    """A sequence of non-negative ids as bit-planes, highest bit first."""

    def __init__(self, length: int, planes: list[np.ndarray], zeros: list[int]):
        self.length, self.planes, self.zeros = length, planes, zeros
        # Set bits before each block of _RANK_BYTES bytes.
        self.ranks = [np.concatenate([[0], np.cumsum(np.bitwise_count(np.pad(p, (0, -len(p) % _RANK_BYTES))).reshape(-1, _RANK_BYTES).sum(1, dtype=np.int64))]) for p in planes]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, zeros = [], []
        ids = ids.astype(np.min_scalar_type(int(ids.max(initial=0))))
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (ids >> bit) & 1 == 1
            planes.append(np.packbits(ones))
            zeros.append(len(ids) - int(ones.sum()))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes, zeros)

    def _rank1(self, level: int, at: int) -> int:
        plane, block = self.planes[level], at // (8 * _RANK_BYTES)
        part = np.unpackbits(plane[block * _RANK_BYTES : at // 8 + 1])[: at - block * 8 * _RANK_BYTES]
        return int(self.ranks[level][block]) + int(part.sum())

    def _down(self, level: int, one: int, at: int) -> int:
        rank = self._rank1(level, at)
        return self.zeros[level] + rank if one else at - rank

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[at // 8]) >> (7 - at % 8) & 1
            value = value << 1 | one
            at = self._down(level, one, at)
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        low, high = 0, end
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            one = token >> (len(self.planes) - 1 - level) & 1
            low, high = self._down(level, one, low), self._down(level, one, high)
        return low, high

    def rank(self, token: int, end: int) -> int:
        """How often an id stands before position ``end``."""
        low, high = self._range(token, end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """Position of an id's k-th occurrence, counted from 0."""
        low, high = self._range(token, self.length)
        if not 0 <= k < high - low:
            raise IndexError(f"id {token} has no occurrence {k}")
        at = low + k
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            wanted = at - self.zeros[level] if one else at
            ranks = self.ranks[level] if one else np.arange(len(self.ranks[level])) * 8 * _RANK_BYTES - self.ranks[level]
            block = int(np.searchsorted(ranks, wanted, side="right")) - 1
            bits = np.unpackbits(self.planes[level][block * _RANK_BYTES : (block + 1) * _RANK_BYTES])
            at = block * 8 * _RANK_BYTES + int(np.flatnonzero(bits == one)[wanted - ranks[block]])
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.min_scalar_type((1 << len(self.planes)) - 1)
        values = np.zeros(self.length, kind)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            before = np.empty_like(values)
            before[~ones] = values[:zeros]
            before[ones] = values[zeros:] | kind.type(1 << bit)
            values = before
        return values


def pack_shard(ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """One compressed value with a shard's ids and the number of ids of each document."""
    matrix = WaveletMatrix.of(ids)
    head = struct.pack("<4sQII", _MAGIC, matrix.length, len(matrix.planes), len(lengths))
    parts = [head, np.asarray(matrix.zeros, "<u8").tobytes(), lengths.astype("<u4").tobytes(), *(p.tobytes() for p in matrix.planes)]
    return zstandard.compress(b"".join(parts), 1)


def unpack_shard(data: bytes) -> tuple[WaveletMatrix, np.ndarray]:
    """The wavelet matrix of a shard and its documents' numbers of ids."""
    raw = zstandard.decompress(data)
    magic, length, levels, documents = struct.unpack_from("<4sQII", raw)
    if magic != _MAGIC:
        raise ValueError("not a token shard")
    at = struct.calcsize("<4sQII")
    zeros = np.frombuffer(raw, "<u8", levels, at).tolist()
    lengths = np.frombuffer(raw, "<u4", documents, at + 8 * levels)
    at, size = at + 8 * levels + 4 * documents, (length + 7) // 8
    return WaveletMatrix(length, [np.frombuffer(raw, np.uint8, size, at + i * size) for i in range(levels)], zeros), lengths


@lru_cache(maxsize=1)
def _memory(path: str) -> WordMemory:
    """One memory for all tasks of a Python worker."""
    return WordMemory(Tokenizer.from_file(path), mark="0")


def encode_words(memory: WordMemory, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts together, and how many each has, if no token of the tokenizer spans white space."""
    words, data = split_words(column, fold_case=False), text_bytes(column)[0]
    ids, counts = memory.encode(words.hashes, lambda i: data[words.starts[i] : words.ends[i]].tobytes().decode())
    return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[words.first])


def _writer(path: str, end_id: int, shard_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, number = _memory(path), 0
        doc_ids, lengths, ids, size = [], [], [], 0

        def shard() -> pa.RecordBatch:
            every = np.concatenate(lengths)
            row = {"number": number, "doc_ids": pa.concat_arrays(doc_ids).to_pylist(), "n_tokens": size, "data": pack_shard(np.concatenate(ids), every)}
            return pa.RecordBatch.from_pylist([row], pa.schema([("number", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("data", pa.binary())]))

        for batch in small_batches(batches, "text"):
            tokens, counts = encode_words(memory, batch.column("text"))
            tokens = np.insert(tokens, np.cumsum(counts), end_id)
            doc_ids.append(batch.column("doc_id"))
            lengths.append(counts + 1)
            ids.append(tokens.astype(np.uint32))
            size += len(tokens)
            if size >= shard_tokens:
                yield shard()
                doc_ids, lengths, ids, size, number = [], [], [], 0, number + 1
        if doc_ids:
            yield shard()

    return write


def write_token_shards(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text and write its ids, closed by ``end_id``, as shards in ascending doc_id order.

    A null text has the end id alone; null doc_ids come first, and rows with the same doc_id
    are ordered by their text's hash.  Each task encodes one range of doc_ids, so ``part``, then
    ``number`` give the shards' order.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    shards = keyed.drop("tie").mapInArrow(_writer(tokenizer_path, end_id, shard_tokens), "number int, doc_ids array<long>, n_tokens long, data binary")
    shards.select(F.spark_partition_id().alias("part"), "*").write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, data in zip(*(batch.column(c) for c in ("start", "doc_ids", "data"))):
            matrix, lengths = unpack_shard(data.as_py())
            ids, ends = matrix.ids().astype("<u4"), np.cumsum(lengths, dtype=np.int64)
            sums = [zlib.crc32(ids[end - n : end]) for end, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.record_batch({"doc_id": doc_ids.values, "start": start.as_py() + ends - lengths, "n_tokens": lengths.astype(np.int64), "ids_crc32": pa.array(sums, pa.int64())})


def read_token_shards(spark, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, all from the shards themselves."""
    shards = spark.read.parquet(path)
    # Running totals: one row for each write task, then within each task's shards.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    earlier = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("n_tokens")
    starts = shards.select("part", "number", earlier.alias("earlier")).join(parts, "part").select("part", "number", (F.col("before") + F.col("earlier")).alias("start"))
    return shards.join(starts, ["part", "number"]).select("start", "doc_ids", "data").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_shards(spark, data_dir: str) -> DataFrame:
    """Write the corpus as token shards and return each document's place and checksum, read back."""
    path = new_path(spark, "token-shards")
    write_token_shards(data_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_token_shards(spark, path)
