"""Packing of a corpus into training sequences of equal length and similar attention cost.

A sequence's cost is the work of a transformer layer on it: linear in its tokens, plus
quadratic in the length of each document inside it, as tokens attend only within their
own document.  Documents are placed from the longest to the shortest, each into the
cheapest sequence with room for it, so that no device waits long for another.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barcast.llm.encoding import WordMemory
from barcast.llm.storage import data_table
from barcast.llm.token_shards import END_ID, encode_words
from barcast.llm.words import small_batches

SEQUENCE_TOKENS = 2048
#: Sequences are filled together from documents of about this many tokens.
GROUP_TOKENS = 1 << 20
#: Width of the model's hidden layer, which sets how much attention weighs beside the rest.
MODEL_WIDTH = 2048

_PIECE = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


def attention_cost(tokens, width: int = MODEL_WIDTH):
    """Cost of ``tokens`` that attend to each other, in units of one token's projections.

    A layer of width w takes about 24 w^2 operations for each token and 4 w n^2 for the
    attention among n of them.
    """
    return tokens + tokens * tokens / (6.0 * width)


def sequence_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths that hold exactly ``tokens``: full sequences, and one for each power of two in the rest."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def balance(lengths: np.ndarray, capacity: int, width: int = MODEL_WIDTH) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of at most ``capacity`` tokens: ``(piece, start in it, length, sequence, offset)``.

    Every sequence is filled to its last token.  A piece is cut only if no sequence has
    room for all of it; what doesn't fit waits for its turn by length.
    """
    sizes = np.asarray(sequence_lengths(int(lengths.sum()), capacity), np.int64)
    free, cost, placed = sizes.copy(), np.zeros(len(sizes)), []
    waiting = [(-n, i, 0) for i, n in enumerate(lengths.tolist()) if n]
    heapify(waiting)
    while waiting:
        n, piece, start = heappop(waiting)
        n = -n
        at = int(np.where(free >= n, cost, np.inf).argmin())
        if free[at] < n:
            at = int(free.argmax())
            heappush(waiting, (int(free[at]) - n, piece, start + int(free[at])))
            n = int(free[at])
        placed.append((piece, start, n, at, int(sizes[at] - free[at])))
        free[at] -= n
        cost[at] += attention_cost(n, width)
    return placed


class _Group:
    """Ends of documents that wait to be packed together."""

    def __init__(self):
        self.doc_ids, self.starts, self.doc_tokens, self.ids, self.tokens = [], [], [], [], 0

    def add(self, doc_id: int | None, start: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(start)
        self.doc_tokens.append(start + len(ids))
        self.ids.append(ids)
        self.tokens += len(ids)


def _rows(doc_ids: list, starts: list, doc_tokens: list, sequences: list, offsets: list, ids: list[np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array(c, pa.int64()) for c in (doc_ids, starts, doc_tokens, sequences, offsets)]
    names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.record_batch([*columns, pa.array([i.tobytes() for i in ids], pa.binary())], names)


@lru_cache(maxsize=1)
def _memory(path: str) -> WordMemory:
    """One memory for all tasks of a Python worker."""
    return WordMemory(Tokenizer.from_file(path), mark="0")


def _packer(path: str, capacity: int, end_id: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, group = _memory(path), _Group()
        sequence = TaskContext.get().partitionId() << 40

        def packed() -> pa.RecordBatch:
            placed = balance(np.fromiter(map(len, group.ids), np.int64, len(group.ids)), capacity, width)
            return _rows(
                [group.doc_ids[p] for p, *_ in placed], [group.starts[p] + s for p, s, *_ in placed], [group.doc_tokens[p] for p, *_ in placed],
                [sequence + q for *_, q, _ in placed], [o for *_, o in placed], [group.ids[p][s : s + n] for p, s, n, *_ in placed],
            )

        for batch in small_batches(batches, "text"):
            ids, counts = encode_words(memory, batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            ends = np.cumsum(counts + 1)
            for doc_id, end, n in zip(batch.column("doc_id").to_pylist(), ends.tolist(), (counts + 1).tolist()):
                whole = n - n % capacity
                if whole:  # these fill sequences of their own
                    starts, k = list(range(0, whole, capacity)), whole // capacity
                    pieces = [ids[end - n + s : end - n + s + capacity] for s in starts]
                    yield _rows([doc_id] * k, starts, [n] * k, list(range(sequence, sequence + k)), [0] * k, pieces)
                    sequence += k
                if n > whole:
                    group.add(doc_id, whole, ids[end - n + whole : end])
            if group.tokens >= GROUP_TOKENS:
                yield packed()
                sequence += group.tokens // capacity + capacity.bit_length()
                group = _Group()
        if group.tokens:
            yield packed()

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, width: int = MODEL_WIDTH) -> DataFrame:
    """Pieces ``doc_id, start, doc_tokens, sequence_id, offset, ids`` of sequences without padding.

    Each text is encoded whole and closed by ``end_id``; a null or empty text has that id
    alone.  A document longer than a sequence first fills sequences of its own, and its end
    is packed with other documents.  Sequences have ``capacity`` tokens, but a few of each
    task have a smaller power of two.  ``ids`` are little-endian unsigned 32-bit integers,
    ``start`` is a piece's place in its document and ``offset`` that in its sequence.
    Rows with equal or null doc_ids are documents of their own.

    Every task packs the rows that it reads, in groups of bounded size, so nothing is shuffled.
    """
    return docs.select("doc_id", "text").mapInArrow(_packer(tokenizer_path, capacity, end_id, width), _PIECE)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Place, length and checksum of every piece of the corpus packed into sequences of 2,048 tokens."""
    pieces = pack_documents(data_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
