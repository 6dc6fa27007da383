"""Alignment of two tokenizers over the same text.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece model.  Both cut a text's
bytes into tokens; where tokens of both end at the same byte, they close a group, the
smallest stretch that both encode on their own.  The tokens that close a group are linked,
and the counts of linked ids over a corpus tell which id of A stands for which of B.

The ends of both are two sorted lists to be merged.  Binary searches along the diagonals of
the merge cut it into pieces of equal work, however the tokens lie, so that scratch memory
doesn't follow a text's length.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barcast.llm.encoding import WordMemory
from barcast.llm.pieces import SPACE, PieceEncoder, read_model
from barcast.llm.storage import data_table, stored
from barcast.llm.words import mix, small_batches, split_words, text_bytes

#: Ends of both tokenizers that one piece of the merge takes.
PIECE_ENDS = 1 << 16
_END = "\x01"
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: White space beyond ASCII before ASCII white space: these two form one run for the tokenizer.
_WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][\x{09}-\x{0D} ]"
_BYTE = 6


class ByteTable:
    """Byte strings by number, which are joined for many numbers at once."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, numbers: np.ndarray) -> np.ndarray:
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        return self.data[np.arange(int(lengths.sum())) + np.repeat(self.starts[numbers] - (ends - lengths), lengths)]


def byte_level_table(tokenizer: Tokenizer) -> ByteTable:
    """Bytes of each id of a byte-level BPE, whose entries show every byte as a printable character."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    entries = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return ByteTable([bytes(byte[c] for c in e) if all(c in byte for c in e) else e.encode() for e in entries])


def piece_table(path: str) -> ByteTable:
    """Bytes of each id of a SentencePiece model."""
    return ByteTable([bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else p.piece.replace(SPACE, " ").encode() for p in read_model(path).pieces])


class _UnitMemory(WordMemory):
    def _encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


class ByteLevelEncoder:
    """Encodes texts with a space before each, by way of distinct words with the white space before them.

    No token goes from a word into the white space after it, so these parts are encoded,
    and remembered, one by one.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are plain text here
        self.memory = _UnitMemory(self.tokenizer)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts together, and how many each has."""
        if pc.any(pc.match_substring_regex(column, _WIDE_SPACE)).as_py():
            found = [np.asarray(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast([f" {t}" for t in column.to_pylist()], add_special_tokens=False)]
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.fromiter(map(len, found), np.int64, len(found))
        # A space opens and a mark closes each text, so that white space and words take turns.
        column = pc.binary_join_element_wise(" ", column, _END, "")
        data = text_bytes(column)[0]
        words, spaces = split_words(column, fold_case=False, breaks=_WHITE), split_words(column, fold_case=False, breaks=~_WHITE)
        last = np.zeros(len(words.hashes), np.int64)
        last[words.first[1:] - 1] = 1
        keys = mix(words.hashes + mix(spaces.hashes) * np.uint64(2) + last.astype(np.uint64))
        ids, counts = self.memory.encode(keys, lambda i: data[spaces.starts[i] : words.ends[i] - last[i]].tobytes().decode())
        return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[words.first])


def merge_cuts(a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two sorted lists so that every pair of parts merges on its own, ``step`` items each.

    For each diagonal of the merge, a binary search finds how many items come from ``a``.
    Items that both lists hold stay together.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), step), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = open_.copy()
        first[open_] = a[middle[open_]] <= b[diagonal[open_] - 1 - middle[open_]]
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, diagonal - low
    split = (i > 0) & (j < len(b))
    split[split] = a[i[split] - 1] == b[j[split]]
    return i, j + split


def common_ends(a: np.ndarray, b: np.ndarray, step: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two strictly rising lists of the values that both have, piece by piece of their merge."""
    i, j = merge_cuts(a, b, step)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for a0, a1, b0, b1 in zip(i[:-1], i[1:], j[:-1], j[1:]):
        _, in_a, in_b = np.intersect1d(a[a0:a1], b[b0:b1], assume_unique=True, return_indices=True)
        found.append((in_a + a0, in_b + b0))
    return tuple(np.concatenate(part) for part in zip(*found))


@dataclass
class Alignment:
    """Ids of several texts under both tokenizers, and the last token of each group in either.

    Texts without tokens, or whose tokens don't spell them, have none here.
    """

    a: np.ndarray
    b: np.ndarray
    first_a: np.ndarray  # ids of text i are a[first_a[i]:first_a[i+1]]
    first_b: np.ndarray
    last_a: np.ndarray  # groups end with a[last_a[k]] and b[last_b[k]]
    last_b: np.ndarray
    first_group: np.ndarray


def _bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


class Aligner:
    """Aligns the tokens of a byte-level BPE and a SentencePiece model, given by their files."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self.encoders = ByteLevelEncoder(byte_level_path), PieceEncoder(piece_path)
        self.tables = byte_level_table(self.encoders[0].tokenizer), piece_table(piece_path)
        most = max(len(t.lengths) for t in self.tables)
        self.shown = ByteTable([b"%d%c" % (i, mark) for mark in b",|;" for i in range(most)])
        self.most = most

    def align(self, column: pa.Array) -> Alignment:
        column = pc.fill_null(column, "")
        want = np.diff(text_bytes(column)[1])
        fits = want > 0
        want = want + 1
        spelled = text_bytes(pc.binary_join_element_wise(" ", column, ""))[0]
        tokens = []
        for encoder, table in zip(self.encoders, self.tables):
            ids, counts = encoder.encode(column)
            fits &= np.diff(_bounds(table.lengths[ids])[_bounds(counts)]) == want
            tokens.append((ids, counts))
        for k in range(2):  # texts of the right length remain; now every byte must agree
            ids, counts = tokens[k]
            found = self.tables[k].join(ids[np.repeat(fits, counts)])
            wrong = _bounds(found != spelled[np.repeat(fits, want)])
            agrees = np.diff(wrong[_bounds(want * fits)]) == 0
            fits &= agrees
        (a, n_a), (b, n_b) = ((ids[np.repeat(fits, counts)].astype(np.int64), counts * fits) for ids, counts in tokens)
        last_a, last_b = common_ends(np.cumsum(self.tables[0].lengths[a]), np.cumsum(self.tables[1].lengths[b]))
        first_a, first_b = _bounds(n_a), _bounds(n_b)
        return Alignment(a, b, first_a, first_b, last_a, last_b, np.searchsorted(last_a, first_a))

    def written(self, found: Alignment) -> list[bytes]:
        """Every text's groups as ``a1,a2|b1;a3|b2,b3``."""
        group_a = np.searchsorted(found.last_a, np.arange(len(found.a)))
        group_b = np.searchsorted(found.last_b, np.arange(len(found.b)))
        marked = np.empty(len(found.a) + len(found.b), np.int64)
        mark = np.zeros(len(found.a), np.int64)
        mark[found.last_a] = 1
        marked[np.arange(len(found.a)) + _bounds(np.diff(found.last_b, prepend=-1))[group_a]] = found.a + mark * self.most
        mark = np.zeros(len(found.b), np.int64)
        mark[found.last_b] = 2
        marked[np.arange(len(found.b)) + found.last_a[group_b] + 1] = found.b + mark * self.most
        text = self.shown.join(marked).tobytes()
        ends = _bounds(self.shown.lengths[marked])[found.first_a + found.first_b].tolist()
        return [text[a : b - 1] if a < b else b"" for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def _aligner(byte_level_path: str, piece_path: str) -> Aligner:
    """One for all tasks of a Python worker."""
    return Aligner(byte_level_path, piece_path)


_Batches = Iterator[pa.RecordBatch]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values.astype(np.int32))


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """``doc_id, a_ids, b_ids, a_ends, b_ends`` for each row, from its whole text.

    ``a_ends[k]`` and ``b_ends[k]`` count the ids up to the end of group k.  Null and empty
    texts, and those that either tokenizer doesn't spell byte by byte, have empty lists.
    """

    def align(batches: _Batches) -> _Batches:
        for batch in small_batches(batches, "text"):
            t = _aligner(byte_level_path, piece_path).align(batch.column("text"))
            groups = np.diff(t.first_group)
            ends = [last + 1 - np.repeat(first[:-1], groups) for last, first in ((t.last_a, t.first_a), (t.last_b, t.first_b))]
            lists = [_lists(t.a, t.first_a), _lists(t.b, t.first_b), *(_lists(e, t.first_group) for e in ends)]
            yield pa.record_batch([batch.column("doc_id"), *lists], ["doc_id", "a_ids", "b_ids", "a_ends", "b_ends"])

    return docs.select("doc_id", "text").mapInArrow(align, "doc_id long, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>")


def _linker(byte_level_path: str, piece_path: str) -> Callable[[_Batches], _Batches]:
    """Numbers of each text, and its distinct links ``a * 2^32 + b`` with how often each stands in it."""

    def link(batches: _Batches) -> _Batches:
        aligner = _aligner(byte_level_path, piece_path)
        for batch in small_batches(batches, "text"):
            t = aligner.align(batch.column("text"))
            groups = np.diff(t.first_group)
            pairs = t.a[t.last_a] << 32 | t.b[t.last_b]
            text = np.repeat(np.arange(len(groups)), groups)
            order = np.lexsort((pairs, text))
            new = np.ones(len(pairs), bool)
            new[1:] = (np.diff(pairs[order]) != 0) | (np.diff(text[order]) != 0)
            at = np.flatnonzero(new)
            bounds = np.searchsorted(text[order][at], np.arange(len(groups) + 1)).astype(np.int32)
            times = np.diff(np.append(at, len(pairs)))
            digests = [hashlib.sha256(g).hexdigest() if g else "" for g in aligner.written(t)]
            counts = [pa.array(c, pa.int64()) for c in (np.diff(t.first_a), np.diff(t.first_b), groups)]
            lists = [pa.ListArray.from_arrays(bounds, pairs[order][at]), pa.ListArray.from_arrays(bounds, times.astype(np.int32))]
            yield pa.record_batch([batch.column("doc_id"), *counts, pa.array(digests, pa.string()), *lists], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    return link


def _totals(batches: _Batches) -> _Batches:
    """Links of a task's texts added up, so that only one row for each pair of ids leaves the task."""
    pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        both = np.concatenate([pairs, batch.column("pairs").flatten().to_numpy()])
        n = np.concatenate([times, batch.column("times").flatten().to_numpy()])
        pairs, at = np.unique(both, return_inverse=True)
        times = np.bincount(at, n, len(pairs)).astype(np.int64)
    yield pa.record_batch({"pair": pairs, "n": times})


def linked_ids(links: DataFrame) -> DataFrame:
    """``pair, n, best``: how often two ids are linked, and whether no other id of A is linked with that of B more often."""
    counts = links.select("pairs", "times").mapInArrow(_totals, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    b = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")
    most = counts.groupBy(b).agg(F.max("n").alias("most"))
    return counts.withColumn("b", b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _counter(counts) -> Callable[[_Batches], _Batches]:
    def count(batches: _Batches) -> _Batches:
        pairs, n, best = counts.value
        for batch in batches:
            lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            at = np.searchsorted(pairs, lists.flatten().to_numpy())
            ends = _bounds(pc.list_value_length(lists).to_numpy())
            sums = [np.diff(_bounds(times * column[at])[ends]).astype(np.int64) for column in (best, n)]
            kept = [batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")]
            yield pa.record_batch([*kept, kept[-1], *sums, batch.column("groups_sha256")], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return count


def compare_tokenizers(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """For each row, how its text's tokens under both tokenizers meet.

    ``n_a, n_b`` count the tokens, ``n_groups`` the groups and ``n_links`` the linked tokens;
    ``count_sum`` adds up how often each link's two ids are linked in the whole table, and
    ``n_best`` counts links to the id of A that is linked most often with that of B.
    ``groups_sha256`` is a digest of the ids in their groups.  Rows without tokens have
    zeros and an empty digest.
    """
    links = stored(docs.select("doc_id", "text").mapInArrow(_linker(byte_level_path, piece_path), "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>"), "token-links")
    # Of two ids that end together, one's bytes end with the other's.  So there are never more
    # such pairs than the bytes of both vocabularies, about 600,000 for 80,000 ids.
    found = linked_ids(links).orderBy("pair").toArrow()
    counts = docs.sparkSession.sparkContext.broadcast(tuple(found.column(c).to_numpy() for c in ("pair", "n", "best")))
    return links.mapInArrow(_counter(counts), "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def aligned_documents(spark, data_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokenizer meet in each document."""
    return compare_tokenizers(data_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
