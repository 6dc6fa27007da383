"""Vectorized words and shingles over Arrow text columns, for tasks that run in Python workers.

A word is a run of characters other than space and the control characters 9 to 13;
A-Z count as a-z.  Words and shingles are handled as 64-bit hashes in numpy arrays, so
no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93

_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[[32, 9, 10, 11, 12, 13]] = True
_AS_IS = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER = _AS_IS.copy()
_LOWER[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = {"up": _powers(_WORD_BASE, BLOCK_BYTES), "down": _powers(pow(_WORD_BASE, -1, 1 << 64), BLOCK_BYTES)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the word base and of its inverse; only a word longer than a block needs new ones."""
    if n <= BLOCK_BYTES:
        return _POWERS["up"][:n], _POWERS["down"][:n]
    return _powers(_WORD_BASE, n), _powers(pow(_WORD_BASE, -1, 1 << 64), n)


@dataclass
class Words:
    """Words of several texts: hash, byte span, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # words of text i are first[i]:first[i+1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together, and the n+1 offsets between them (null counts as empty)."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_words(column: pa.Array, fold_case: bool = True, breaks: np.ndarray = _IS_BREAK) -> Words:
    """All words of a text column, cut at ``breaks``; without ``fold_case``, A-Z and a-z differ."""
    letters = _LOWER if fold_case else _AS_IS
    data, offsets = text_bytes(column)
    inside = ~breaks[data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begin[edges] = inside[edges]  # a text starts a new word even if the last one ended without a break
    starts = np.flatnonzero(begin)
    stop = inside.copy()
    stop[:-1] &= ~inside[1:] | begin[1:]
    ends = np.flatnonzero(stop) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):  # by blocks of whole words, so scratch memory doesn't follow the text's length
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        high = ends[upto - 1]
        up, down = _power_tables(int(high - low))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[data[low:high]] * up, dtype=np.uint64)])
        a, b = starts[done:upto] - low, ends[done:upto] - low
        hashes[done:upto] = mix((total[b] - total[a]) * down[a])
        done = upto
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    n = np.diff(words.first)
    counts = np.where(n == 0, 0, np.maximum(n - size + 1, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    out = np.full(len(at), size, np.uint64)
    short = np.repeat(n < size, counts)
    last = np.repeat(words.first[1:], counts)[short]
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for j in range(size):
        part = padded[at + j]
        part[short] = np.where(at[short] + j < last, part[short], np.uint64(0))
        out = out * np.uint64(_ODD) + part
    return mix(out), first


def small_batches(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``text``, or a single longer row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
            yield batch.slice(row, upto - row)
            row = upto
