"""SimHash fingerprints of item-sized windows, and a search for all within a Hamming radius.

Items are fingerprinted at every offset and documents a third of a window apart, so any
place where a document repeats an item lines a window up with one of the item's.  A
fingerprint has four blocks of 16 bits.  If two differ in up to RADIUS bits, one block
differs in one bit at most, so tables of all one-bit changes of each block miss none.
"""

from __future__ import annotations

import numpy as np

from barcast.llm.words import Words

RADIUS = 7
#: An item is at least this many windows long, so that some of them leave out an edit.
ITEM_WINDOWS = 1.5
_BLOCKS, _VALUES = 4, 1 << 16
_CHANGES = np.r_[0, 1 << np.arange(16)]
#: Windows fingerprinted at once.
_CHUNK = 100_000

WindowTables = dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]


def window_size(length: int) -> int:
    """Windows for items of ``length`` words; sizes grow by half, so few differ."""
    size = 1
    while (larger := size + max(1, size // 2)) * ITEM_WINDOWS <= length:
        size = larger
    return size


def fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` words from each start (ascending): a bit is set if most of their hashes have it.

    Bits are counted in lanes of 64-bit running sums, each wide enough for ``size``.  The
    difference of two sums then holds all counts of a window, even after an overflow.
    """
    lane = next(bits for bits in (8, 16, 32) if size < 1 << bits)
    mask = np.uint64(sum(1 << i for i in range(0, 64, lane)))
    out = np.empty(len(starts), np.uint64)
    for low in range(0, len(starts), _CHUNK):
        at = starts[low : low + _CHUNK]
        part = hashes[at[0] : at[-1] + size]
        at = at - at[0]
        counts, total = np.empty((len(at), lane), np.uint64), np.zeros(len(part) + 1, np.uint64)
        for shift in range(lane):
            np.cumsum((part >> np.uint64(shift)) & mask, out=total[1:])
            counts[:, shift] = total[at + size] - total[at]
        out[low : low + len(at)] = np.packbits(counts.view(f"u{lane // 8}") > size // 2, axis=1).view(np.uint64).ravel()
    return out


def _block(prints: np.ndarray, block: int) -> np.ndarray:
    return (prints >> np.uint64(16 * block)).astype(np.uint16).astype(np.int64)


def window_tables(words: Words) -> WindowTables:
    """By window size: the items' fingerprints, items and offsets, and for each block the windows near each value."""
    by_size: dict[int, list[int]] = {}
    for item, length in enumerate(np.diff(words.first)):
        if length:
            by_size.setdefault(window_size(int(length)), []).append(item)
    tables = {}
    for size, items in by_size.items():
        counts = np.diff(words.first)[items] - size + 1
        item = np.repeat(items, counts)
        offset = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
        prints = fingerprints(words.hashes, words.first[item] + offset, size)
        near = []
        for block in range(_BLOCKS):
            values = (_block(prints, block)[:, None] ^ _CHANGES).ravel()
            order = np.argsort(values, kind="stable")
            near.append((np.searchsorted(values[order], np.arange(_VALUES + 1)), (order // len(_CHANGES)).astype(np.int32)))
        tables[size] = (prints, item, offset, near)
    return tables


def near_windows(words: Words, tables: WindowTables) -> np.ndarray:
    """Distinct (text, item, first word) where a text's window is within RADIUS of an item's."""
    n = np.diff(words.first)
    text = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(text)) - words.first[text]
    left = n[text] - place
    found = [np.zeros((0, 3), np.int64)]
    for size, (prints, item, offset, near) in tables.items():
        starts = np.flatnonzero((place % max(1, size // 3) == 0) & (left >= size))
        own = fingerprints(words.hashes, starts, size)
        for block, (edges, entries) in enumerate(near):
            value = _block(own, block)
            count = edges[value + 1] - edges[value]
            at = np.repeat(np.arange(len(own)), count)
            entry = entries[np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + edges[value[at]]]
            close = np.bitwise_count(own[at] ^ prints[entry]) <= RADIUS
            at, entry = starts[at[close]], entry[close]
            found.append(np.stack([text[at], item[entry], place[at] - offset[entry]], 1))
    return np.unique(np.concatenate(found), axis=0)
