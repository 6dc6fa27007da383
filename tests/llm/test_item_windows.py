"""Fingerprints of item-sized windows: a plain computation, the radius, and copies with edits."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from barcast.llm import benchmark_overlap, item_windows
from barcast.llm.words import split_words


def plain_fingerprint(hashes):
    return sum(1 << bit for bit in range(64) if 2 * sum(int(h) >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("size", [1, 2, 9, 28, 300])
def test_fingerprints_equal_a_plain_count_of_bits(size, monkeypatch):
    monkeypatch.setattr(item_windows, "_CHUNK", 7)
    hashes = np.random.default_rng(size).integers(0, 1 << 64, 400, np.uint64)
    starts = np.arange(0, len(hashes) - size + 1, 5)
    got = item_windows.fingerprints(hashes, starts, size)
    want = [plain_fingerprint(hashes[a : a + size]) for a in starts]
    bits = {tuple(np.unpackbits(np.array([g]).view(np.uint8))) for g in got}
    assert len(got) == len(want) and len(bits) == len(set(want))
    distance = [[(x ^ y).bit_count() for y in want[:10]] for x in want[:10]]
    assert np.bitwise_count(got[:10, None] ^ got[None, :10]).tolist() == distance


def test_every_window_within_the_radius_is_found():
    rng, vocabulary = random.Random(4), [f"w{i}" for i in range(40)]
    items, texts = ([" ".join(rng.choices(vocabulary, k=n)) for n in lengths] for lengths in ([0, 1, 3, 14, 14, 30, 31], [0, 1, 2, 40, 500]))
    texts.append("x " + items[3] + " y " + items[5])
    own, theirs = split_words(pa.array(items)), split_words(pa.array(texts))
    want = set()
    for i, length in enumerate(np.diff(own.first)):
        size = item_windows.window_size(int(length))
        for t, n in enumerate(np.diff(theirs.first)):
            for place in range(0, n - size + 1, max(1, size // 3)):
                for offset in range(length - size + 1):
                    a, b = (x.hashes[x.first[j] + k : x.first[j] + k + size] for x, j, k in ((own, i, offset), (theirs, t, place)))
                    if (plain_fingerprint(a) ^ plain_fingerprint(b)).bit_count() <= item_windows.RADIUS:
                        want.add((t, i, place - offset))
    assert {tuple(x) for x in item_windows.near_windows(theirs, item_windows.window_tables(own)).tolist()} == want
    assert (5, 3, 1) in want and (5, 5, 16) in want


def test_windows_alone_find_nearly_all_edited_copies():
    rng, vocabulary = random.Random(8), [f"word{i}" for i in range(3000)]
    items = [rng.choices(vocabulary, k=rng.randint(12, 150)) for _ in range(200)]
    texts = []
    for item in items * 3:
        copy = list(item)
        for _ in range(max(1, len(copy) // 25)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
        texts.append(" ".join([*rng.choices(vocabulary, k=rng.randint(0, 50)), *copy, *rng.choices(vocabulary, k=30)]))
    column = pa.array(texts)
    index = benchmark_overlap.index_items(list(range(200)), [" ".join(x) for x in items])
    held = [(t, t % 200) for t, found in enumerate(benchmark_overlap.match_items(column, index)) if t % 200 in found]
    near = {(t, i) for t, i, _ in item_windows.near_windows(split_words(column), index.windows).tolist()}
    assert len(held) > 300 and sum(x in near for x in held) >= 0.97 * len(held)
