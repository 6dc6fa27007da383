"""A bidirectional FM-index over a list of words, searched for many words at once.

The words stand in one text, each between delimiters.  An interval of suffix ranks stands
for all places of a string.  It is kept in two orders, by what follows and by what precedes
a place, so that a string can grow at either end.  All steps are numpy operations over the
strings of all searches together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BLOCK = 64


def _sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Start of each rotation of ``text`` in the order of their first ``depth`` symbols, by doubling."""
    rank, known = text.astype(np.int64), 1
    while True:
        key = rank * (int(rank.max(initial=0)) + 1) + np.roll(rank, -known)
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(new)
        rank[order] = new
        known *= 2
        if known >= depth or new[-1] == len(text) - 1:
            return order


class _Ranks:
    """The symbol before each rotation, with counts of each symbol up to every 64th."""

    def __init__(self, before: np.ndarray, symbols: int):
        self.blocks = np.pad(before, (0, _BLOCK - len(before) % _BLOCK), constant_values=symbols).reshape(-1, _BLOCK)
        each = np.bincount(np.repeat(np.arange(len(self.blocks)), _BLOCK) * (symbols + 1) + self.blocks.ravel(), minlength=len(self.blocks) * (symbols + 1))
        smaller = np.cumsum(each.reshape(-1, symbols + 1), axis=1)
        table = np.concatenate([np.zeros((1, symbols + 1), np.int64), np.cumsum(smaller, axis=0)])[:-1]
        self.smaller = np.pad(table, ((0, 0), (1, 0))).astype(np.int32)  # [block, s]: symbols below s before the block

    def count(self, at: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols below ``symbol``, and equal to it, among the first ``at``."""
        block, inside = at // _BLOCK, np.arange(_BLOCK) < (at % _BLOCK)[:, None]
        part = self.blocks[block]
        low = self.smaller[block, symbol]
        below = low + ((part < symbol[:, None]) & inside).sum(1)
        return below, self.smaller[block, symbol + 1] - low + ((part == symbol[:, None]) & inside).sum(1)


@dataclass
class Found:
    """Intervals of strings: ranks by what follows, by what precedes, and the number of places."""

    query: np.ndarray
    at: np.ndarray  # next position of the query's word in the direction of growth
    low: np.ndarray
    low_back: np.ndarray
    size: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> Found:
        return Found(self.query[rows], self.at[rows], self.low[rows], self.low_back[rows], self.size[rows])


def _together(parts: list[Found]) -> Found:
    return Found(*(np.concatenate([getattr(p, c) for p in parts]) for c in ("query", "at", "low", "low_back", "size")))


class WordIndex:
    """Finds the words that differ from given ones by one inserted, deleted or replaced character."""

    def __init__(self, words: list[str]):
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        letters, text = np.unique(codes, return_inverse=True)  # 0 is the delimiter
        self.symbols = len(letters)
        text = text.astype(np.int32)
        stops = np.flatnonzero(text == 0)
        self.starts, self.lengths = np.concatenate([[0], stops[:-1] + 1]), np.diff(stops, prepend=-1) - 1
        self.text = text
        depth = int(self.lengths.max()) + 4
        order, back = _sorted_rotations(text, depth), _sorted_rotations(text[::-1], depth)
        self.sides = _Ranks(text[order - 1], self.symbols), _Ranks(text[::-1][back - 1], self.symbols)
        self.first = np.searchsorted(np.sort(text), np.arange(self.symbols + 1))
        # The word after each rotation's leading delimiter.
        self.word = (np.searchsorted(stops, order) + 1) % len(words)

    def _grow(self, found: Found, symbol: np.ndarray, right: bool) -> Found:
        """Add a symbol at one end of every string and keep those that still have a place."""
        low, other = (found.low_back, found.low) if right else (found.low, found.low_back)
        below, equal = self.sides[right].count(low, symbol)
        below_end, equal_end = self.sides[right].count(low + found.size, symbol)
        low, other, size = self.first[symbol] + equal, other + below_end - below, equal_end - equal
        grown = Found(found.query, found.at, other if right else low, low if right else other, size)
        return grown[size > 0]

    def _letter(self, found: Found, right: bool) -> np.ndarray:
        """The query's letter at ``at`` from the word's start (or end, to the left); the delimiter beyond the word."""
        n = self.lengths[found.query]
        at = np.minimum(found.at, n)
        return self.text[self.starts[found.query] + (at if right else n - 1 - at)] * (found.at < n)

    def _next_letters(self, found: Found, right: bool) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``found`` beside each letter that may stand next to it (all letters if it has many places)."""
        many = found.size > self.symbols
        rows = np.flatnonzero(~many)
        sizes = found.size[rows]
        low = (found.low_back if right else found.low)[rows]
        at = np.arange(int(sizes.sum())) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        seen = np.unique(np.repeat(rows, sizes) * self.symbols + self.sides[right].blocks.ravel()[at])
        every = (np.flatnonzero(many)[:, None] * self.symbols + np.arange(self.symbols)).ravel()
        row, letter = np.divmod(np.concatenate([seen, every]), self.symbols)
        return row[letter > 0], letter[letter > 0]

    def near(self, query: np.ndarray, exact: np.ndarray, shorter: np.ndarray, right: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, word)`` that differ by one character outside the query's exact part.

        Queries are numbers of words in the index.  The exact part, the first ``exact``
        letters (the last ones unless ``right``), is matched from its inner end to the
        delimiter.  Then the string grows across the rest, with the one difference tried at
        each place.  With ``shorter``, words with one letter less are found, else those of
        the same length or one more.  A pair may be found more than once.
        """
        inner = Found(query, exact - 1, *np.zeros((3, len(query)), np.int64))
        symbol = self._letter(inner, right)
        low = self.first[symbol]
        found = Found(query, exact - 2, low, low, self.first[symbol + 1] - low)
        rest = np.zeros(int(query.max(initial=0)) + 1, np.int64)
        rest[query] = exact
        cuts = np.zeros(len(rest), bool)
        cuts[query] = shorter
        ready = []
        while len(found.query):
            done = found.at < 0  # the delimiter closes the exact part
            symbol = np.where(done, 0, self._letter(Found(found.query, np.maximum(found.at, 0), *[found.size] * 3), right))
            found.at = found.at - 1
            found = self._grow(found, symbol, not right)
            ready.append(found[found.at < -1])
            found = found[found.at >= -1]
        found = _together(ready) if ready else found
        found.at = rest[found.query]
        changed = []
        while len(found.query):
            inside = found.at < self.lengths[found.query]
            cut = found[inside & cuts[found.query]]
            changed.append(Found(cut.query, cut.at + 1, cut.low, cut.low_back, cut.size))
            whole = found[~cuts[found.query]]
            row, letter = self._next_letters(whole, right)
            own = self._letter(whole, right)[row]
            more = whole[row]
            changed.append(self._grow(more, letter, right))  # one letter more
            other = (own > 0) & (letter != own)
            replaced = more[other]
            replaced.at = replaced.at + 1
            changed.append(self._grow(replaced, letter[other], right))
            found = found[inside]
            symbol = self._letter(found, right)
            found.at = found.at + 1
            found = self._grow(found, symbol, right)
        found, pairs = _together(changed) if changed else found, []
        while len(found.query):
            last = found.at >= self.lengths[found.query]
            symbol = self._letter(found, right)
            ended = self._grow(found[last], symbol[last], right)
            pairs.append((ended.query, self.word[ended.low]))
            found, symbol = found[~last], symbol[~last]
            found.at = found.at + 1
            found = self._grow(found, symbol, right)
        if not pairs:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])
