"""Encoding of many texts with the tokenizers library through a memory of distinct words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Words remembered before the memory is emptied, about 60 bytes each.
KNOWN_WORDS = 1_500_000
_TOGETHER = 500


class WordMemory:
    """Ids of words that a tokenizer encodes independently of their neighbours.

    A corpus repeats most of its words, so each distinct one is encoded once and then
    looked up by its hash.  Several words go in together: either
    the tokenizer makes one unit of each, or a ``mark`` that has an id of its own stands between them.
    """

    def __init__(self, tokenizer, mark: str | None = None):
        self.tokenizer, self.mark = tokenizer, mark
        self.mark_id = tokenizer.encode(mark, add_special_tokens=False).ids[0] if mark else None
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> list[list[int]]:
        out: list[list[int]] = [[]] * len(words)
        fit = [i for i, w in enumerate(words) if not self.mark or self.mark not in w]
        apart = [i for i, w in enumerate(words) if self.mark and self.mark in w]
        groups = [fit[i : i + _TOGETHER] for i in range(0, len(fit), _TOGETHER)]
        between = f" {self.mark} " if self.mark else ""
        joined = [between.join(words[i] for i in group) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = found.ids
            if self.mark:
                ends = [*np.flatnonzero(np.asarray(ids) == self.mark_id).tolist(), len(ids)]
            else:
                units = np.asarray(found.word_ids)
                ends = [*(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(ids)]
            if len(ends) != len(group):
                apart += group
                continue
            low = 0
            for i, end in zip(group, ends):
                out[i], low = ids[low:end], end + bool(self.mark)
        for i, found in zip(apart, self.tokenizer.encode_batch_fast([words[i] for i in apart], add_special_tokens=False)):
            out[i] = found.ids
        return out

    def encode(self, hashes: np.ndarray, word: Callable[[int], str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words together, and how many each has; ``word(i)`` gives the text of the i-th."""
        keys, sample, each = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool) if not len(self.keys) else self.keys[np.minimum(at, len(self.keys) - 1)] != keys
        if new.any():
            found = self._encode([word(i) for i in sample[new].tolist()])
            counts = np.fromiter(map(len, found), np.int64, len(found))
            first = len(self.tokens) + np.cumsum(counts) - counts
            self.tokens = np.concatenate([self.tokens, np.fromiter((t for ids in found for t in ids), np.uint32, int(counts.sum()))])
            self.first, self.counts = np.insert(self.first, at[new], first), np.insert(self.counts, at[new], counts)
            self.keys = np.insert(self.keys, at[new], keys[new])
            at = np.searchsorted(self.keys, keys)
        at = at[each]
        counts = self.counts[at]
        ends = np.cumsum(counts)
        place = np.arange(int(counts.sum())) + np.repeat(self.first[at] - (ends - counts), counts)
        return self.tokens[place], counts
