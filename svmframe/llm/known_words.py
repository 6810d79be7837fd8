"""Token ids of words that a worker has met before.

Tokenizers split a text into words that don't influence one another, so each distinct word is
encoded once and its ids are copied from then on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from svmframe.llm.common import BYTE_VALUES, Hasher

#: Words remembered before a worker starts anew.
REMEMBERED = 1_000_000


class KnownWords:
    """``learn`` gets distinct words as bytes and returns all their ids in a row and the number of ids of each."""

    def __init__(self, learn: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], remembered: int = REMEMBERED):
        self.learn, self.remembered = learn, remembered
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # ascending hashes
        self.number = np.zeros(0, np.int64)  # of the word with that hash
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _add(self, keys: np.ndarray, words: list[bytes]) -> None:
        ids, counts = self.learn(words)
        number = len(self.starts) - 1 + np.arange(len(keys))
        at = np.searchsorted(self.keys, keys)
        self.keys, self.number = np.insert(self.keys, at, keys), np.insert(self.number, at, number)
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(counts)]
        self.ids = np.r_[self.ids, ids.astype(np.int32)]

    def encode(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words ``raw[start:end]`` in a row, and the number of ids of each word."""
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        if len(self.keys) > self.remembered:
            self._forget()
        keys, first, which = np.unique(Hasher(BYTE_VALUES[raw]).of(start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        fresh = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        fresh[inside] = self.keys[at[inside]] != keys[inside]
        if fresh.any():
            data = raw.tobytes()
            self._add(keys[fresh], [data[a:b] for a, b in zip(start[first[fresh]].tolist(), end[first[fresh]].tolist(), strict=True)])
            at = np.searchsorted(self.keys, keys)
        number = self.number[at][which]
        begin = self.starts[number]
        length = self.starts[number + 1] - begin
        done = np.r_[0, np.cumsum(length)]
        return self.ids[np.arange(done[-1]) + np.repeat(begin - done[:-1], length)], length
