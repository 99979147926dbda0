"""A minimal perfect hash: n known keys go to the numbers 0 to n - 1, one each."""

from __future__ import annotations

import numpy as np

from staffcast.llm.words import mix


class PerfectHash:
    """Numbers distinct 64-bit keys without gaps; lookups are verified against the keys.

    Keys alone in their place of a first bit table take it; the others try the next,
    smaller table with another hash, until none is left. A key's number is the count of
    taken places before its own.
    """

    def __init__(self, keys: np.ndarray, spare: float = 2.0):
        distinct = left = np.unique(np.asarray(keys, np.uint64))
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        taken = 0
        while len(left):
            size = int(spare * len(left))
            places = self._place(left, len(self.tables), size)
            alone = np.bincount(places, minlength=size) == 1
            self.tables.append((alone, taken + np.cumsum(alone) - alone))
            taken += int(alone.sum())
            left = left[~alone[places]]
        self.keys = np.empty(taken, np.uint64)
        self.keys[self._numbers(distinct)] = distinct

    def __len__(self) -> int:
        return len(self.keys)

    @staticmethod
    def _place(keys: np.ndarray, table: int, size: int) -> np.ndarray:
        return (mix(mix(keys) + np.uint64(table)) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for number, (alone, before) in enumerate(self.tables):
            places = self._place(keys[open_], number, len(alone))
            here = alone[places]
            found[open_[here]] = before[places[here]]
            open_ = open_[~here]
        return found

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was not given at the start raises KeyError."""
        keys = np.asarray(keys, np.uint64)
        found = self._numbers(keys)
        if len(keys) and ((found < 0).any() or (self.keys[found] != keys).any()):
            raise KeyError("a key is not in the table")
        return found
