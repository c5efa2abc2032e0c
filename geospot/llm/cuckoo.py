"""A cuckoo filter: a compact set that may take strangers for members, and forgets on request."""

from __future__ import annotations

import numpy as np

from geospot.llm.words import scramble

SLOTS = 4
KICKS = 500


class CuckooFilter:
    """Holds a 16-bit fingerprint of each 64-bit key in one of two buckets of four."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of these distinct keys, as large as it must be."""
        buckets = 1 << max(1, int(len(keys) / SLOTS / 0.85)).bit_length()
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if all(made.insert(key) for key in keys):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints (never 0) and both buckets; either bucket gives the other one."""
        marks = (keys >> np.uint64(48)) | np.uint64(1)
        first = keys & np.uint64(len(self.table) - 1)
        return marks.astype(np.uint16), first, first ^ self._step(marks)

    def _step(self, marks: np.ndarray) -> np.ndarray:
        return scramble(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(1)

    def insert(self, key: int) -> bool:
        """False if the filter is too full; it has then lost a fingerprint."""
        marks, *places = self._places(np.array([key], np.uint64))
        mark = marks[0]
        for (place,) in places:
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return True
        for kick in range(KICKS):
            slot = kick % SLOTS
            mark, self.table[place, slot] = self.table[place, slot], mark
            place = place ^ self._step(np.array([mark]))[0]
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return True
        return False

    def delete(self, key: int) -> bool:
        """Forget a key that was inserted."""
        marks, *places = self._places(np.array([key], np.uint64))
        for (place,) in places:
            held = np.flatnonzero(self.table[place] == marks[0])
            if len(held):
                self.table[place, held[0]] = 0
                return True
        return False
