"""Fingerprints of word sequences.

Words are runs of bytes other than the six ASCII white-space characters.  Equal sequences have
equal 64-bit fingerprints; different ones practically never.
"""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` consecutive words, from the hashes of the words."""
    count = max(0, len(hashes) - size + 1)
    runs = np.zeros(count, np.uint64)
    for place in range(size):
        runs *= _MIX
        runs += hashes[place:place + count]
    runs ^= runs >> np.uint64(31)
    runs *= _MIX
    runs ^= runs >> np.uint64(29)
    return runs
