"""Words of a text and their 64-bit hashes, computed inside tasks.

A word is a run of characters other than the six ASCII white-space characters; only A to Z
are lower-cased. Both rules are what ``bytes`` methods do to UTF-8, so texts are handled as
bytes.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Words remembered per worker before the memory starts afresh.
REMEMBERED = 1 << 19


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordHashes(dict):
    """Word to 64-bit hash, remembered up to a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finishing step of a common 64-bit mixer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs = mixed(runs + hashes[i:i + len(runs)] + np.uint64(0x9E3779B97F4A7C15))
    return np.unique(runs)
