"""Words of texts as 64-bit codes, so that runs of words can be compared as numbers."""

from __future__ import annotations

import numpy as np
import xxhash

#: Most distinct words whose codes are kept; beyond it the memory starts anew.
KEPT_WORDS = 100_000
_ODD = np.random.default_rng(7).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordCodes(dict):
    """The code of each word, worked out when it is first seen."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > KEPT_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word).to_bytes(8, "little")
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint64)


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """One code for every run of ``size`` words; none if there are fewer words."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = codes[:n] * _ODD[0]
    for i in range(1, size):
        mixed += codes[i : i + n] * _ODD[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD[-1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def repeated_words(codes: np.ndarray, size: int) -> int:
    """How many words lie in runs of ``size`` words that occur twice or more."""
    runs = windows(codes, size)
    if len(runs) < 2:
        return 0
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(runs, twice))
    change = np.zeros(len(codes) + 1, np.int64)
    change[at] += 1
    np.add.at(change, at + size, -1)
    return int((np.cumsum(change)[:-1] > 0).sum())
