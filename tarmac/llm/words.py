"""Words of many texts as one array of hashes.

A word is a run of characters other than ASCII white space. Each distinct word is hashed once by a
worker; the arrays then serve n-grams, shingles and windows without a loop over words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tarmac.llm.perfect_hash import mix
from tarmac.llm.worker_memory import hold

#: Distinct words a worker remembers (about 120 bytes each).
MEMORY = 250_000


def hash64(word: bytes) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(word)


class WordTable(dict):
    """Word to number, by ``number(word)`` on first sight."""

    def __init__(self, number: Callable[[bytes], int] = hash64):
        super().__init__()
        self._number = number

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMORY:
            self.clear()
        value = self[word] = self._number(word)
        return value

    def flat(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All words' numbers in one array, and the number of words of each text."""
        hold(self, self.clear)
        words = [text.encode().split() if text else [] for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        look = self.__getitem__
        return np.fromiter((look(w) for some in words for w in some), np.uint64, int(sizes.sum())), sizes


def windows(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` consecutive words of one text, and where each begins."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(words) - n + 1
    with np.errstate(over="ignore"):
        value = words[:last]
        for k in range(1, n):
            value = mix(value) + words[k:last + k]
        value = mix(value)
    starts = np.flatnonzero(owner[:last] == owner[n - 1:])
    return value[starts], starts
