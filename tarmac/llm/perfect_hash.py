"""Minimal perfect hash over 128-bit keys, built and probed with vector operations.

Level by level, the keys not placed yet are hashed into a bit array of twice their number; a key that
is alone on its bit keeps it, the others go on to the next level. A key's slot is the number of set
bits before its own, so ``n`` keys take the slots ``0 .. n-1`` and the structure costs about five bits
a key. A key outside the set may land on a slot too: callers store a fingerprint per slot.
"""

from __future__ import annotations

import numpy as np

_LEVEL = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _bits(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        salt = np.uint64(level + 1) * _LEVEL
        return mix(mix(a + salt) ^ b) % np.uint64(size)


def build(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(sizes, words, ranks)`` for the distinct keys ``(a[i], b[i])``: each level's number of bits,
    all levels' bits in 64-bit words, and the set bits before each word."""
    sizes, words = [], []
    while len(a):
        size = -(-2 * len(a) // 64) * 64
        at = _bits(a, b, len(sizes), size)
        alone = np.bincount(at, minlength=size)[at] == 1
        bits = np.zeros(size, np.uint8)
        bits[at[alone]] = 1
        sizes.append(size)
        words.append(np.packbits(bits, bitorder="little").view(np.uint64))
        a, b = a[~alone], b[~alone]
    joined = np.concatenate(words) if words else np.zeros(0, np.uint64)
    ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(joined), dtype=np.int64)])
    return np.array(sizes, np.int64), joined, ranks


def slots(index: tuple[np.ndarray, np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The slot of each key, or -1 where no level has a bit for it."""
    sizes, words, ranks = index
    found, left, first = np.full(len(a), -1, np.int64), np.arange(len(a)), 0
    for level, size in enumerate(sizes.tolist()):
        if not len(left):
            break
        at = _bits(a[left], b[left], level, size)
        word, bit = (at >> np.uint64(6)).astype(np.int64) + first, at & np.uint64(63)
        here = (words[word] >> bit) & np.uint64(1) == 1
        word, bit = word[here], bit[here]
        below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        found[left[here]] = ranks[word] + np.bitwise_count(below)
        left, first = left[~here], first + size // 64
    return found
