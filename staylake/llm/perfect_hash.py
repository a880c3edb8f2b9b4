"""A minimal perfect hash over 128-bit keys, with an array of fingerprints beside it.

Keys are placed level by level.  On each level a key sets one bit of an array twice as
long as the keys left; keys alone on their bit stay there, the others go on to the next
level.  The number of set bits before a key's own is its slot, so n keys fill the slots
0 to n - 1 and the whole takes about four bits a key.  A key that was never placed may
lead to a slot too; the fingerprint stored there tells it apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
OTHER = np.uint64(0xD6E8FEB86659FD93)


def _places(low: np.ndarray, high: np.ndarray, level: int, bits: int) -> np.ndarray:
    mixed = (high + np.uint64(level + 1)) * ODD
    mixed = (mixed ^ (mixed >> np.uint64(32)) ^ low) * OTHER
    return (mixed ^ (mixed >> np.uint64(32))) % np.uint64(bits)


@dataclass
class PerfectHash:
    """``levels`` has the number of bits of each level, ``words`` the bits of all, ``marks`` a fingerprint per slot."""

    levels: np.ndarray
    words: np.ndarray
    marks: np.ndarray

    @classmethod
    def build(cls, low: np.ndarray, high: np.ndarray) -> PerfectHash:
        """The hash of distinct keys, given as two arrays of unsigned 64-bit halves."""
        levels, words, left_low, left_high = [], [], low, high
        while len(left_low):
            bits = -(-2 * len(left_low) // 64) * 64
            places = _places(left_low, left_high, len(levels), bits)
            alone = np.bincount(places.astype(np.int64), minlength=bits) == 1
            levels.append(bits)
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            left_low, left_high = (x[~alone[places]] for x in (left_low, left_high))
        built = cls(np.array(levels, dtype=np.int64), np.concatenate([np.zeros(0, np.uint64), *words]), np.zeros(0, np.uint64))
        built.marks = np.zeros(len(low), dtype=np.uint64)
        built.marks[built.slots(low, high)] = high
        return built

    def slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 where no level has its bit.  Others than the placed keys may get a slot too."""
        before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)
        found, left, start = np.full(len(low), -1, dtype=np.int64), np.arange(len(low)), 0
        for level, bits in enumerate(self.levels.tolist()):
            places = _places(low[left], high[left], level, bits)
            word, bit = (places >> np.uint64(6)).astype(np.int64) + start, places & np.uint64(63)
            here = (self.words[word] >> bit & np.uint64(1)).astype(bool)
            lower = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (before[word] + np.bitwise_count(lower))[here]
            left, start = left[~here], start + bits // 64
        return found

    def find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The slot of each placed key, and -1 for all others."""
        found = self.slots(low, high)
        known = found >= 0
        known[known] = self.marks[found[known]] == high[known]
        return np.where(known, found, -1)
