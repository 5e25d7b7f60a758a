"""Minimal perfect hashing of 64-bit keys with numpy.

Each level hashes the keys left over into a bit array and settles those that
have a bit to themselves; a key's number is the count of set bits before its
own. That count is stored for every 64 bits, so a lookup reads one word and one
count per level, in constant expected time. Bits and counts take about five bits a key.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from curio.llm.words import mix

#: Bits per remaining key on each level.
SPARSITY = 2


class Numbering(NamedTuple):
    """The levels' bit arrays one after another as 64-bit words, the set bits before each word, and the levels' sizes in bits."""

    words: np.ndarray
    before: np.ndarray
    sizes: np.ndarray


def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level * 0x9E3779B97F4A7C15 + 1) & (2**64 - 1))
    return (mix(keys ^ mix(np.array([seed]))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> Numbering:
    """Number distinct keys."""
    levels = []
    while len(keys):
        size = -(-len(keys) * SPARSITY // 64) * 64
        at = _bits(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    words = np.packbits(np.concatenate([np.zeros(0, bool), *levels]), bitorder="little").view("<u8")
    counts = np.bitwise_count(words).astype(np.int64)
    return Numbering(words, np.cumsum(counts) - counts, np.array([len(level) for level in levels], np.int64))


def find(numbering: Numbering, keys: np.ndarray) -> np.ndarray:
    """Each key's number from 0 to n - 1; a key not in the set gets -1 or another key's number."""
    numbers = np.full(len(keys), -1, np.int64)
    left, start = np.arange(len(keys)), 0
    for level, size in enumerate(numbering.sizes.tolist()):
        at = start + _bits(keys[left], level, size)
        word, bit = numbering.words[at >> 6], (at & 63).astype(np.uint64)
        hit = (word >> bit & np.uint64(1)).astype(bool)
        lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        numbers[left[hit]] = (numbering.before[at >> 6] + lower)[hit]
        left, start = left[~hit], start + size
    return numbers
