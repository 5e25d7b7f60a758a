"""Arrow-vectorised word splitting and hashing inside Python tasks.

A word is a run of characters other than space and the control characters
tab to carriage return; null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time inside a task, which bounds the task's memory.
SLICE_BYTES = 8_000_000


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive row ranges of about ``limit`` bytes of text each (one row at least)."""
    return ranges(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), limit)


def ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive row ranges whose sizes add up to ``limit`` at most (one row at least)."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(offsets, words): the words of text i are words[offsets[i]:offsets[i + 1]]."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    words, offsets = lists.flatten(), np.asarray(lists.offsets).astype(np.int64)
    offsets = offsets - offsets[0]
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not filled.all():  # a text without words splits into one empty string
        offsets = np.concatenate([[0], np.cumsum(filled)])[offsets]
        words = words.filter(pa.array(filled))
    return offsets, words


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, the same in every task; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = np.asarray(coded.dictionary.to_pylist(), dtype=object)
    hashed = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    return hashed[np.asarray(coded.indices)] if len(words) else np.zeros(0, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return mix(total)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions starts[i], starts[i] + 1, ... (lengths[i] of them) for every i in turn."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
