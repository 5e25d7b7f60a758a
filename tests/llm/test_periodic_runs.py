"""Periodic runs against a search over every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from curio.llm import periodic_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs, by trying all periods."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                length = at + period - start
                stretch = words[start : at + period]
                if length >= max(12, 2 * period) and not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                    found.append((start, length, period))
                start = at + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(pick: random.Random, letters: int) -> list[int]:
    words: list[int] = []
    while len(words) < pick.randint(5, 160):
        part = [pick.randrange(letters) for _ in range(pick.randint(1, 9))]
        words += part * pick.choice([1, 1, 2, 3, 7]) + part[: pick.randint(0, len(part))]
        if pick.random() < 0.3:
            words += words[-pick.randint(1, 40) :]
    return words


@pytest.mark.parametrize("letters", [1, 2, 3, 30])
def test_runs_match_a_search_over_all_periods(letters):
    pick = random.Random(letters)
    for _ in range(300):
        words = random_words(pick, letters)
        assert periodic_runs.runs_of(np.array(words)) == every_run(words), words


def test_lyndon_array_holds_the_longest_lyndon_words():
    pick = random.Random(9)
    for _ in range(200):
        words = random_words(pick, 3)[:60]
        longest = [max(e for e in range(i + 1, len(words) + 1) if all(words[i:e] < words[k:e] for k in range(i + 1, e))) - i for i in range(len(words))]
        assert periodic_runs.lyndon_array(words).tolist() == longest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
