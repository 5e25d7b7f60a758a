"""Find stretches of text that repeat themselves with a fixed period.

A run is a stretch of words that equals itself shifted by its period, at least
twice as long as that, and can't be made longer. Every run contains a Lyndon
word (one smaller than all its own endings) of the period's length, which is
also the longest Lyndon word at its place, under the words' order or under the
reverse. So both orders' Lyndon arrays name all roots, and each root is
extended to both sides while the words a period apart are equal.

The Lyndon arrays come from the first phase of Baier's suffix sorting, which
refines groups of suffixes from the greatest to the least: what a group's
suffixes share when its turn comes is their longest Lyndon word.

A run's words all lie in windows of half the least run length that occur twice
in the text, so only the stretches that such windows cover are looked at.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.llm.words import mix, slices, split_words, window_hashes

#: Fewest words of a run.
MIN_WORDS = 12

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_array(letters: list[int]) -> array:
    """The length of the longest Lyndon word that starts at each position."""
    places: dict[int, list[int]] = {}
    for at, letter in enumerate(letters):
        places.setdefault(letter, []).append(at)
    # Groups of suffixes that begin alike; below[g] is the next smaller group and above[g] the next greater one.
    members = [places[letter] for letter in sorted(places)]
    numbers = {letter: g for g, letter in enumerate(sorted(places))}
    group, length = [numbers[letter] for letter in letters], [1] * len(members)
    below, above = [*range(-1, len(members) - 1)], [*range(1, len(members) + 1)]
    result, smaller, done = (array("q", bytes(8 * len(letters))) for _ in range(3))
    current = len(members) - 1
    while current >= 0:
        size, followed = length[current], {}
        for at in members[current]:
            if group[at] != current:  # it has moved to a greater group
                continue
            result[at], done[at] = size, 1
            # The nearest suffix before this one in a smaller group.
            before = at - 1
            while before >= 0 and done[before]:
                before = smaller[before]
            smaller[at] = before
            if before >= 0:
                followed[before] = followed.get(before, 0) + 1
        # Such suffixes go on with this group's word, as often as they were found, and move above their old groups.
        moved: dict[tuple[int, int], list[int]] = {}
        for at, times in followed.items():
            moved.setdefault((times, group[at]), []).append(at)
        for times, old in sorted(moved, reverse=True):
            new, suffixes = len(members), moved[times, old]
            members.append(suffixes)
            length.append(length[old] + times * size)
            below.append(old)
            above.append(above[old])
            below[above[old]], above[old] = new, new
            for at in suffixes:
                group[at] = new
        current = below[current]
    return result


def _equal(words: bytes, one: int, other: int, most: int, step: int) -> int:
    """How many words from ``one`` on equal those from ``other`` on, ``most`` at most; step -1 looks backwards."""
    found, width = 0, 1
    while width and found < most:
        width = min(width, most - found)
        spans = [(at + found, at + found + width) if step > 0 else (at - found - width + 1, at - found + 1) for at in (one, other)]
        if words[4 * spans[0][0] : 4 * spans[0][1]] == words[4 * spans[1][0] : 4 * spans[1][1]]:
            found, width = found + width, 2 * width
        elif width == 1:
            break
        else:  # the difference lies within; go on in halves
            most, width = found + width - 1, width // 2
    return found


def runs_of(letters: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then by period."""
    words, n, found = letters.astype("<i4").tobytes(), len(letters), set()
    for ordered in (letters, -letters):
        periods = np.frombuffer(lyndon_array(ordered.tolist()), np.int64)
        starts, ends = np.arange(n), np.arange(n) + periods
        # A root with a run goes on by at least one word on one side.
        onward = (ends < n) & (letters[np.minimum(ends, n - 1)] == letters)
        back = (starts > 0) & (letters[starts - 1] == letters[ends - 1])
        reached: dict[int, int] = {}
        for at in np.flatnonzero(onward | back).tolist():
            period = int(periods[at])
            if at + period <= reached.get(period, 0):  # inside the last stretch with this period
                continue
            end = at + period + _equal(words, at, at + period, n - at - period, 1)
            start = at - _equal(words, at - 1, at + period - 1, at, -1)
            reached[period] = end
            if end - start >= max(MIN_WORDS, 2 * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeated_stretches(letters: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """(text, start, end) of the stretches of words that can hold a run."""
    half = MIN_WORDS // 2
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(text[: max(0, len(text) - half + 1)] == text[half - 1 :])
    keys = window_hashes(letters.astype(np.uint64), half)[starts] ^ mix(text[starts].astype(np.uint64))
    order = np.argsort(keys)
    again = keys[order][1:] == keys[order][:-1]
    twice = starts[order[np.append(again, False)[: len(order)] | np.append(False, again)[: len(order)]]]
    steps = np.bincount(twice, minlength=len(text) + half + 1) - np.bincount(twice + half, minlength=len(text) + half + 1)
    covered = np.cumsum(steps)[: len(text)] > 0
    # Stretches also end where a text does.
    place = np.where(covered, text, -1)
    cuts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1], [True]])) if len(place) else np.zeros(1, int)
    return [(int(place[a]), a, b) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True) if covered[a] and b - a >= MIN_WORDS]


def add_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    runs lists (start, length, period) in words, by start and then by period.
    collapsed is the text with only the first period of each run left, its words
    joined by single spaces. Null texts have no words. Existing columns of these
    names are replaced.
    """
    docs = docs.drop("runs", "collapsed")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                rows = batch.slice(part.start, part.stop - part.start)
                offsets, words = split_words(rows["text"])
                letters = np.asarray(words.dictionary_encode().indices).astype(np.int64)
                found, counts = [], np.zeros(len(rows), np.int64)
                drops = np.zeros(len(words) + 1, np.int64)
                for text, stretches in groupby(_repeated_stretches(letters, offsets), lambda s: s[0]):
                    for _, first, end in stretches:
                        for start, length, period in runs_of(letters[first:end]):
                            found.append((first + start - int(offsets[text]), length, period))
                            counts[text] += 1
                            drops[first + start + period] += 1
                            drops[first + start + length] -= 1
                kept = np.cumsum(drops)[:-1] == 0
                ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
                collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept))), " ")
                fields = pa.StructArray.from_arrays([pa.array([run[k] for run in found], pa.int64()) for k in range(3)], names=["start", "length", "period"])
                runs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), fields)
                yield pa.RecordBatch.from_arrays([*rows.columns, runs, collapsed], names=[*rows.schema.names, "runs", "collapsed"])

    return docs.mapInArrow(search, ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes), f"runs {_RUNS}", "collapsed string"]))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    longest = F.expr("array_min(transform(runs, r -> named_struct('less', -r.length, 'start', r.start, 'period', r.period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = add_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
