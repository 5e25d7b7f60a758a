"""Pack documents into sequences of equal length with little padding.

A document longer than a sequence fills whole sequences first; what remains of
it, and every shorter document, stays in one piece. Sequences are filled one
after another by minimum bin slack: a subset-sum table over the lengths that
remain, kept as the bits of one number per step, tells which totals can be
reached, and steps back from the best total give how many pieces of each
length to take.

Only how many pieces have each length matters for that, which is a table of at
most WINDOW rows for any corpus. A choice is repeated while its pieces last, so
the whole plan is small too; the pieces then find their places by their number
among the pieces of the same length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curio.llm.words import gather, slices
from curio.session import materialize

#: Tokens of a full sequence. Shorter ones are padded to it, unless their length is a power of two.
WINDOW = 2048
#: Words whose ids a Python worker remembers between batches.
REMEMBERED_WORDS = 300_000

_PIECE = "doc_id {}, start long, length long, ids_crc32 long, doc_tokens long"


class ByteEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    The tokenizer starts a new piece at a single space between two other
    characters, so texts can be cut there.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _encode(self, parts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [array(self.width.char, one.ids).tobytes() for one in encoded]

    def _look_up(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word; None for what can't be encoded apart, a word at other white space."""
        found = [*map(self.known.get, words, repeat(b""))]
        new = [i for i, ids in enumerate(found) if ids == b""]
        alone = []
        for i in new:
            word = words[i]
            if not word or word.isspace() or word[-1].isspace() or word[word[0] == " "].isspace():
                found[i] = None
            else:
                alone.append(i)
        for i, ids in zip(alone, self._encode([words[i] for i in alone]), strict=True):
            found[i] = ids
            if len(self.known) < REMEMBERED_WORDS:
                self.known[words[i]] = ids
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): the ids of text i are ids[offsets[i]:offsets[i + 1]]; null texts have none."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        lists = pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")
        coded, ends = lists.flatten().dictionary_encode(), np.asarray(lists.offsets)
        which = np.asarray(coded.indices)
        pieces = self._look_up(coded.dictionary.to_pylist())
        joined = np.fromiter((ids is None for ids in pieces), bool, len(pieces))
        # Texts with such words, or with a null character, are encoded whole.
        whole = np.logical_or.reduceat(joined[which], ends[:-1]) | np.asarray(pc.match_substring(texts, "\0"))
        apart = np.repeat(~whole, np.diff(ends))
        n_words, pieces = len(pieces), [ids or b"" for ids in pieces]
        others = np.flatnonzero(whole)
        pieces += self._encode(texts.take(pa.array(others)).to_pylist())
        # Every text is a list of parts again: its words, or itself.
        counts = np.where(whole, 1, np.diff(ends))
        parts = np.empty(counts.sum(), np.int64)
        starts = np.cumsum(counts) - counts
        parts[np.repeat(~whole, counts)] = which[apart]
        parts[starts[others]] = n_words + np.arange(len(others))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // self.width.itemsize
        firsts = np.cumsum(lengths) - lengths
        ids = np.frombuffer(b"".join(pieces), self.width)[gather(firsts[parts], lengths[parts])]
        return np.concatenate([[0], np.cumsum(lengths[parts])])[np.append(starts, len(parts))], ids


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder for a tokenizer file, loaded once per Python worker."""
    return ByteEncoder(path)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens) of the pieces of every document, its end id included."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch["text"]):
                offsets, ids = encoder.encode(batch["text"][part])
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                tokens = np.diff(offsets) + 1
                firsts = np.cumsum(tokens) - tokens
                pieces = -(-tokens // WINDOW)
                document = np.repeat(np.arange(len(tokens)), pieces)
                start = gather(np.zeros(len(tokens), np.int64), pieces) * WINDOW
                length = np.minimum(WINDOW, tokens[document] - start)
                view, places = memoryview(ids.view(np.uint8)), 4 * (firsts[document] + start)
                sums = [zlib.crc32(view[a:b]) for a, b in zip(places.tolist(), (places + 4 * length).tolist(), strict=True)]
                columns = [batch["doc_id"][part].take(pa.array(document)), *map(pa.array, (start, length, sums, tokens[document]))]
                yield pa.record_batch(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECE.format(docs.schema["doc_id"].dataType.simpleString()))


def padding(total: int) -> int:
    """The padding of a sequence with so many tokens."""
    return 0 if total & (total - 1) == 0 else WINDOW - total


def fill_sequence(counts: dict[int, int]) -> dict[int, int]:
    """How many pieces of each length to put into one sequence, so that it needs the least padding.

    The longest piece left is always taken, so that long pieces don't remain to the end.
    """
    longest = max(counts)
    reached, steps = 1 << longest, []
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length] - (length == longest), (WINDOW - longest) // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << length * times & (1 << WINDOW + 1) - 1
            left, times = left - times, 2 * times
        if reached >> WINDOW:
            break
    full = reached >> WINDOW & 1
    total = WINDOW if full else min((total for total in range(WINDOW, 0, -1) if reached >> total & 1), key=padding)
    taken = {longest: 1}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + times
            total -= length * times
    return taken


def plan_sequences(counts: dict[int, int]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first, each, sequence, offset, pieces).

    ``pieces`` pieces, from number ``first`` among those of their length, go into
    sequences from ``sequence`` on, ``each`` to a sequence, side by side from ``offset``.
    """
    counts, used, sequence, plan = dict(counts), dict.fromkeys(counts, 0), 0, []
    while counts:
        taken = fill_sequence(counts)
        repeated, offset = min(counts[length] // each for length, each in taken.items()), 0
        for length, each in taken.items():
            plan.append((length, used[length], each, sequence, offset, repeated * each))
            used[length] += repeated * each
            counts[length] -= repeated * each
            if not counts[length]:
                del counts[length]
            offset += length * each
        sequence += repeated
    return plan


def pack(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset) of the pieces of every document.

    A document's ids are those of its text and then ``end_id``; a null text is
    empty. Documents without a doc_id are packed too, and a repeated row is
    packed again. Which of the pieces of equal length share a sequence follows
    from the order of the input's rows.
    """
    pieces = cut_documents(docs, tokenizer, end_id)
    names, types = pieces.columns, ", ".join(f"{c} {t}" for c, t in pieces.dtypes)
    # Sorted rows carry consecutive numbers in each partition, so no task needs all pieces of one length.
    pieces = pieces.withColumn("part", F.spark_partition_id()).sortWithinPartitions("length")
    pieces = materialize(pieces.withColumn("row", F.monotonically_increasing_id()))
    parts = materialize(pieces.groupBy("length", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = parts.select("length", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    numbered = pieces.join(shifts, ["length", "part"]).select(*names, (F.col("row") + F.col("shift")).alias("number"))

    # At most WINDOW rows, whatever the number of documents.
    counts = {row["length"]: row["n"] for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(counts)), np.int64).reshape(-1, 6)
    most = max(counts.values(), default=1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] * most + plan[:, 1]
        for batch in batches:
            length, number = (batch[c].to_numpy() for c in ("length", "number"))
            _, first, each, sequence, offset, _ = plan[np.searchsorted(keys, length * most + number, side="right") - 1].T
            number = number - first
            places = [pa.array(sequence + number // each), pa.array(offset + number % each * length)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *places], names=[*names, "sequence_id", "offset"])

    return numbered.mapInArrow(place, f"{types}, sequence_id long, offset long")
