"""Encode texts with a SentencePiece vocabulary so that the pieces' total score is highest.

A piece's score is the log of its share under Zipf's law for its rank in the
model. Characters without a piece become byte pieces. The highest total is a
sum of maxima, an associative product in the (max, +) algebra: a long text is
cut into chunks; each chunk gives a matrix of its best scores from every way a
piece can reach into it to every way one can reach out. The matrices of a run of
chunks are multiplied into one, the runs' products fix where pieces cross from
run to run, and then every run fixes its own inner boundaries. With these, each
chunk is traced back by itself.

Spaces are part of pieces, and one is put before the text, as the model's own
encoder does. Decoding gives back every text exactly.
"""

from __future__ import annotations

import math
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.llm.words import ranges, slices
from curio.session import materialize

#: Code points in a chunk, more than any piece has; longer texts are encoded by several tasks.
CHUNK = 32_768
#: Chunks whose matrices are multiplied in one task.
RUN = 256
#: Bytes that a Python worker may use to remember the pieces of text units between batches.
REMEMBERED_BYTES = 60_000_000
#: Piece ids decoded at a time inside a task, which bounds the task's memory.
DECODED_IDS = 1_000_000
#: What an entry takes in a dict besides its key and value.
ENTRY_BYTES = 100
#: What a byte piece costs beyond the rarest piece.
BYTE_COST = 10.0


@lru_cache(maxsize=2)
def spellings(path: str) -> list[bytes]:
    """The bytes that each piece id of a model file stands for; control pieces stand for none."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def spelling(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[1:-1], 16)])
        silent = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        return b"" if silent else model.id_to_piece(i).replace("▁", " ").encode()

    return [*map(spelling, range(model.vocab_size()))]


class Pieces(dict):
    """A vocabulary; as a dict, the piece ids (16-bit, as bytes) of text units already encoded."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.vocab_size())
        if len(every) > 1 << 16:
            raise ValueError("a vocabulary of more than 65,536 pieces needs wider ids")
        usual = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        whole = math.log(sum(1 / (rank + 1) for rank in range(len(usual))))
        ranked = sorted(usual, key=model.get_score, reverse=True)
        self.scored = {model.id_to_piece(i).replace("▁", " "): (-math.log(rank + 1) - whole, (i,)) for rank, i in enumerate(ranked)}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in every if model.is_byte(i)}
        self.byte_score = -math.log(len(usual)) - whole - BYTE_COST
        self.scores = np.full(len(every), self.byte_score)
        for score, (i,) in self.scored.values():
            self.scores[i] = score
        self.longest = max(map(len, self.scored))
        self.text, self.room = spellings(path), REMEMBERED_BYTES
        # Pieces by their letters in turn: score and ids of the piece so far (-inf if it is none), and the letters that go on.
        self.letters: dict = {}
        for piece, found in self.scored.items():
            after = self.letters
            for letter in piece:
                step = after.setdefault(letter, [-math.inf, (), {}])
                after = step[2]
            step[:2] = found
        # No piece reaches from another character to a space, or over a line feed, so text can be cut there.
        cut = not any(re.search("[^ ] |\n", piece) for piece in self.scored)
        # A word also ends before a full stop or comma, unless a piece joins its last character to one.
        joined = re.escape("".join({found for piece in self.scored for found in re.findall("(.)[.,]", piece)}))
        self.unit = re.compile(rf" *[^\W_{joined}]++(?![^ \n.,])|\n| *[^ \n]+| +" if cut else "(?s).+")

    def run(self, text: str, stop: int) -> tuple[list[float], list[int], list[tuple[int, ...]]]:
        """Best score of reaching each position of ``text`` by pieces that start before ``stop``; the last piece's start and ids."""
        longest, length = self.longest, len(text)
        best, start, last = [-math.inf] * (length + 1), [0] * (length + 1), [()] * (length + 1)
        best[0] = 0.0
        for at in range(stop):
            here = best[at]
            if here == -math.inf:
                continue
            end, after = at, self.letters
            for letter in text[at : at + longest]:
                step = after.get(letter)
                if step is None:
                    break
                end += 1
                score, ids, after = step
                if here + score > best[end]:
                    best[end], start[end], last[end] = here + score, at, ids
            if text[at] not in self.scored:
                spelt = text[at].encode("utf-8", "surrogatepass")
                if here + len(spelt) * self.byte_score > best[at + 1]:
                    best[at + 1], start[at + 1], last[at + 1] = here + len(spelt) * self.byte_score, at, tuple(self.bytes[b] for b in spelt)
        return best, start, last

    @staticmethod
    def trace(ways: tuple[list[float], list[int], list[tuple[int, ...]]], end: int) -> bytes:
        """The piece ids on the best way to ``end``."""
        _, start, last = ways
        path = []
        while end:
            path += last[end][::-1]
            end = start[end]
        return array("H", path[::-1]).tobytes()

    def __missing__(self, unit: str) -> bytes:
        ids = self.trace(self.run(unit, len(unit)), len(unit))
        if self.room > 0:
            self[unit] = ids
            self.room -= sys.getsizeof(unit) + sys.getsizeof(ids) + ENTRY_BYTES
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as 16-bit integers."""
        return b"".join(map(self.__getitem__, self.unit.findall(text)))

    def score(self, ids: bytes) -> float:
        """The total score of ids made by this vocabulary."""
        return float(self.scores[np.frombuffer(ids, np.uint16)].sum())

    def _parts(self, chunk: str, size: int) -> tuple[int, int]:
        """Where the first unit that starts inside a chunk begins, and where the last one does; (size, size) if none."""
        starts = [m.start() for m in self.unit.finditer(chunk) if 0 < m.start() < size]
        return (starts[0], starts[-1]) if starts else (size, size)

    def transfer(self, chunk: str, size: int) -> np.ndarray:
        """scores[i, j]: best score from i characters into the chunk to j characters beyond its ``size``.

        ``chunk`` has up to ``longest - 1`` characters of what follows.
        """
        scores = np.full((self.longest, self.longest), -math.inf)
        first, final = self._parts(chunk, size)
        if first == size:
            for i in range(min(self.longest, size + 1)):
                ways = self.run(chunk[i:], size - i)[0][size - i :]
                scores[i, : len(ways)] = ways[: self.longest]
            return scores
        middle = self.score(self.encode(chunk[first:final]))
        ways = np.array(self.run(chunk[final:], size - final)[0][size - final :][: self.longest])
        for i in range(min(self.longest, first + 1)):
            scores[i, : len(ways)] = self.run(chunk[i:first], first - i)[0][-1] + middle + ways
        return scores

    def trace_chunk(self, chunk: str, size: int, enter: int, leave: int) -> bytes:
        """The ids of a chunk between the boundaries chosen for it."""
        first, final = self._parts(chunk, size)
        if first == size:
            return self.trace(self.run(chunk[enter:], size - enter), size - enter + leave)
        head = self.trace(self.run(chunk[enter:first], first - enter), first - enter)
        tail = self.trace(self.run(chunk[final:], size - final), size - final + leave)
        return head + self.encode(chunk[first:final]) + tail


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    """The vocabulary of a model file, loaded once per Python worker."""
    return Pieces(path)


def multiply(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The (max, +) product: best scores through both chunks; the order of multiplying makes no difference."""
    return (one[:, :, None] + other[None, :, :]).max(axis=1)


def choose_boundaries(matrices: list[np.ndarray], enter: int = 0, leave: int = 0) -> list[int]:
    """How far a piece reaches over each boundary of consecutive chunks, from ``enter`` at their start to ``leave`` at their end."""
    reached = [np.where(np.arange(len(matrices[0])) == enter, 0.0, -math.inf)]
    for matrix in matrices:
        reached.append((reached[-1][:, None] + matrix).max(axis=0))
    states = [leave]
    for before, matrix in zip(reached[-2::-1], reversed(matrices), strict=True):
        states.append(int(np.argmax(before + matrix[:, states[-1]])))
    return states[::-1]


def _ids(encoded: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x) // 2 for x in encoded)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.uint16).astype(np.int32)))


def _schema(df: DataFrame, column: str) -> str:
    return ", ".join([*(f"`{c}` {t}" for c, t in df.dtypes), column])


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Add ``ids``, the piece ids of ``text``, to every row; a null or empty text has none.

    An existing column ``ids`` is replaced.
    """
    docs = docs.drop("ids")

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(model)
        for batch in batches:
            for part in slices(batch["text"]):
                rows = batch.slice(part.start, part.stop - part.start)
                encoded = [known.encode(f" {text}") if text else b"" for text in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, _ids(encoded)], names=[*rows.schema.names, "ids"])

    long = F.coalesce(F.char_length("text") > CHUNK, F.lit(False))
    done = docs.where(~long).mapInArrow(short, _schema(docs, "ids array<int>"))
    keyed = docs.where(long).withColumn("_text_key", F.md5("text"))
    found = _encode_long(keyed.select("_text_key", "text"), model)
    return done.unionByName(keyed.join(found, "_text_key").drop("_text_key"))


def _encode_long(texts: DataFrame, model: str) -> DataFrame:
    """(_text_key, ids) of long texts, chunk by chunk."""
    reach = pieces(model).longest
    chunk = F.explode(F.expr(f"transform(sequence(0, char_length(text) div {CHUNK}), k -> named_struct('k', int(k), 'chunk', substring(concat(' ', text), int(k * {CHUNK} + 1), {CHUNK + reach - 1})))"))
    chunks = texts.dropDuplicates(["_text_key"]).select("_text_key", F.char_length("text").alias("_n"), chunk.alias("_c"))
    chunks = chunks.select("_text_key", "_c.k", "_c.chunk", F.expr(f"least({CHUNK}, _n + 1 - _c.k * {CHUNK})").cast("int").alias("size")).where("size > 0")
    chunks = chunks.repartition("_text_key", "k")

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = [pieces(model).transfer(c, n).ravel() for c, n in zip(batch["chunk"].to_pylist(), batch["size"].to_pylist(), strict=True)]
            yield pa.record_batch([batch["_text_key"], batch["k"], pa.array(matrices, pa.list_(pa.float64()))], names=["_text_key", "k", "scores"])

    def matrices(table: pa.Table) -> list[np.ndarray]:
        return [np.reshape(m, (reach, reach)) for m in table["scores"].to_pylist()]

    def multiplied(table: pa.Table) -> pa.Table:
        product = reduce(multiply, matrices(table.sort_by("k")))
        return table.select(["_text_key", "run"]).slice(0, 1).append_column("scores", pa.array([product.ravel()], pa.list_(pa.float64())))

    def between_runs(table: pa.Table) -> pa.Table:
        table = table.sort_by("run")
        states = choose_boundaries(matrices(table))
        return pa.table({"_text_key": table["_text_key"], "run": table["run"], "enter": pa.array(states[:-1], pa.int32()), "leave": pa.array(states[1:], pa.int32())})

    def inside_run(table: pa.Table, ends: pa.Table) -> pa.Table:
        table = table.sort_by("k")
        states = choose_boundaries(matrices(table), ends["enter"][0].as_py(), ends["leave"][0].as_py())
        return pa.table({"_text_key": table["_text_key"], "k": table["k"], "enter": pa.array(states[:-1], pa.int32()), "leave": pa.array(states[1:], pa.int32())})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(*(batch[c].to_pylist() for c in ("chunk", "size", "enter", "leave")), strict=True)
            yield pa.record_batch([batch["_text_key"], batch["k"], _ids([pieces(model).trace_chunk(*place) for place in places])], names=["_text_key", "k", "ids"])

    scores = materialize(chunks.mapInArrow(transfer, "_text_key string, k int, scores array<double>").withColumn("run", F.expr(f"k div {RUN}")))
    runs = scores.groupBy("_text_key", "run")
    products = runs.applyInArrow(multiplied, "_text_key string, run long, scores array<double>")
    ends = products.groupBy("_text_key").applyInArrow(between_runs, "_text_key string, run long, enter int, leave int")
    states = runs.cogroup(ends.groupBy("_text_key", "run")).applyInArrow(inside_run, "_text_key string, k int, enter int, leave int")
    traced = chunks.join(states, ["_text_key", "k"]).mapInArrow(trace, "_text_key string, k int, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("k", "ids")))
    return traced.groupBy("_text_key").agg(F.flatten(F.transform(in_order, lambda part: part.ids)).alias("ids"))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to every row; no ids give an empty text, null ids a null one."""
    encoded = encoded.drop("decoded")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = pa.array(spellings(model), pa.binary())
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy(zero_copy_only=False)
            for part in ranges(sizes, DECODED_IDS):
                rows = batch.slice(part.start, part.stop - part.start)
                ends = np.concatenate([[0], np.cumsum(sizes[part])]).astype(np.int32)
                spelt = pa.ListArray.from_arrays(pa.array(ends), spelling.take(rows["ids"].flatten()))
                texts = pc.utf8_slice_codeunits(pc.binary_join(spelt, b"").cast(pa.string()), 1)
                texts = pc.if_else(rows["ids"].is_valid(), texts, pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], names=[*rows.schema.names, "decoded"])

    return encoded.mapInArrow(spell, _schema(encoded, "decoded string"))
