"""Remove passages that an earlier document already has.

A passage is a run of WINDOW_WORDS words. Repeats are found level by level: a
window can only repeat if the shorter windows inside it do, so short windows
are compared first, and only around those that repeat are windows of twice
the length compared, until the full length is reached or none is left.

Of the short windows inside a full one only that with the least hash is
compared. Equal full windows choose the same, so nothing is missed and about
one position in four takes part. Before any shuffle a task keeps one row per
window for the answer of all its documents, so that a passage in every
document costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curio.llm.words import mix, slices, split_words, window_hashes, word_hashes

#: Words of a passage, and of the windows compared first; twice the shorter covers the longer.
WINDOW_WORDS, FIRST_WORDS = 13, 7

_PLACE = "hash long, doc_id long, at int, settled boolean"


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Array, np.ndarray]]:
    """(rows, offsets, words, document number of each word) of a batch, a few megabytes at a time."""
    for part in slices(batch["text"]):
        rows = batch.slice(part.start, part.stop - part.start)
        offsets, words = split_words(rows["text"])
        yield rows, offsets, words, np.repeat(np.arange(len(rows)), np.diff(offsets))


def _chosen(hashes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, chosen): each full window inside one document, and where its least short window starts.

    inside numbers the document of each word.
    """
    count = len(hashes) - WINDOW_WORDS + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    short = window_hashes(hashes, FIRST_WORDS)
    least, chosen = short[:count].copy(), np.arange(count)
    for k in range(1, WINDOW_WORDS - FIRST_WORDS + 1):
        lower = short[k : k + count] < least
        least[lower] = short[k : k + count][lower]
        chosen[lower] = np.flatnonzero(lower) + k
    starts = np.flatnonzero(inside[:count] == inside[WINDOW_WORDS - 1 :])
    return starts, chosen[starts]


def _open_places(hashes: np.ndarray, ids: np.ndarray, at: np.ndarray, settle: Callable[..., np.ndarray]) -> pa.RecordBatch:
    """Rows (hash, doc_id, at, settled) of windows, for a comparison with those of other tasks.

    settle(ids, least, most) tells which windows are answered by the documents at
    hand, from the least and the greatest doc_id with the same window. Answered
    rows need no comparison: all but one per window get a key of their own.
    """
    order = np.argsort(hashes, kind="stable")
    ordered, by_hash = hashes[order], ids[order]
    first = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
    group, starts = np.cumsum(first) - 1, np.flatnonzero(first)
    least, most = (f.reduceat(by_hash, starts)[group] if len(ids) else ids for f in (np.minimum, np.maximum))
    # Rows keep the order of the texts, in which they compress best.
    settled, alone = np.zeros((2, len(ids)), bool)
    settled[order] = settle(by_hash, least, most)
    alone[order] = ~first
    own = mix(hashes + mix(ids.astype(np.int64).view(np.uint64) + at.astype(np.uint64)))
    key = np.where(settled & alone, own, hashes)
    columns = [pa.array(key.view(np.int64)), pa.array(ids), pa.array(at.astype(np.int32)), pa.array(settled)]
    return pa.record_batch(columns, names=["hash", "doc_id", "at", "settled"])


def _short_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _, words, inside in _documents(batch):
            hashes = word_hashes(words)
            _, chosen = _chosen(hashes, inside)
            # Neighbouring full windows often choose the same short one.
            at = np.unique(chosen)
            starts = np.searchsorted(inside, inside[at])
            yield _open_places(window_hashes(hashes, FIRST_WORDS)[at], _ids(rows)[inside[at]], at - starts, lambda ids, least, most: least != most)


def _full_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, offsets, words, inside in _documents(batch):
            hashes = word_hashes(words)
            starts, chosen = _chosen(hashes, inside)
            alive = np.zeros(len(hashes) + 1, bool)
            alive[_positions(rows["places"], offsets)] = True
            starts = starts[alive[chosen]]
            yield _open_places(window_hashes(hashes, WINDOW_WORDS)[starts], _ids(rows)[inside[starts]], starts - offsets[inside[starts]], lambda ids, least, most: ids > least)


def _ids(rows: pa.RecordBatch) -> np.ndarray:
    return rows["doc_id"].to_numpy(zero_copy_only=False)


def _positions(places: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Word numbers in the batch from word numbers in each document; a null list has none."""
    counts = pc.fill_null(pc.list_value_length(places), 0).to_numpy(zero_copy_only=False)
    at = np.repeat(offsets[:-1], counts) + places.flatten().to_numpy(zero_copy_only=False)
    return at[at < np.repeat(offsets[1:], counts)]


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, offsets, words, _ in _documents(batch):
            starts = _positions(rows["places"], offsets)
            steps = np.bincount(starts, minlength=len(words) + WINDOW_WORDS + 1) - np.bincount(starts + WINDOW_WORDS, minlength=len(words) + WINDOW_WORDS + 1)
            kept = np.cumsum(steps)[: len(words)] == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.filter(pa.array(kept)))
            n_words = np.diff(offsets)
            yield pa.record_batch(
                [rows["doc_id"], pa.array(n_words), pa.array(n_words - np.diff(ends)), pc.binary_join(lists, " ")],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every document.

    A word goes if a window of WINDOW_WORDS words around it also starts in a
    document with a smaller doc_id; the smallest keeps it. The kept words are
    joined by single spaces. Null texts are empty; a document without a doc_id
    counts as the one with the smallest. Rows that share a doc_id should be copies:
    they don't remove each other's words.
    """
    missing = -(1 << 63)
    # Never null, so that both joins below read one shuffle of the texts.
    texts = docs.select(F.coalesce("doc_id", F.lit(missing)).cast("long").alias("doc_id"), "text")
    alike = Window.partitionBy("hash")
    short = texts.mapInArrow(_short_windows, _PLACE)
    short = short.withColumn("repeated", F.col("settled") | (F.min("doc_id").over(alike) != F.max("doc_id").over(alike)))
    full = texts.join(_by_document(short), "doc_id").mapInArrow(_full_windows, _PLACE)
    full = full.withColumn("repeated", F.col("settled") | (F.min("doc_id").over(alike) < F.col("doc_id")))
    result = texts.join(_by_document(full), "doc_id", "left").mapInArrow(_without_repeats, "doc_id long, n_words long, n_removed long, kept_text string")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(missing)))


def _by_document(places: DataFrame) -> DataFrame:
    return places.where("repeated").groupBy("doc_id").agg(F.collect_set("at").alias("places"))


def passage_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256): what repeated passages take from each document."""
    kept = remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
