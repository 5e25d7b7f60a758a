"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Equal texts are joined first, by a hash. The distinct texts get MinHash
signatures, cut into bands; texts that share a band are candidates. The band
count follows from the rows per band, the threshold and the recall wanted.
Candidates that hang together are brought into one place, where every pair's
full n-gram sets are compared, so that each link is exact. Large groups are
compared block by block in separate tasks; links are counted there and only
enough of them to hold the group together leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.llm.words import mix, slices, split_words, window_hashes, word_hashes
from curio.operators.components import connected_components
from curio.session import materialize

#: Words of an n-gram, the similarity that makes a link, rows per band and the share of links to find.
NGRAM_WORDS, THRESHOLD, BAND_ROWS, RECALL = 5, 0.8, 8, 0.999
#: Texts in a block, and about how many bytes of text; one task compares two blocks at most.
BLOCK_TEXTS, BLOCK_BYTES = 1500, 16_000_000


def band_count(threshold: float = THRESHOLD, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """Fewest bands that make a pair at the threshold share one with the probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def ngram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, n-gram hash), sorted and without repeats; a text of fewer words is one n-gram."""
    offsets, words = split_words(texts)
    counts = np.diff(offsets)
    hashes, inside = word_hashes(words), np.repeat(np.arange(len(counts)), counts)
    grams = window_hashes(hashes, NGRAM_WORDS)
    whole = inside[: len(grams)] == inside[NGRAM_WORDS - 1 :]
    short = np.flatnonzero((counts > 0) & (counts < NGRAM_WORDS))
    alone = np.array([window_hashes(hashes[offsets[i] : offsets[i + 1]], counts[i])[0] for i in short], np.uint64)
    number, grams = np.concatenate([inside[: len(grams)][whole], short]), np.concatenate([grams[whole], alone])
    order = np.lexsort((grams, number))
    number, grams = number[order], grams[order]
    new = np.append(True, (number[1:] != number[:-1]) | (grams[1:] != grams[:-1]))[: len(number)]
    return number[new], grams[new]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = band_count()
    factors = mix(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    for batch in batches:
        for part in slices(batch["text"]):
            number, grams = ngram_sets(batch["text"][part])
            with_words = np.unique(number)
            starts = np.searchsorted(number, with_words)
            grams = (grams >> np.uint64(32)).astype(np.uint32)
            keys = np.zeros((len(with_words), bands), np.uint64)
            for band in range(bands if len(starts) else 0):
                for row in range(BAND_ROWS):
                    least = np.minimum.reduceat(grams * factors[band * BAND_ROWS + row], starts)
                    keys[:, band] = mix(keys[:, band] + least.astype(np.uint64) + np.uint64(band))
            size = part.stop - part.start
            ends = np.concatenate([[0], np.cumsum(np.bincount(with_words, minlength=size) * bands)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))
            n_bytes = pc.fill_null(pc.binary_length(batch["text"][part]), 0).cast(pa.int64())
            yield pa.record_batch([batch["doc_id"][part], batch["text_key"][part], n_bytes, lists], names=["doc_id", "text_key", "n_bytes", "bands"])


def _compare_blocks(key: tuple, table: pa.Table) -> pa.Table:
    """Count the links between two blocks of texts of one group (or inside one block), and keep a forest of them."""
    table = table.sort_by("text_id")
    ids, copies, block = (table[c].to_numpy() for c in ("text_id", "copies", "block"))
    number, grams = ngram_sets(table["text"].combine_chunks())
    sizes = np.bincount(number, minlength=len(ids)).astype(np.float32)
    distinct, column, found = np.unique(grams, return_inverse=True, return_counts=True)
    shared = found[column] > 1  # an n-gram of one text adds to no intersection
    number, column = number[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(column, kind="stable")
    number, column = number[order], column[order]
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(ids), width), np.float32)
        has[number[low:high], column[low:high] - start] = 1
        common += has @ has.T
    linked = common >= THRESHOLD * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, False)
    one, other = key[1].as_py(), key[2].as_py()
    if one != other:
        linked &= block[:, None] != block[None, :]
    links = linked @ copies.astype(np.float64)
    # Walk the links from text to text; each first visit keeps one of them.
    parent, left = np.full(len(ids), -1), np.ones(len(ids), bool)
    for root in range(len(ids)):
        if left[root]:
            left[root], queue = False, [root]
            while queue:
                at = queue.pop()
                new = np.flatnonzero(linked[at] & left)
                left[new], parent[new] = False, at
                queue.extend(new.tolist())
    near = np.where(parent >= 0, ids[parent], ids)
    return pa.table({"text_id": pa.array(ids), "near": pa.array(near), "n_links": pa.array(links.astype(np.int64))})


def join_similar(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) of every document.

    n_links counts the other documents whose n-gram set is similar enough, exact
    copies among them. Documents that links connect form a class, named by its
    least doc_id. A text without words links to nothing. Documents without a
    doc_id are left out of classes: class_id is null and n_links 0. Rows that
    share a doc_id are copies of one document and come back as one row.
    """
    keyed = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"))
    signed = materialize(keyed.mapInArrow(_signatures, "doc_id long, text_key binary, n_bytes long, bands array<long>").dropDuplicates(["doc_id"]))
    texts = signed.where("size(bands) > 0").groupBy("text_key").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"), F.max("n_bytes").alias("n_bytes"))
    texts = materialize(texts)

    # Each text that shares a band leads to the least text with that band.
    bands = signed.select(F.col("doc_id").alias("text_id"), "bands").join(texts.select("text_id"), "text_id").select("text_id", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("text_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    candidates = bands.join(leaders, "band").where("text_id <> a").select("a", F.col("text_id").alias("b")).distinct()
    groups = connected_components(candidates)

    # Blocks of a group meet in pairs; nearly every group is one block.
    members = groups.join(texts, F.col("node") == F.col("text_id")).select("text_id", "copies", "component", "n_bytes")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_bytes") / BLOCK_BYTES)).cast("int")
    placed = members.join(members.groupBy("component").agg(blocks.alias("blocks")), "component")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks").cast("int")).drop("n_bytes")
    meeting = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least("block", o).alias("one"), F.greatest("block", o).alias("other")))
    with_text = placed.join(keyed.select(F.col("doc_id").alias("text_id"), "text"), "text_id").dropDuplicates(["text_id"])
    met = with_text.withColumn("pair", F.explode(meeting)).select("component", "pair.one", "pair.other", "text_id", "copies", "block", "text")
    compared = materialize(met.groupBy("component", "one", "other").applyInArrow(_compare_blocks, "text_id long, near long, n_links long"))

    links = compared.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    classes = connected_components(compared.select(F.col("near").alias("a"), F.col("text_id").alias("b")))
    by_text = texts.join(links, "text_id", "left").join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
    by_text = by_text.select("text_key", F.coalesce("component", "text_id").alias("class_id"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    # Texts without words are in no class but their own.
    joined = signed.select("doc_id", F.when(F.size("bands") > 0, F.col("text_key")).alias("text_key")).join(by_text, "text_key", "left")
    found = joined.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    unnamed = docs.where("doc_id is null").select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.unionByName(unnamed)


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each class the least doc_id stays; documents without a doc_id all stay."""
    first = join_similar(docs.where("doc_id is not null")).where("doc_id = class_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))
