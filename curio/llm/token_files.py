"""Token-id files with an index by document key.

A store is a folder on any file system that pyarrow can open:

* ``ids-*.bin``: the ids of consecutive documents and nothing else, as
  little-endian unsigned integers of 2 or 4 bytes;
* ``index-*.npz``: for one share of the keys, a minimal perfect hash and, per
  slot, a fingerprint of the key and where the document's ids lie;
* ``shards`` and ``parts``: small Parquet tables that name the complete files.

Files get fresh names on every attempt, so a task that runs again after a
lost executor leaves the listed files whole.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curio.llm import perfect_hash
from curio.llm.encoding import word_encoder
from curio.llm.words import mix, slices

#: Keys of one index file, which one task builds in memory.
KEYS_PER_PART = 500_000

_ENTRY = "key long, file string, first long, n_ids long"
_FINGERPRINT_SALT = np.uint64(0xD6E8FEB86659FD93)


def open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder's address and the path on it."""
    return pa.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _new_file(folder: str, kind: str) -> tuple[pa.fs.FileSystem, str, str]:
    system, path = open_folder(folder)
    name = f"{kind}-{uuid.uuid4().hex}"
    return system, f"{path}/{name}", name


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write one file of ids per partition, in the rows' order; return (key, file, first, n_ids).

    docs has doc_id and text; a null text has only its end id. The result must be
    materialised once before use.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        system, path, name = _new_file(folder, "ids")
        name += f"-{encoder.width.itemsize}.bin"
        first, out = 0, None
        for batch in batches:
            for part in slices(batch["text"]):
                offsets, ids = encoder.encode(batch["text"][part])
                out = out or system.open_output_stream(f"{path}-{encoder.width.itemsize}.bin")
                out.write(np.insert(ids, offsets[1:], end_id).tobytes())
                counts = np.diff(offsets) + 1
                starts = first + np.cumsum(counts) - counts
                first += int(counts.sum())
                yield pa.record_batch(
                    [batch["doc_id"][part].cast(pa.int64()), pa.array([name] * len(counts)), pa.array(starts), pa.array(counts)],
                    names=["key", "file", "first", "n_ids"],
                )
        if out:
            out.close()

    return docs.select("doc_id", "text").mapInArrow(write, _ENTRY)


def write_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write documents to files of ids in a folder and return where each lies: (key, file, first, n_ids).

    The places are written as a table beside the files, which a repeated task
    adds to only once. A file that it doesn't name is a failed attempt's.
    """
    system, path = open_folder(folder)
    system.create_dir(path)
    write_ids(docs, folder, tokenizer, end_id).write.parquet(f"{folder}/entries")
    return docs.sparkSession.read.schema(_ENTRY).parquet(f"{folder}/entries")


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode documents into a new store, in ascending doc_id order.

    Documents without a doc_id come first and have no key. Of rows that share a
    doc_id, all are written and the first is the one found by key.
    """
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    entries = write_files(ordered, folder, tokenizer, end_id)
    # One row per file: small enough for a running total in one task.
    in_order = Window.orderBy(F.col("least").asc_nulls_first(), "file")
    shards = entries.groupBy("file").agg(F.min("key").alias("least"), F.sum("n_ids").alias("n_ids"), F.count("*").alias("n_docs"))
    shards = shards.withColumn("base", F.sum("n_ids").over(in_order) - F.col("n_ids"))
    shards.write.parquet(f"{folder}/shards")
    parts = 1 + (spark.read.parquet(f"{folder}/shards").agg(F.sum("n_docs")).first()[0] or 0) // KEYS_PER_PART

    def index(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([("key", "ascending"), ("file", "ascending"), ("first", "ascending")])
        keys = rows["key"].to_numpy()
        once = np.append(True, keys[1:] != keys[:-1])
        keys, rows = keys[once].astype(np.uint64), rows.filter(pa.array(once))
        numbering = perfect_hash.build(keys)
        order = np.argsort(perfect_hash.find(numbering, keys))
        files = rows["file"].combine_chunks().dictionary_encode()
        body = io.BytesIO()
        np.savez(
            body,
            **numbering._asdict(),
            fingerprints=mix(keys ^ _FINGERPRINT_SALT)[order],
            files=np.array(files.dictionary.to_pylist(), dtype=str),
            which=np.asarray(files.indices)[order],
            first=rows["first"].to_numpy()[order],
            n_ids=rows["n_ids"].to_numpy()[order],
        )
        system, path, name = _new_file(folder, "index")
        with system.open_output_stream(f"{path}.npz") as out:
            out.write(body.getvalue())
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([f"{name}.npz"])], names=["part", "file"])

    keyed = entries.where("key is not null").withColumn("part", _part_of(F.col("key"), parts))
    keyed.groupBy("part").applyInArrow(index, "part int, file string").write.parquet(f"{folder}/parts")


def _part_of(key, parts: int):
    return F.pmod(F.hash(key.cast("long")), F.lit(parts))


class KeyIndex:
    """One index file, opened for lookups."""

    def __init__(self, folder: str, file: str):
        system, path = open_folder(folder)
        with system.open_input_file(f"{path}/{file}") as source:
            self.data = dict(np.load(io.BytesIO(source.read())))
        self.numbering = perfect_hash.Numbering(*(self.data[name] for name in perfect_hash.Numbering._fields))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(found, slot): whether each key is stored, and its slot."""
        keys = keys.astype(np.uint64)
        slots = perfect_hash.find(self.numbering, keys)
        return (slots >= 0) & (self.data["fingerprints"][slots] == mix(keys ^ _FINGERPRINT_SALT)), slots


def locate(keys: DataFrame, folder: str) -> DataFrame:
    """(key, file, first, n_ids) of each stored key among the values of column ``key``; unknown keys have no row."""
    spark = keys.sparkSession
    files = {row["part"]: row["file"] for row in spark.read.schema("part int, file string").parquet(f"{folder}/parts").collect()}
    if not files:
        return spark.createDataFrame([], _ENTRY)
    parts = 1 + (spark.read.parquet(f"{folder}/shards").agg(F.sum("n_docs")).first()[0] or 0) // KEYS_PER_PART

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, index = None, None
        for batch in batches:
            which = batch["part"].to_numpy()
            for value in np.unique(which):
                if value not in files:
                    continue
                if value != part:
                    part, index = value, KeyIndex(folder, files[value])
                asked = batch["key"].filter(pa.array(which == value)).to_numpy()
                found, slots = index.find(asked)
                asked, slots, data = asked[found], slots[found], index.data
                yield pa.record_batch(
                    [pa.array(asked), pa.array(data["files"][data["which"][slots]].tolist(), pa.string()), pa.array(data["first"][slots]), pa.array(data["n_ids"][slots])],
                    names=["key", "file", "first", "n_ids"],
                )

    asked = keys.where("key is not null").select(F.col("key").cast("long").alias("key"), _part_of(F.col("key"), parts).alias("part"))
    return asked.repartition("part").sortWithinPartitions("part").mapInArrow(look_up, _ENTRY)


def read_ids(places: DataFrame, folder: str, result: Callable[[np.ndarray], int], column: str) -> DataFrame:
    """Open each place's ids in its file and add ``result(ids)`` as a long column.

    Places are visited file by file in the order they lie in, so a read of a
    whole store is sequential.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, source, width = None, None, None
        for batch in batches:
            values = []
            for file, first, count in zip(batch["file"].to_pylist(), batch["first"].to_pylist(), batch["n_ids"].to_pylist(), strict=True):
                if file != name:
                    name, width = file, np.dtype(f"<u{file.removesuffix('.bin').rpartition('-')[2]}")
                    source = system.open_input_file(f"{path}/{file}")
                data = source.read_at(count * width.itemsize, first * width.itemsize)
                values.append(result(np.frombuffer(data, width)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.int64())], names=[*batch.schema.names, column])

    placed = places.repartition("file").sortWithinPartitions("file", "first")
    return placed.mapInArrow(read, ", ".join(f"`{c}` {t}" for c, t in places.dtypes) + f", `{column}` long")


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def stored_documents(keys: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document among ``keys``, read back from the store.

    start counts the ids of all documents before it in the store.
    """
    shards = keys.sparkSession.read.parquet(f"{folder}/shards").select("file", "base")
    read = read_ids(locate(keys, folder), folder, checksum, "ids_crc32").join(shards, "file")
    return read.select(F.col("key").alias("doc_id"), (F.col("base") + F.col("first")).alias("start"), F.col("n_ids").alias("n_tokens"), "ids_crc32")
