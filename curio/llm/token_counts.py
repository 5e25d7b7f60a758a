"""Count the tokens of each document in flat token files that have no index.

A file is cut into blocks of equal size, and each block is searched for the
end-of-document id with one vectorised comparison. A document that spans
blocks is stitched by a prefix scan over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curio.llm.token_files import open_folder
from curio.session import full_address, materialize

#: Ids in one block, which one read brings into memory.
BLOCK_IDS = 4_000_000


def files_in(spark: SparkSession, folder: str, width: int) -> DataFrame:
    """(file, n_ids) of every ``*.bin`` file in a folder that holds complete files only."""
    system, path = open_folder(full_address(spark, folder))
    found = system.get_file_info(pa.fs.FileSelector(path))
    files = [(f.base_name, f.size // width) for f in found if f.is_file and f.base_name.endswith(".bin")]
    return spark.createDataFrame(files, "file string, n_ids long")


def list_blocks(files: DataFrame, block_ids: int = BLOCK_IDS) -> DataFrame:
    """(file, block, first, n_ids): equal blocks of the files (file, n_ids)."""
    first = F.explode(F.sequence(F.lit(0), F.col("n_ids") - 1, F.lit(block_ids)))
    blocks = files.where("n_ids > 0").select("file", "n_ids", first.alias("first"))
    return blocks.select("file", (F.col("first") / block_ids).cast("long").alias("block"), "first", F.least(F.lit(block_ids), F.col("n_ids") - F.col("first")).alias("n_ids"))


def document_token_counts(blocks: DataFrame, folder: str, end_id: int, width: int) -> DataFrame:
    """(file, document, start, n_tokens, ended) of every document in the blocks' files.

    ``document`` numbers a file's documents from 0, ``start`` is the position of
    the first id and ``n_tokens`` leaves out the end id. Ids after a file's last
    end id make a document with ``ended`` false. Two end ids in a row enclose an
    empty document; an empty file has none.
    """
    spark = blocks.sparkSession
    address = full_address(spark, folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(address)
        for batch in batches:
            for file, block, first, count in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                with system.open_input_file(f"{path}/{file}") as source:
                    ids = np.frombuffer(source.read_at(count * width, first * width), f"<u{width}")
                ends = first + np.flatnonzero(ids == end_id)
                yield pa.record_batch(
                    [pa.array([file]), pa.array([block]), pa.array([first + count]), pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "block", "stop", "ends"],
                )

    spread = blocks.repartition("file", "block")
    found = materialize(spread.mapInArrow(search, "file string, block long, stop long, ends array<long>"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("file", "block", "stop", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    carried = summary.select(
        "file",
        "block",
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ended_before"),
    )
    joined = found.select("file", "block", "ends").join(carried, ["file", "block"])
    starts = F.concat(F.array("open"), F.transform("ends", lambda end: end + 1))
    document = F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end")))
    ended = joined.select("file", "ended_before", document.alias("i", "span")).where("span.end is not null").select(
        "file",
        (F.col("ended_before") + F.col("i")).alias("document"),
        F.col("span.start").alias("start"),
        (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
        F.lit(True).alias("ended"),
    )
    totals = summary.groupBy("file").agg(F.sum("n").alias("document"), F.coalesce(F.max("last") + 1, F.lit(0)).alias("start"), F.max("stop").alias("stop"))
    unended = totals.where("stop > start").select("file", "document", "start", (F.col("stop") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended"))
    return ended.unionByName(unended)
